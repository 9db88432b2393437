"""Toxicity by weak supervision: voters, a generative label model, and a linear classifier.

1. **Voters.** A bounded sample of labelled texts yields lexicons: single words, and patterns that match every word
   beginning with the same letters.  Each is chosen for the toxic texts that fewer than three earlier ones explain.
2. **Label model.** A lexicon votes toxic or abstains, one more voter says clean where all lexicons abstain, and the
   annotators are a voter who is known to err now and then.  Expectation-maximisation estimates the share of toxic
   texts and how often each voter votes on toxic and on clean ones; voters that still agree given the label are
   correlated, and their votes count for less accordingly.
3. **Classifier.** A logistic regression learns the model's posterior labels from the voters' hits, and scores whole
   texts by their words alone.

Null and empty texts get the score of a text on which no voter fires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.textblocks import FOLD_CASE, Block, blocks, bounded_sample, find_words, running_hash, span_hash
from tickerlake.session import new_output_dir

#: A word's first so many bytes are a pattern; 0 stands for the whole word.
PREFIXES = (0, 4, 5, 6, 7, 8)
#: Tasks that search the sample.
SAMPLE_PARTS = 16
#: So many voters should mark each toxic text.
MARKS = 3
#: Bytes that part words: all ASCII characters but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    #: The voters' features, sorted, and what each adds to a text's log odds.
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, and the text each belongs to."""
    folded = Block(block.first_row, FOLD_CASE[block.data], block.offsets)
    words = find_words(folded, SEPARATORS)
    sums = running_hash(folded.data)
    text = np.repeat(np.arange(len(block)), np.diff(words.first))
    hashes, texts = [], []
    for length in PREFIXES:
        long = words.ends - words.starts >= length
        starts = words.starts[long]
        ends = starts + length if length else words.ends
        hashes.append(span_hash(sums, starts, ends) ^ np.uint64(length))
        texts.append(text[long])
    return np.concatenate(hashes), np.concatenate(texts)


def _occurrences(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block by block, the text number and feature of everything found, each pair once; only ``wanted`` if given."""
    for block in blocks(texts):
        found, row = _features(block)
        if wanted is not None:
            known = np.isin(found, wanted)
            found, row = found[known], row[known]
        order = np.lexsort([found, row])
        found, row = found[order], row[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        yield row[new] + block.first_row, found[new]


def _find_features(sample: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """The ``feature`` values of each text of the sample, by its ``number``; only those ``wanted`` if given."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _occurrences(batch.column(1), wanted):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(found.view(np.int64))], names=["number", "feature"])

    return sample.select("number", "text").mapInArrow(find, "number long, feature long")


def _pick_voters(sample: DataFrame, toxic_texts: int, clean_texts: int, most: int, least_gain: int) -> np.ndarray:
    """Features that mark toxic texts, each chosen for the toxic texts that few of the ones before mark.

    Executors search the texts; the driver sees only features that several toxic texts share.
    """
    marking = _find_features(sample.filter("toxic"))
    often = marking.groupBy("feature").count().filter(F.col("count") >= least_gain)
    number, found = (c.to_numpy() for c in marking.join(often, "feature", "left_semi").select("number", "feature").toArrow().columns)
    text = np.unique(number, return_inverse=True)[1]
    names, feature, toxic_hits = np.unique(found.view(np.uint64), return_inverse=True, return_counts=True)
    clean_hits = np.zeros(len(names), int)
    counted = _find_features(sample.filter("NOT toxic"), names).groupBy("feature").count().toArrow()
    clean_hits[np.searchsorted(names, counted.column(0).to_numpy().view(np.uint64))] = counted.column(1).to_numpy()
    rates = (toxic_hits + 0.1) / toxic_texts, (clean_hits + 0.5) / max(1, clean_texts)
    useful = (rates[0] > 8 * rates[1]) & (clean_hits <= 0.25 * toxic_hits)
    kept = useful[feature]
    text, feature = text[kept], feature[kept]
    chosen, marked = [], np.zeros(toxic_texts, int)
    while len(chosen) < most and len(feature):
        gain = np.bincount(feature, minlength=len(names)) - 2.0 * clean_hits
        best = int(gain.argmax())
        if gain[best] < least_gain:
            break
        chosen.append(best)
        marked[text[feature == best]] += 1
        left = (feature != best) & (marked[text] < MARKS)
        text, feature = text[left], feature[left]
    return names[np.array(chosen, int)]


def label_model(votes: np.ndarray, annotated: np.ndarray, annotator_accuracy: float = 0.95, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each text is toxic, from its row of 0/1 ``votes`` and its annotated label.

    Given the label, votes are first taken as independent; what two voters still have in common then is their
    correlation, and a voter's evidence is divided by the root of its summed correlation with all voters.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(float)
    said = np.where(annotated, 1, -1) * np.log(annotator_accuracy / (1 - annotator_accuracy))
    posterior = np.where(annotated, annotator_accuracy, 1 - annotator_accuracy)
    trust = np.ones(votes.shape[1])
    for turn in range(rounds):
        share = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        hit = (posterior @ votes + share) / (posterior.sum() + 1)
        false = ((1 - posterior) @ votes + 1 - share) / ((1 - posterior).sum() + 1)
        if turn == rounds // 2:
            rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, false)
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            shared = (rest.T @ rest / np.outer(spread, spread)).clip(0, 1)
            trust = 1 / np.sqrt(np.maximum(1, shared.sum(axis=1)))
        odds = np.log(share / (1 - share)) + said + votes @ (trust * np.log(hit / false))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _regress(votes: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by gradient descent with momentum."""
    weights, bias = np.zeros(votes.shape[1]), float(np.log((target.mean() + 1e-4) / (1 - target.mean() + 1e-4)))
    speed, drift = np.zeros_like(weights), 0.0
    size = np.sqrt(votes.mean(axis=0) + 1e-3)  # rare voters learn as fast as common ones
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(votes @ weights + bias, -30, 30))) - target
        speed = 0.9 * speed - 0.5 * (votes.T @ error / len(votes) / size**2 + penalty * weights)
        drift = 0.9 * drift - 0.5 * error.mean()
        weights, bias = weights + speed, bias + drift
    return weights, bias


def train(
    labelled: DataFrame,
    rows: int = 12_000,
    most_voters: int = 256,
    least_gain: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on about ``rows`` labelled texts.  Without toxic examples every text gets the same low score."""
    usable = labelled.filter(F.col(label_col).isNotNull()).select(id_col, text_col, label_col)
    chosen = bounded_sample(usable, rows, id_col).select(
        F.monotonically_increasing_id().alias("number"), F.col(text_col).alias("text"), F.col(label_col).cast("boolean").alias("toxic")
    )
    path = new_output_dir(labelled.sparkSession, "toxicity-sample")
    chosen.repartition(SAMPLE_PARTS).write.parquet(path)
    sample = labelled.sparkSession.read.parquet(path)
    numbers, toxic = (c.to_numpy() for c in sample.select("number", "toxic").toArrow().sort_by("number").columns)
    if not toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
    voters = np.sort(_pick_voters(sample, int(toxic.sum()), int((~toxic).sum()), most_voters, least_gain))
    votes = np.zeros((len(toxic), len(voters)))
    fired = _find_features(sample, voters).toArrow()
    votes[np.searchsorted(numbers, fired.column(0).to_numpy()), np.searchsorted(voters, fired.column(1).to_numpy().view(np.uint64))] = 1
    weights, bias = _regress(votes, label_model(votes, toxic))
    return ToxicityModel(voters, weights, bias)


def _odds(block: Block, model: ToxicityModel) -> np.ndarray:
    """Log odds of each text: the bias, and once the weight of each voter that fires."""
    odds = np.full(len(block), model.bias)
    if not len(model.features):
        return odds
    hashes, texts = _features(block)
    # A small table of hash ends sorts out almost every feature before the exact search.
    maybe = np.zeros(1 << 16, bool)
    maybe[(model.features & np.uint64(0xFFFF)).astype(int)] = True
    near = maybe[(hashes & np.uint64(0xFFFF)).astype(np.int32)]
    hashes, texts = hashes[near], texts[near]
    at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
    fires = model.features[at] == hashes
    pairs = np.unique(texts[fires] * len(model.features) + at[fires])
    np.add.at(odds, pairs // len(model.features), model.weights[pairs % len(model.features)])
    return odds


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``score``, the probability that it is toxic."""
    given = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.concatenate([np.empty(0), *(_odds(block, model) for block in blocks(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    return given.mapInArrow(score, f"doc_id {dict(given.dtypes)['doc_id']}, score double")
