"""Language identification: averaged embeddings of hashed subwords, a linear softmax, and calibrated rejection.

A text's vector is the mean of the embeddings of all its byte sequences of two to four bytes, hashed to a fixed
number of rows.  Embeddings and the linear layer are trained together by stochastic gradient descent in numpy, on a
bounded sample.  Part of that sample is held back to fit a temperature, which turns scores into probabilities, and
the score below which a prediction is rejected.

As the model is linear after the mean, prediction needs one small table: what each hashed subword adds to each
language's score.  A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.textblocks import FOLD_CASE, Block, blocks

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: What a subword adds to each language's score, by hash; the last row is for positions that hold none.
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def _subwords(block: Block) -> Iterator[np.ndarray]:
    """For each subword length, the hash of the subword that starts at every byte; BUCKETS where a text ends before."""
    data = FOLD_CASE[block.data].astype(np.uint32)
    packed = data.copy()
    for size in range(2, max(SIZES) + 1):
        if len(data) >= size:
            packed[: 1 - size] |= data[size - 1 :] << np.uint32(8 * (size - 1))
        hashed = (((packed ^ np.uint32(size * 0x01000193)) * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32)
        for back in range(1, size):
            ends = block.offsets[1:] - back
            hashed[ends[ends >= 0]] = BUCKETS
        if size in SIZES:
            yield hashed


def _scores(block: Block, model: LanguageModel) -> np.ndarray:
    """Calibrated probability of each language for each text."""
    total = np.zeros((len(block), len(model.languages)))
    found = np.zeros(len(block))
    filled = np.flatnonzero(np.diff(block.offsets) > 0)
    starts = block.offsets[:-1][filled]
    if len(starts):
        for hashed in _subwords(block):
            found[filled] += np.add.reduceat(hashed < BUCKETS, starts, dtype=np.int64)
            for language in range(len(model.languages)):
                total[filled, language] += np.add.reduceat(model.table[:, language][hashed], starts, dtype=np.float64)
    return _softmax((total / np.maximum(found, 1)[:, None] + model.bias) / model.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _sample_by_language(usable: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the rows (id, text, language), never over twice as many, chosen by a hash of their id.

    Every language has the same part in them; one with fewer rows than that gives all it has.
    """
    id_col, _, label_col = usable.columns
    counts = usable.groupBy(label_col).count().collect()
    if not counts:
        return usable
    shares = [F.lit(x) for name, count in counts for x in (name, min(1.0, rows / len(counts) / count))]
    place = F.pmod(F.xxhash64(F.lit(0), id_col), F.lit(1 << 30)) / F.lit(1 << 30)
    return usable.filter(place < F.element_at(F.create_map(*shares), F.col(label_col))).limit(2 * rows)


def train(
    labelled: DataFrame,
    rows: int = 4000,
    width: int = 16,
    passes: int = 6,
    rate: float = 0.6,
    precision: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit on about ``rows`` of the labelled texts, as many of each language, so that rare languages are learned too.

    ``precision`` is the share of accepted predictions that should be right; it sets the score for rejection.
    """
    usable = labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample = _sample_by_language(usable.select(id_col, text_col, label_col), rows).toArrow().sort_by(id_col)
    languages = tuple(sorted(set(sample.column(2).to_pylist()))) or (UNKNOWN,)
    truth = np.array([languages.index(x) for x in sample.column(2).to_pylist()], int)
    texts = []
    for chunk in sample.column(1).chunks:
        for block in blocks(chunk):
            hashed = list(_subwords(block))
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                seen, counts = np.unique(np.concatenate([h[a:b] for h in hashed]), return_counts=True)
                kept = seen < BUCKETS
                texts.append((seen[kept], counts[kept] / max(1, counts[kept].sum())))
    generator = np.random.default_rng(0)
    vectors = generator.normal(0, 0.1, (BUCKETS + 1, width))
    layer, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    order = generator.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    steps = max(1, passes * len(used))
    for step in range(passes * len(used)):
        i = used[step % len(used)]
        seen, share = texts[i]
        mean = share @ vectors[seen]
        error = _softmax(mean @ layer + bias)
        error[truth[i]] -= 1
        speed = rate * (1 - step / steps)
        back = layer @ error
        layer -= speed * np.outer(mean, error)
        bias -= 0.1 * speed * error
        vectors[seen] -= speed * len(seen) ** 0.5 * np.outer(share, back)
    vectors[BUCKETS] = 0
    table = (vectors @ layer).astype(np.float32)
    raw = np.array([share @ table[seen] + bias for seen, share in (texts[i] for i in held)]).reshape(-1, len(languages))
    temperature, least = _calibrate(raw, truth[held], precision)
    return LanguageModel(languages, table, bias, temperature, least)


def _calibrate(raw: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    """The temperature of least log loss, and the least score from which on predictions are right often enough."""
    if not len(raw):
        return 1.0, 0.0
    rows = np.arange(len(raw))
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(raw / t)[rows, truth] + 1e-12).sum())
    scores = _softmax(raw / temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    return float(temperature), float(best[order[good[-1]]]) if len(good) else 1.0


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``lang_pred``, its calibrated ``score``, and whether the score is high enough to be ``accepted``."""
    given = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            scores = [_scores(block, model) for block in blocks(batch.column(1))]
            scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            chosen = np.where(letters, scores.argmax(axis=1), len(model.languages))
            score = np.where(letters, scores.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[chosen], pa.string()), pa.array(score), pa.array(letters & (score >= model.least_score))],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    kind = dict(given.dtypes)["doc_id"]
    return given.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
