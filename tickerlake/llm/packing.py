"""Pack documents into training sequences so that each sequence holds texts with words in common.

Documents are first sorted by content over the whole corpus, so that those with telling terms in common stand close
together wherever they were stored.  The sort key is a weighted min-hash: two documents agree in it about as often as the
rare terms of one are also those of the other.

A document longer than the window fills whole sequences with itself; only its remainder has to share.  Remainders are
packed shard by shard in that order: a shard is an inverted index in memory over a few thousand documents, scored by BM25 with
document frequencies from the whole corpus.  The longest remainder seeds a sequence, its best unused neighbours fill
the window, the last of them is cut to fit, and what is left of it stays in the index.  What no longer fills a window
moves on to the next shard of the same task, and at a task's end into sequences whose lengths are powers of two, which
need no padding.

Terms are token ids, so their number is bounded by the vocabulary.  Every token lies in exactly one piece.  A null
text counts as empty: its end id alone is packed.  Rows that repeat a ``doc_id`` are all packed, but share a sequence only
where nothing else is left to fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tokens import tokenizer
from tickerlake.session import new_output_dir

SHARD_DOCUMENTS = 2000
#: Terms of a shard whose scores are kept for all of its documents, since most of them hold the term.
COMMON_TERMS = 2000
K1, B = 1.2, 0.75
#: Min-hashes in the sort key; each orders the documents that agree in those before it.
KEY_TERMS = 3
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces handed to Spark at once.
BATCH = 2000


@dataclass
class Remainder:
    """What is not packed yet of a document: its tokens from ``start`` on, and the document's terms."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    terms: np.ndarray
    counts: np.ndarray


class _Sequences:
    """Collects pieces and numbers the sequences of a task; the task's number keeps them apart from all others."""

    def __init__(self) -> None:
        self.sequence = TaskContext.get().partitionId() << 40
        self.offset = 0
        self.rows: list[tuple] = []

    def add(self, rest: Remainder, length: int) -> None:
        """Move the first ``length`` tokens of the remainder into the open sequence."""
        ids = rest.ids[:length]
        self.rows.append((rest.doc_id, rest.start, length, ids.astype("<u4").tobytes(), rest.doc_tokens, self.sequence, self.offset))
        self.offset += length
        rest.start, rest.ids = rest.start + length, rest.ids[length:]

    def close(self) -> None:
        self.sequence, self.offset = self.sequence + 1, 0

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*self.rows), kinds)]
            self.rows = []
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in PIECES.split(", ")])


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids with ``end_id``, in the smallest type that holds the vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            ids = pa.array([encoder.encode(text.as_py() or "").tobytes() + end for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, ids binary")


def document_frequencies(encoded: DataFrame, kind: np.dtype, terms: int) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(terms + 1, np.int64), 0
        for batch in batches:
            for ids in batch.column(0):
                found[np.unique(np.frombuffer(ids.as_buffer(), kind))] += 1
            rows += batch.num_rows
        found[terms] = rows
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["term", "documents"])

    counted = encoded.select("ids").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    total = np.zeros(terms + 1, np.int64)
    for term, number in counted.collect():  # no more rows than the vocabulary has
        total[term] = number
    return int(total[terms]), total[:terms]


def sort_by_content(encoded: DataFrame, kind: np.dtype, weights: np.ndarray, frequencies: np.ndarray) -> DataFrame:
    """The documents in an order in which those with rare terms in common are neighbours."""
    # The term that wins a race is drawn in proportion to its weight, and is the same in all documents that hold it.
    races = np.random.default_rng(0).exponential(size=(KEY_TERMS, len(weights))) / weights
    races[:, frequencies < 2] = np.inf  # leads to no other document
    races = races.astype(np.float32)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = []
            for ids in batch.column(1):
                ids = np.frombuffer(ids.as_buffer(), kind)
                # The row's place comes last, so that many equal documents can be dealt to several tasks.
                keys.append(ids[races[:, ids].argmin(axis=1)].astype(">u4").tobytes() + place.to_bytes(8, "big"))
                place += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["doc_id", "ids", "key"])

    keyed = encoded.mapInArrow(add_keys, "doc_id long, ids binary, key binary")
    return keyed.repartitionByRange("key").sortWithinPartitions("key").select("doc_id", "ids")


def _pack_shard(pool: list[Remainder], weights: np.ndarray, mean_length: float, window: int, out: _Sequences) -> list[Remainder]:
    """Fill sequences from the pool as long as it can fill one; returns what is left."""
    sizes = np.array([len(rest.terms) for rest in pool])
    owners, terms = np.repeat(np.arange(len(pool)), sizes), np.concatenate([rest.terms for rest in pool])
    counts = np.concatenate([rest.counts for rest in pool])
    long = np.repeat([rest.doc_tokens / mean_length for rest in pool], sizes)
    scores = weights[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * long))
    order = np.argsort(terms, kind="stable")
    owners, scores = owners[order], scores[order]
    starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    lengths = np.diff(starts)
    common = np.argsort(-lengths, kind="stable")[:COMMON_TERMS]
    common = common[lengths[common] > len(pool) / 100]
    row = np.full(len(weights), -1)
    row[common] = np.arange(len(common))
    table = np.zeros((len(common), len(pool)), np.float32)
    rows = np.repeat(row, lengths)
    table[rows[rows >= 0], owners[rows >= 0]] = scores[rows >= 0]
    left = np.array([len(rest.ids) for rest in pool])
    total = int(left.sum())
    known: dict[int, int] = {}
    document = np.array([i if rest.doc_id is None else known.setdefault(rest.doc_id, i) for i, rest in enumerate(pool)])
    repeated = bool((document != np.arange(len(pool))).any())
    for seed in np.argsort(-left, kind="stable"):
        if total < window:
            break
        if not left[seed]:
            continue
        rows = row[pool[seed].terms]
        rare = pool[seed].terms[rows < 0]
        first, length = starts[rare], lengths[rare]
        at = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        near = np.bincount(owners[at], scores[at], len(pool)) + table[rows[rows >= 0]].sum(axis=0)
        near[seed] = np.inf
        unused = np.flatnonzero(left)
        nearest = unused[np.argsort(-near[unused], kind="stable")]
        if repeated:  # a document's further rows come after all other documents
            once = np.sort(np.unique(document[nearest], return_index=True)[1])
            nearest = np.concatenate([nearest[once], np.delete(nearest, once)])
        for other in nearest:
            taken = min(int(left[other]), window - out.offset)
            out.add(pool[other], taken)
            left[other] -= taken
            total -= taken
            if out.offset == window:
                break
        out.close()
    return [rest for rest in pool if len(rest.ids)]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all sequences: where each lies in its document and in its sequence, and its ids (32 bits each)."""
    spark, encoder = documents.sparkSession, tokenizer(tokenizer_path)
    kind, vocabulary = encoder.kind, encoder.library.get_vocab_size()
    work = new_output_dir(spark, "packing")
    encode_documents(documents, tokenizer_path, end_id, id_col, text_col).write.parquet(work)
    encoded = spark.read.parquet(work)
    rows, frequencies = document_frequencies(encoded, kind, vocabulary)
    mean_length = max(1.0, (encoded.agg(F.sum(F.length("ids"))).first()[0] or 0) / kind.itemsize / max(rows, 1))
    weights = np.log(1 + (rows - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, pool = _Sequences(), []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), kind)
                terms, counts = np.unique(ids, return_counts=True)
                rest = Remainder(doc_id, 0, ids, len(ids), terms.astype(np.int64), counts)
                while len(rest.ids) >= window:
                    out.add(rest, window)
                    out.close()
                if len(rest.ids):
                    rest.ids = rest.ids.copy()  # lets go of the batch
                    pool.append(rest)
                if len(pool) >= SHARD_DOCUMENTS:
                    pool = _pack_shard(pool, weights, mean_length, window, out)
                yield from out.batches(BATCH)
        if pool:
            pool = _pack_shard(pool, weights, mean_length, window, out)
        total = sum(len(rest.ids) for rest in pool)
        while total:
            room = 1 << (total.bit_length() - 1)
            while out.offset < room:
                out.add(pool[0], min(len(pool[0].ids), room - out.offset))
                pool = pool if len(pool[0].ids) else pool[1:]
            total -= room
            out.close()
        yield from out.batches(1)

    return sort_by_content(encoded, kind, weights, frequencies).mapInArrow(pack, PIECES)
