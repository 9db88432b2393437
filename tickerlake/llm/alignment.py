"""How the tokens of two tokenizers correspond, and how often each pair of tokens corresponds in a corpus.

Each text, with a space before it, is encoded by a byte-level BPE (side A) and by a sentencepiece model (side B).  Where
tokens of both sides end at the same byte, a group ends; two tokens are linked if their bytes overlap.  A pair's count is
the number of documents that hold it linked.  Counts take two passes over data that never has to fit in memory:

1. Tasks encode the texts word by word.  After some million words a task ends a *run*: a zstd-compressed row with its
   documents, and, radix-partitioned by the lowest digit of the A id, its pairs with the documents that hold each.
2. Each radix partition merges its parts of all runs with a heap.  Pairs come out with all those of one A id together,
   so their counts and the highest of them are known before the next A id starts.  What each run needs to know of its
   own pairs streams back to it, in its own order, and its documents add up.

No step gathers the documents of a pair, so a pair that every document holds costs a run one record.  A partition holds
the compressed pairs of all runs at once: raise ``PARTITIONS`` with the corpus, and ``RUN_WORDS`` with the memory.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte by byte.  Rows that repeat a
document are documents of their own.
"""

from __future__ import annotations

import functools
import heapq
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.byte_pairs import AFTER_SIGN, portions
from tickerlake.session import new_output_dir

PARTITIONS = 256
RUN_WORDS = 500_000
MOST_WORDS = 150_000
#: Words of one text, or texts, after which new words are aligned, all at once.
LEARN_WORDS, LEARN_TEXTS = 50_000, 500
#: Bits of a B id, and of both ids, in a pair's number; the radix digit stands above them.
B_BITS, PAIR_BITS = 24, 48
#: Entries of a run that the heap merge holds as Python numbers at once.
READ_AHEAD = 512
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Aligner:
    """Aligns words, and numbers each that it has seen.  Number 0 is for words that a tokenizer doesn't give back."""

    def __init__(self, bytes_path: str, pieces_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already take all cores
        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        tokens = [self.a.id_to_token(i).translate(BYTE_LEVEL) for i in range(self.a.get_vocab_size())]
        self.a_lengths = np.array([len(token) for token in tokens])
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.b_tokens = [piece_bytes(self.b, i) for i in range(self.b.vocab_size())]
        self.b_lengths = np.array([len(token) for token in self.b_tokens])
        self.b_space = [self.b.piece_to_id("▁")]
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.groups = [""]
        self.sizes = array("q", [0, 0, 0])  # A tokens, B tokens, groups
        self.pairs = array("q")
        self.stops = array("q", [0])  # where each word's pairs end

    def learn(self, words: list[str]) -> None:
        """Align each of these new words and the space before it."""
        a_side = self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        a_ids, b_ids, ends, known = [], [], [], len(self.groups)
        for word, a, b in zip(words, a_side, self.b.encode(words, num_threads=1)):
            b, data = b or self.b_space, (" " + word).encode()  # side B adds the space, but to no empty text
            if b"".join(map(self.b_tokens.__getitem__, b)) != data:
                self.words[word] = 0
                continue
            self.words[word] = known + len(ends)
            a_ids.append(a.ids)
            b_ids.append(b)
            ends.append(len(data))
        if ends:
            self._align(a_ids, b_ids, np.cumsum(ends))

    def _align(self, a_side: list[list[int]], b_side: list[list[int]], ends: np.ndarray) -> None:
        """Both sides of all words, end to end, and the byte after each word."""
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_side, b_side))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        # Two tokens overlap in one stretch of bytes, which ends where either does.
        edges = _distinct(np.concatenate([a_ends, b_ends]))
        left, right = a[np.searchsorted(a_ends, edges)], b[np.searchsorted(b_ends, edges)]
        self.pairs.frombytes((left % PARTITIONS << PAIR_BITS | left << B_BITS | right).tobytes())
        self.stops.frombytes((self.stops[-1] + np.searchsorted(edges, ends, "right")).tobytes())
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, i, j = [], 0, 0
        for x, y in zip((np.searchsorted(a_ends, shared) + 1).tolist(), (np.searchsorted(b_ends, shared) + 1).tolist()):
            groups.append(f"{','.join(a_text[i:x])}|{','.join(b_text[j:y])}")
            i, j = x, y
        cuts = np.searchsorted(shared, ends, "right")
        firsts = np.concatenate([[0], cuts[:-1]])
        self.groups += [";".join(groups[x:y]) for x, y in zip(firsts.tolist(), cuts.tolist())]
        sizes = np.column_stack([[len(ids) for ids in a_side], [len(ids) for ids in b_side], cuts - firsts])
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())


def _byte_level_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 as it is, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted({*range(256)} - {*printable})
    return {b: b for b in printable} | {0x100 + i: b for i, b in enumerate(others)}


BYTE_LEVEL = _byte_level_letters()


def piece_bytes(model: sentencepiece.SentencePieceProcessor, token: int) -> bytes:
    """What a piece stands for: one byte, or its text with spaces for U+2581."""
    piece = model.id_to_piece(token)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(token) else piece.replace("▁", " ").encode()


@functools.cache
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One for each Python worker, so that tasks share what it remembers."""
    return Aligner(bytes_path, pieces_path)


def pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as one zstd-compressed Arrow stream."""
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.LargeListArray.from_arrays(pa.array(ends), np.concatenate([np.empty(0, kind), *parts]).astype(kind))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _spread(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of stretches that start at ``firsts``."""
    return np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _finish_run(run: int, ids: list[int | None], documents: list[array], known: Aligner) -> Iterator[pa.RecordBatch]:
    """The rows of a run: its documents and words, then the pairs of each radix partition."""
    documents = [array("I") if 0 in words else words for words in documents]
    sizes = np.array([len(words) for words in documents])
    numbers = np.frombuffer(b"".join(documents), np.uint32)
    used = np.zeros(len(known.groups), bool)
    used[numbers] = True
    words, places = np.flatnonzero(used), (np.cumsum(used) - 1)[numbers]
    stops = np.array(known.stops)
    firsts, long = stops[words - 1], stops[words] - stops[words - 1]
    pairs, links = np.unique(np.array(known.pairs)[_spread(firsts, long)], return_inverse=True)
    # The distinct pairs of each document, from its distinct words.
    owner, word = np.divmod(_distinct(np.repeat(np.arange(len(documents)), sizes) * max(1, len(words)) + places), max(1, len(words)))
    held = links[_spread((np.cumsum(long) - long)[word], long[word])]
    once = _distinct(np.repeat(owner, long[word]) * max(1, len(pairs)) + held)
    holders = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
    cuts = np.searchsorted(pairs, np.arange(PARTITIONS + 1) << PAIR_BITS)
    stored = pack(
        doc_id=pa.array([ids], pa.list_(pa.int64())),
        sizes=lists([sizes], np.int64),
        words=lists([places], np.uint32),
        groups=pa.array([[known.groups[word] for word in words]], pa.list_(pa.string())),
        token_counts=lists([np.array(known.sizes).reshape(-1, 3)[words].ravel()], np.int64),
        pair_counts=lists([long], np.int64),
        links=lists([links], np.uint32),
    )
    yield pa.RecordBatch.from_pydict({"kind": ["documents"], "run": [run], "part": [-1], "data": [stored]})
    parts = [p for p in range(PARTITIONS) if cuts[p] < cuts[p + 1]]
    data = [pack(pair=pa.array(pairs[a:b]), documents=pa.array(holders[a:b])) for a, b in ((cuts[p], cuts[p + 1]) for p in parts)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(["pairs"] * len(parts), pa.string()), pa.array([run] * len(parts), pa.int64()), pa.array(parts, pa.int64()), pa.array(data, pa.binary())],
        names=["kind", "run", "part", "data"],
    )


def _merge_runs(table: pa.Table) -> pa.Table:
    """Count the pairs of one radix partition over all runs; for each run, twice each pair's count, plus 1 if it is the
    highest of its A id."""

    def entries(number: int, data: bytes) -> Iterator[tuple[int, int, int]]:
        pairs, documents = unpack(data).columns
        for at in range(0, len(pairs), READ_AHEAD):
            for pair, held in zip(pairs[at : at + READ_AHEAD].to_pylist(), documents[at : at + READ_AHEAD].to_pylist()):
                yield pair, number, held

    back = [array("q") for _ in range(len(table))]
    merged = heapq.merge(*(entries(n, data.as_py()) for n, data in enumerate(table.column("data"))))
    for _, side in groupby(merged, lambda entry: entry[0] >> B_BITS):
        seen, counts = [], Counter()
        for pair, number, held in side:
            seen.append((pair, number))
            counts[pair] += held
        highest = max(counts.values())
        for pair, number in seen:
            back[number].append(2 * counts[pair] + (counts[pair] == highest))
    data = pa.array([pack(found=pa.array(np.frombuffer(b, np.int64))) for b in back], pa.binary())
    return pa.table({"run": table.column("run"), "part": table.column("part"), "data": data})


def _add_up(stored: bytes, counted: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The documents of a run, from what is known of its pairs."""
    batch = unpack(stored)
    run = {name: batch.column(name)[0].values for name in batch.schema.names}
    found = np.concatenate([np.empty(0, np.int64), *(unpack(data).column(0).to_numpy() for data in counted)])
    sizes, words = run["sizes"].to_numpy(), run["words"].to_numpy()
    long, links = run["pair_counts"].to_numpy(), run["links"].to_numpy()

    def totals(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
        ends = np.cumsum(lengths)
        return sums[ends] - sums[ends - lengths]

    of_word = totals(np.column_stack([found & 1, found >> 1])[links], long)
    of_word = np.column_stack([run["token_counts"].to_numpy().reshape(-1, 3), of_word])
    n_a, n_b, n_groups, n_best, count_sum = totals(of_word[words], sizes).T
    groups, ends, ids = run["groups"].to_pylist(), np.cumsum(sizes), run["doc_id"]
    for at in range(0, len(ids), 256):
        rows = slice(at, min(at + 256, len(ids)))
        text = [";".join(map(groups.__getitem__, words[e - n : e].tolist())) for e, n in zip(ends[rows], sizes[rows])]
        numbers = [n_a, n_b, n_groups, n_a + n_b - n_groups, n_best, count_sum]
        columns = [ids[rows.start : rows.stop], *(pa.array(c[rows]) for c in numbers), pa.array(text, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in ALIGNED.split(", ")])


def align_tokens(
    documents: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: tokens of both sides, groups, links, how many links are the most common of their A token,
    the sum of all links' counts, and the groups as text (``a1,a2|b1;a3|b2``)."""
    spark, work = documents.sparkSession, new_output_dir(documents.sparkSession, "alignment")

    def make_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(bytes_path, pieces_path)
        run, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        waiting: list[tuple[array, list[str]]] = []

        def number_words() -> None:
            new = set().union(*(words for _, words in waiting)).difference(known.words)
            if new:
                known.learn(sorted(new))
            for numbers, words in waiting:
                numbers.extend(map(known.words.__getitem__, words))
            waiting.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids.append(doc_id)
                found.append(array("I"))
                for portion in portions(" " + text) if text else ():
                    waiting.append((found[-1], AFTER_SIGN.split(portion[1:])))
                    size += len(waiting[-1][1])
                    if len(waiting[-1][1]) >= LEARN_WORDS or len(waiting) >= LEARN_TEXTS:
                        number_words()
                if size >= RUN_WORDS or len(known.groups) > MOST_WORDS:
                    number_words()
                    yield from _finish_run(run, ids, found, known)
                    run, ids, found, size = run + 1, [], [], 0
                    if len(known.groups) > MOST_WORDS:
                        known.forget()
        number_words()
        if ids:
            yield from _finish_run(run, ids, found, known)
        known.forget()  # the worker lives on for other tasks, which need the memory

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, counted in zip(*batch.columns):
                yield from _add_up(stored.as_py(), counted.as_py() or [])

    runs = documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(make_runs, "kind string, run long, part long, data binary")
    runs.write.partitionBy("kind").option("compression", "none").parquet(work)
    stored = spark.read.schema("run long, part long, data binary, kind string").parquet(work)
    counted = stored.filter("kind = 'pairs'").select("run", "part", "data").groupBy("part")
    counted = counted.applyInArrow(_merge_runs, "run long, part long, data binary")
    of_run = counted.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "data"))).alias("parts"))
    joined = stored.filter("kind = 'documents'").select("run", "data").join(of_run, "run", "left")
    return joined.select("data", F.col("parts.data").alias("counted")).mapInArrow(add_up, ALIGNED)
