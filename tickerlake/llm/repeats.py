"""Remove passages that already stand earlier in the corpus, byte by byte, by suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document with a smaller id, or
earlier in the same one.  Matches never cross documents.

1. **Anchors.** Each window of ``length`` bytes is filed under its smallest hashed 16-byte gram, so equal windows share
   a key wherever they stand.  Neighbouring windows with the same anchor make one segment, of at most 184 bytes for
   windows of 100.  Segments whose key occurs once hold nothing that repeats, and need not be looked at again.
2. **Copies.** Of equal segments all but the first go whole.
3. **Suffix sorting.** Different segments under one key can still share windows.  Tasks take a megabyte or so of them,
   build the Burrows-Wheeler transform, and extend intervals backwards breadth first: the interval of every string of
   1, 2, 3, ... bytes marks where neighbouring suffixes part.  The expansion stops at ``length``; suffixes not parted by
   then begin with the same window.
4. A key with very many different segments (a line that half of all documents hold) would be one task's work.  Its
   windows are matched by a 128-bit hash instead, which any number of tasks can share.

A null text is empty.  Rows without a ``doc_id`` are returned whole and compared with nothing.  Rows that repeat a
``doc_id`` are one document: what repeats in one of them is cut from each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.textblocks import Block, blocks, mix, running_hash, span_hash
from tickerlake.session import new_output_dir

GRAM = 16
#: Bytes of segments that are sorted together, and above which a single key is matched by window hashes.
SORTED_BYTES = 1 << 20
#: Stretches around an anchor that are compared before segments are sorted.
STRETCHES = 4
SPANS = "doc_id long, start long, stop long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest value, the first of equal ones, in each ``width`` neighbouring values."""
    least, at, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        at = np.where(later, at[step:], at[:-step])
        reach += step
    return at


def _segments(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, key and content hash of every segment of the block."""
    size = len(block.data)
    if size < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sums = running_hash(block.data)
    places = np.arange(size - GRAM + 1)
    grams = span_hash(sums, places, places + GRAM)
    anchor = _least(grams, length - GRAM + 1)
    row = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= block.offsets[1:][row]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | (anchor[1:] != anchor[:-1])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    content = span_hash(sums, starts, ends + length)
    row = row[starts]
    return row, starts - block.offsets[row], ends - starts + 1, grams[anchor[starts]].view(np.int64), content.view(np.int64)


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by prefix doubling; a suffix that ends comes first.

    Each round sorts only the suffixes that are still tied with others.
    """
    size = len(text)
    packed = np.zeros(size, np.int64)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(7, np.int64)])
    for i in range(7):
        packed = packed * 258 + padded[i : i + size]
    order = np.argsort(packed)
    tied, keys = np.arange(size), packed[order]  # places in the order, and what they were sorted by
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1  # what follows the last byte
    reach = 7
    while True:
        opens = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(opens, np.arange(len(tied)), 0))]
        tied = tied[~(opens & np.append(opens[1:], True))]
        if reach >= depth or not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + reach, size)] + 1
        within = np.argsort(keys)
        order[tied], keys = suffixes[within], keys[within]
        reach *= 2


def shared_prefix_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and for each the number of its group: suffixes with ``length`` first bytes in common.

    Intervals of ever longer strings are found from those of strings one byte shorter by stepping back through the
    Burrows-Wheeler transform.  An interval is followed only if its end parts two suffixes not parted before.
    """
    text = np.append(text.astype(np.int64) + 1, 0)  # an end that sorts before every byte
    size = len(text)
    order = _suffix_order(text, length)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    before = text[order - 1]  # the transform
    back = np.where(order > 0, place[order - 1], -1)
    parted = np.zeros(size + 1, bool)
    parted[[0, 1, size]] = True  # the end of the text comes first and is a group of its own
    lows, highs = np.array([0]), np.array([size - 1])
    owner_at = np.full(size + 2, -1, np.int64)
    for _ in range(length):
        counts = highs - lows + 1
        owner = np.repeat(np.arange(len(lows)), counts)
        entry = np.arange(counts.sum()) + np.repeat(lows - np.cumsum(counts) + counts, counts)
        entry, owner = entry[back[entry] >= 0], owner[back[entry] >= 0]
        target = back[entry] + 1
        owner_at[target] = owner * 258 + before[entry]
        opens = np.sort(target[owner_at[target - 1] != owner_at[target]]) - 1
        closes = np.sort(target[owner_at[target + 1] != owner_at[target]]) - 1
        owner_at[target] = -1
        new = ~parted[closes + 1]
        lows, highs = opens[new], closes[new]
        parted[highs + 1] = True
        if not len(lows):
            break
    return order[1:], np.cumsum(parted[1:size]) - 1


def _may_share(rows: pa.Table, length: int) -> np.ndarray:
    """Which segments can hold a window of another one; the others need no sorting.

    Equal windows have their anchors at the same place.  With the bytes around the anchor cut into steps, a shared window
    spans all but one of ``STRETCHES`` steps, so one of as many stretches around both anchors must be the same.
    """
    pieces = rows.column("bytes").combine_chunks()
    (block,) = blocks(pieces.cast(pa.large_binary()).view(pa.large_string()), rows.nbytes)
    sums = running_hash(block.data)
    places = np.arange(len(block.data) - GRAM + 1)
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(places)]
    hits = np.flatnonzero(span_hash(sums, places, places + GRAM) == rows.column("key").to_numpy().view(np.uint64)[owner])
    anchor = hits[np.searchsorted(owner[hits], np.arange(len(block)))]
    step = (length - GRAM) // STRETCHES
    shared = np.zeros(len(block), bool)
    for before in range(STRETCHES):
        starts, ends = anchor - before * step, anchor + GRAM + (STRETCHES - 1 - before) * step
        inside = np.flatnonzero((starts >= block.offsets[:-1]) & (ends <= block.offsets[1:]))
        _, kind, count = np.unique(span_hash(sums, starts[inside], ends[inside]), return_inverse=True, return_counts=True)
        shared[inside] |= count[kind] > 1
    return shared


def _repeated_windows(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the segments' windows that stand earlier in other segments."""
    rows = rows.filter(pa.array(_may_share(rows, length)))
    if not len(rows):
        return pa.RecordBatch.from_pydict({name: pa.array([], pa.int64()) for name in ("doc_id", "start", "stop")})
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    pieces = [np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("bytes")]
    sizes = np.array([len(x) for x in pieces])
    text = np.concatenate(pieces)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, group = shared_prefix_groups(text, length)
    whole = (inside + length <= sizes[owner])[order]
    order, group = order[whole], group[whole]
    first = np.full(int(group.max(initial=0)) + 1, len(text))
    np.minimum.at(first, group, order)
    later = np.sort(order[order > first[group]])
    breaks = np.flatnonzero(np.diff(later, prepend=-2) != 1) if len(later) else np.empty(0, int)
    breaks = np.union1d(breaks, np.flatnonzero(np.diff(owner[later], prepend=-1) != 0)) if len(later) else breaks
    ends = np.append(breaks[1:], len(later)) - 1 if len(breaks) else breaks
    opens, closes = later[breaks], later[ends]
    start = rows.column("start").to_numpy()[owner[opens]] + inside[opens]
    ids = rows.column("doc_id").to_numpy()[owner[opens]]
    return pa.RecordBatch.from_pydict({"doc_id": ids, "start": start, "stop": start + closes - opens + length})


def repeated_spans(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, stop``: stretches of bytes that stand earlier in the corpus; they may overlap."""
    spark = documents.sparkSession
    work = new_output_dir(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}", compression="zstd")
        return spark.read.parquet(f"{work}/{name}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, *columns = _segments(block, length)
                ids = batch.column(0).take(pa.array(row + block.first_row))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "start", "windows", "key", "content"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    segments = stored(texts.mapInArrow(cut, "doc_id long, start long, windows long, key long, content long"), "segments")
    often = segments.groupBy("key").count().filter("count > 1").select("key")
    repeated = stored(segments.join(often, "key"), "repeated")
    same = ["key", "content", "windows"]
    distinct = stored(repeated.groupBy(*same).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")), "distinct")
    copies = repeated.join(distinct.filter("copies > 1").select(*same, "first"), same).filter("struct(doc_id, start) > first")
    copied = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))

    sizes = distinct.groupBy("key").agg(F.count("*").alias("kinds"), F.sum(F.col("windows") + length).alias("size"))
    mixed = distinct.join(sizes.filter("kinds > 1"), "key").select("key", "size", "first.*", "windows")
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("windows").cast("int") + (length - 1))
    mixed = stored(mixed.join(texts, "doc_id").select("key", "size", "doc_id", "start", piece.alias("bytes")), "mixed")

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if rows.nbytes < SORTED_BYTES:
                continue
            keys, size = rows.column("key").to_numpy(), np.cumsum([len(x.as_buffer()) for x in rows.column("bytes")])
            ends = np.flatnonzero(np.diff(keys)) + 1  # rows at which a key is complete
            done = 0
            while len(ends) and size[ends[-1] - 1] - (size[done - 1] if done else 0) >= SORTED_BYTES:
                enough = np.searchsorted(size[ends - 1], (size[done - 1] if done else 0) + SORTED_BYTES)
                yield _repeated_windows(rows.slice(done, ends[enough] - done), length)
                done = int(ends[enough])
                ends = ends[enough + 1 :]
            held = rows.slice(done).combine_chunks().to_batches()
        if held:
            yield _repeated_windows(pa.Table.from_batches(held), length)

    small = mixed.filter(F.col("size") <= SORTED_BYTES).select("key", "doc_id", "start", "bytes")
    sorted_out = small.repartition("key").sortWithinPartitions("key").mapInArrow(sort_blocks, SPANS)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2).cast(pa.large_binary()).view(pa.large_string())):
                row = np.repeat(np.arange(len(block)), np.maximum(np.diff(block.offsets) - length + 1, 0))
                inside = np.arange(len(row)) - np.searchsorted(row, row)
                at = block.offsets[row] + inside
                hashed = span_hash(running_hash(block.data), at, at + length)
                second = span_hash(running_hash(block.data[::-1]), len(block.data) - at - length, len(block.data) - at)
                row = row + block.first_row
                columns = [batch.column(0).take(pa.array(row)), batch.column(1).to_numpy()[row] + inside, mix(hashed).view(np.int64), second.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["doc_id", "start", "a", "b"])

    large = mixed.filter(F.col("size") > SORTED_BYTES).select("doc_id", "start", "bytes")
    windows = stored(large.mapInArrow(hash_windows, "doc_id long, start long, a long, b long"), "windows")
    firsts = windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places"))
    later = windows.join(firsts.filter("places > 1"), ["a", "b"]).filter("struct(doc_id, start) > first")
    return copied.union(sorted_out).union(later.select("doc_id", "start", F.col("start") + length))


def remove_repeats(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its size in bytes, the removed ``spans`` (merged, in order) and the bytes that are ``kept``."""
    spans = repeated_spans(documents, length, id_col, text_col)
    listed = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("found"))
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, merged, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                removed: list[list[int]] = []
                if found.is_valid:
                    starts, stops = (found.values.field(i).to_numpy() for i in (0, 1))
                    order = np.lexsort([stops, starts])
                    for start, stop in zip(starts[order].tolist(), np.minimum(stops[order], len(whole)).tolist()):
                        if removed and start <= removed[-1][1]:
                            removed[-1][1] = max(removed[-1][1], stop)
                        elif start < stop:
                            removed.append([start, stop])
                edges = [0, *(x for pair in removed for x in pair), len(whole)]
                sizes.append(len(whole))
                merged.append([{"start": a, "stop": b} for a, b in removed])
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(merged, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    joined = texts.join(listed, "doc_id", "left").select("doc_id", "text", "found")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
