"""Near-duplicate documents: fast similarity sketches, banding, and exact verification.

A document is the set of its runs of ``words`` neighbouring words.  A sketch has a fixed number of bins.  In each
round every shingle is hashed anew into one bin, which keeps the smallest value of the earliest round that reached it;
after as many rounds as there are bins, each further round is sent whole to one bin, so none stays empty.  A long text
fills its bins in a round or two, and bins agree as often as the sets are similar, with concentration bounds.

Bands of bins then give candidates.  With 32 bands of 4 bins, two sets at the threshold of 0.8 share no band once in
twenty million pairs.  A pair whose sketches agree in less than 0.6 of their bins is not looked at further, which
meets a linked pair about as rarely.  Every link is confirmed on the full sets:

* documents with equal sets are one class, kept by its smallest id, so copies never meet each other;
* each band bucket proposes its smallest class to all others, and every class is first compared with the one of
  these whose sketch is most like its own;
* what the links so far leave apart, although it shares a bucket, is then compared inside the bucket: first by
  sketches, then, where these agree enough, by an inverted index of the sets that counts what each has in common with
  all others.  Two sets that share several buckets meet in the first one only.  No pairs are written out.  A large
  bucket is cut into blocks, and only members outside its largest component meet all of them.

A document without words has an empty set and is linked with nothing.  One with fewer words than a shingle has is a
single shingle.  A null ``doc_id`` comes after all others: such a row joins its class, but stays only if the class has
no id at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.textblocks import FOLD_CASE, Block, blocks, find_words, mix, running_hash, span_hash
from tickerlake.session import new_output_dir

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Sets in a part of a bucket; two parts meet in a block.
BLOCK = 1000
#: By how much the share of equal bins may fall short of the similarity asked for.
SLACK = 0.2
_EMPTY = np.uint64((1 << 64) - 1)
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: Block, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; A-Z are lower-cased, white space parts words."""
    folded = Block(block.first_row, FOLD_CASE[block.data], block.offsets)
    found = find_words(folded)
    hashes = np.concatenate([span_hash(running_hash(folded.data), found.starts, found.ends), np.zeros(words, np.uint64)])
    counts = np.diff(found.first)
    total = len(found.starts)
    left = np.repeat(found.first[1:], counts) - np.arange(total)  # words from here to the text's end
    shingles = np.zeros(total, np.uint64)
    for place in range(words):
        shingles += np.where(left > place, hashes[place : place + total] * _PLACES[place], 0).astype(np.uint64)
    shingles = mix(shingles)
    ends = np.where(counts > 0, found.first[:-1] + np.maximum(counts - words + 1, 1), found.first[:-1])
    return [np.unique(shingles[a:b], sorted=True) for a, b in zip(found.first[:-1], ends)]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BINS values for each set; rows of empty sets are all empty."""
    bins = np.full((len(sets), BINS), _EMPTY)
    flat = bins.reshape(-1)
    sizes = np.array([len(s) for s in sets], int)
    open_sets = np.flatnonzero(sizes)
    for turn in range(2 * BINS):
        if not len(open_sets):
            break
        items = np.concatenate([sets[i] for i in open_sets])
        owner = np.repeat(open_sets, sizes[open_sets])
        hashed = mix(items + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        where = (hashed & np.uint64(BINS - 1)).astype(int) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + where, (np.uint64(turn) << np.uint64(55)) | (hashed >> np.uint64(9)))
        open_sets = open_sets[(bins[open_sets] == _EMPTY).any(axis=1)]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """Each band's bins, cut to 16 bits and joined to one number; together they are the whole sketch."""
    return np.ascontiguousarray((bins & np.uint64(0xFFFF)).astype(np.uint16)).view(np.int64)


def _bins(bands: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The 16-bit bins of a column of band keys, one row for each sketch."""
    flat = bands.combine_chunks() if isinstance(bands, pa.ChunkedArray) else bands
    return np.ascontiguousarray(flat.flatten().to_numpy()).view(np.uint16).reshape(-1, BINS)


def _least_equal(percent: int) -> float:
    return BINS * (percent / 100 - SLACK)


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (a 128-bit hash of the set) and ``bands`` of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                keys = [[int(mix(s * p).sum(dtype=np.uint64).view(np.int64)) for s in sets] for p in _PLACES[:2]]
                bands = band_keys(sketch(sets))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first_row, len(block)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys[0], pa.int64()),
                        pa.array(keys[1], pa.int64()),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = pa.array([s.tobytes() for s in shingle_sets(block, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), sets], names=["doc_id", "shingles"])

    return texts.mapInArrow(cut, "doc_id long, shingles binary")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share at least ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select([0, 1]).filter(pa.array(linked))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """For each ``a`` of the pairs the ``b`` whose sketch is most like its own, if that allows the similarity."""
    left = classes.select(F.col("class").alias("a"), F.col("bands").alias("of_a"))
    right = classes.select(F.col("class").alias("b"), F.col("bands").alias("of_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = (_bins(batch.column(2)) == _bins(batch.column(3))).sum(axis=1)
            found = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(equal, pa.int64())], names=["a", "b", "equal"])
            yield found.filter(pa.array(equal >= _least_equal(percent)))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(compare, "a long, b long, equal long").groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))


def _bucket_sizes(apart: DataFrame) -> DataFrame:
    """Each bucket's ``largest`` component, and in how many parts all its members and those of other components are cut."""

    def parts(members: Column) -> Column:
        return F.greatest(F.ceil(members / BLOCK), F.lit(1)).cast("int")

    components = apart.groupBy("band", "component").agg(F.count("*").alias("members"))
    buckets = components.groupBy("band").agg(F.sum("members").alias("members"), F.max(F.struct("members", "component")).alias("largest"))
    others = parts(F.col("members") - F.col("largest.members")).alias("other_parts")
    return buckets.select("band", F.col("largest.component").alias("largest"), parts(F.col("members")).alias("parts"), others)


def _in_blocks(apart: DataFrame, sizes: DataFrame) -> DataFrame:
    """``band, class, component`` once for each block (``low``, ``high``) of its bucket in which it takes part.

    Of two components one is not the largest.  So only members outside the largest meet all others, part by part, and a
    large bucket with few of them is copied once, not once for each of its parts.
    """
    hashed = F.xxhash64("class")
    part, other_part = F.pmod(hashed, F.col("parts")).cast("int"), F.pmod(hashed, F.col("other_parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("other_parts") - 1), lambda low: F.struct(low.alias("low"), part.alias("high")))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda high: F.struct(other_part.alias("low"), high.alias("high")))
    blocks_of = F.when(F.col("component") == F.col("largest"), met).otherwise(F.array_union(met, meets))
    placed = apart.join(sizes, "band").select("band", "class", "component", F.explode(blocks_of).alias("block"))
    return placed.select("band", "class", "component", "block.low", "block.high")


def _alike_in_blocks(blocked: DataFrame, percent: int) -> DataFrame:
    """The rows (``band, class, component``) whose sketch agrees enough with one of another component in the block.

    Only the first bucket that two classes share counts.
    """

    def compare(block: pa.Table) -> pa.Table:
        _, component = np.unique(block.column("component").to_numpy(), return_inverse=True)
        bins = _bins(block.column("bands"))
        keys, band = bins.view(np.int64), block.column("band")[0].as_py()
        alike = np.zeros(len(bins), bool)
        for i in np.flatnonzero(component != np.bincount(component).argmax()):
            near = np.flatnonzero(((bins == bins[i]).sum(axis=1) >= _least_equal(percent)) & (component != component[i]))
            near = near[keys[i][(keys[near] == keys[i]).argmax(axis=1)] == band]
            alike[near] = True
            alike[i] |= len(near) > 0
        return block.select(["band", "class", "component"]).filter(pa.array(alike))

    return blocked.groupBy("band", "low", "high").applyInArrow(compare, "band long, class long, component long").distinct()


def _compare_blocks(apart: DataFrame, percent: int) -> DataFrame:
    """Links between components inside each block (``band, low, high``), one for each two components at most."""

    def compare(block: pa.Table) -> pa.Table:
        names = block.column("class").to_numpy()
        kinds, component = np.unique(block.column("component").to_numpy(), return_inverse=True)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        largest = np.bincount(component).argmax()
        links = {}
        for i in np.flatnonzero(component != largest):  # of two components one is not the largest
            first, last = np.searchsorted(tokens, sets[i], "left"), np.searchsorted(tokens, sets[i], "right")
            length = last - first
            where = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            shared = np.bincount(owners[where], minlength=len(sets))
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (component != component[i])
            for j in np.flatnonzero(near):
                links.setdefault(tuple(sorted((component[i], component[j]))), (names[i], names[j]))
        found = np.array(list(links.values()), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return apart.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its set's size and the smallest id it is linked with, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept``; one document of each component is kept.
    """
    spark = documents.sparkSession
    work = new_output_dir(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, words), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    banded = classes.filter("class IS NOT NULL").select("class", "n_shingles", F.explode("bands").alias("band"))
    least = F.min(F.struct("class", "n_shingles"))
    centres = banded.groupBy("band").agg(least.alias("least"), F.count("*").alias("members")).filter("members > 1")
    centres = centres.select("band", F.col("least.class").alias("centre"), F.col("least.n_shingles").alias("centre_size"))
    buckets = stored(banded.join(centres, "band"), "buckets")
    sized = 100 * F.least("n_shingles", "centre_size") >= percent * F.greatest("n_shingles", "centre_size")
    stars = buckets.filter(F.col("class") > F.col("centre")).filter(sized)
    stars = stars.select(F.col("class").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stored(_promising(stars, classes, percent), "stars")

    def sets_of(ids: DataFrame, name: str) -> DataFrame:
        return stored(_sets(texts.join(ids.distinct(), "doc_id", "left_semi"), words), name)

    sets = sets_of(stars.select(F.col("a").alias("doc_id")).union(stars.select("b")), "sets")
    links = stored(_confirm(stars, sets, percent), "links")
    labels = connected_components(links)

    placed = buckets.join(labels, buckets["class"] == labels.node, "left")
    placed = placed.select("band", "class", F.coalesce("component", "class").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = stored(placed.join(split.select("band"), "band"), "apart")
    sizes = stored(_bucket_sizes(apart), "sizes-apart")
    alike = stored(_alike_in_blocks(_in_blocks(apart, sizes).join(classes.select("class", "bands"), "class"), percent), "alike")
    sets = sets_of(alike.select(F.col("class").alias("doc_id")), "sets-apart").withColumnRenamed("doc_id", "class")
    sizes = stored(_bucket_sizes(alike), "sizes-alike")
    more = stored(_compare_blocks(_in_blocks(alike, sizes).join(sets, "class"), percent), "more-links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    named = classes.join(labels, classes["class"] == labels.node, "left")
    named = stored(named.select(*same_set, F.coalesce("component", "class").alias("component_id")), "named")
    found = signed.select("doc_id", *same_set).join(named, same_set, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
