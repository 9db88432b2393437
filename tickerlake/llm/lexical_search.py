"""Ranked lexical search of a whole corpus for many queries at once, over an index stratified by length.

A term's score in a document rises with its count there, tf, and falls with the document's length, which counts by a
whole number m alone.  Documents of equal m form a stratum, so within it equal tf means equal score: postings are stored
by term and tf, and each score is computed once.  The highest tf of each term bounds what any document of a stratum can
reach for a query.  Each task visits its strata from the highest bound down and stops at the first that can't better the
query's worst hit so far; the tasks' best hits then meet.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  They are told apart by 64-bit
hashes of their bytes.  Queries are taken in blocks with a bounded number of terms, each against all documents.

Null texts, and texts without terms, match nothing and count in no average.  Rows that repeat a document or query are
ranked each; of equal scores the smallest id comes first, and a missing id last.  All numbers are exact: sums stay far
below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.textblocks import FOLD_CASE, Block, blocks, find_words, running_hash, span_hash
from tickerlake.session import new_output_dir

#: Bytes that part terms: all ASCII characters but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Distinct terms in a block of queries, and postings that a task indexes at once.
BLOCK_TERMS, BLOCK_POSTINGS = 50_000, 2_000_000
#: Length counts half: a document of average length has m = 100.
FIXED, PROPORTIONAL = 50, 50
LAST = np.iinfo(np.int64).max
HITS = "query long, doc_id long, score long"


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each term's hash and the row that it stands in."""
    folded = Block(block.first_row, FOLD_CASE[block.data], block.offsets)
    words = find_words(folded, SEPARATORS)
    return span_hash(running_hash(folded.data), words.starts, words.ends), np.repeat(np.arange(len(block)), np.diff(words.first))


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct terms of the queries, a bounded number at a time."""
    ids, terms, size = [], [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        found = [_terms(block)[0] for block in blocks(pa.array([row[1]], pa.string()))]
        ids.append(row[0])
        terms.append(np.unique(np.concatenate(found)))
        size += len(terms[-1])
        if size >= BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def count_terms(documents: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and the ``terms`` among the sorted ``wanted`` with their counts ``tf``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A small table of hash ends sorts out most other terms before the exact search.
        maybe = np.zeros(1 << 20, bool)
        maybe[(wanted & np.uint64(0xFFFFF)).astype(int)] = True
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, rows = _terms(block)
                n = np.bincount(rows, minlength=len(block))
                near = maybe[(hashes & np.uint64(0xFFFFF)).astype(np.int32)]
                hashes, rows = hashes[near], rows[near]
                at = np.searchsorted(wanted, hashes)
                known = wanted[np.minimum(at, len(wanted) - 1)] == hashes if len(wanted) else np.zeros(len(at), bool)
                found, tf = np.unique(rows[known] * max(1, len(wanted)) + at[known], return_counts=True)
                row, term = np.divmod(found, max(1, len(wanted)))
                ends = pa.array(np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (term, tf)]
                ids = batch.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), *lists], names=["doc_id", "n", "terms", "tf"])

    schema = "doc_id long, n long, terms array<int>, tf array<int>"
    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, schema)


class _Hits:
    """The best documents of each query so far."""

    def __init__(self, queries: int, most: int) -> None:
        self.most = most
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)  # what a document must reach

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        best = np.lexsort([ids, -scores])[: self.most]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.most:
            self.least[query] = scores[best[-1]]


def _search_block(m: np.ndarray, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, tf: np.ndarray, weights: np.ndarray, asked: np.ndarray, hits: _Hits) -> None:
    """Index documents, sorted by ``m``, and rank them for each query (a row of ``asked``: which terms it has)."""
    firsts = np.flatnonzero(np.diff(m, prepend=m[0] - 1))  # each stratum's first document
    stratum = np.repeat(np.cumsum(np.isin(np.arange(len(m)), firsts)) - 1, np.diff(ends))
    owner = np.repeat(np.arange(len(m)), np.diff(ends))
    order = np.lexsort([-tf, terms, stratum])
    stratum, owner, terms, tf = stratum[order], owner[order], terms[order], tf[order]
    new = np.flatnonzero((np.diff(stratum, prepend=-1) != 0) | (np.diff(terms, prepend=-1) != 0) | (np.diff(tf, prepend=-1) != 0))
    count = tf[new].astype(np.int64)  # once for each term and tf of a stratum
    scores = weights[terms[new]] * (1_000_000_000 * count // (1000 * count + 20 * m[firsts][stratum[new]]))
    scores = np.repeat(scores, np.diff([*new, len(tf)])).astype(float)
    leads = np.flatnonzero((np.diff(stratum, prepend=-1) != 0) | (np.diff(terms, prepend=-1) != 0))  # the highest tf
    stops = np.append(leads[1:], len(terms))
    where = np.searchsorted(stratum[leads], np.arange(len(firsts) + 1))
    bounds = np.empty((len(asked), len(firsts)))
    for s in range(len(firsts)):
        part = leads[where[s] : where[s + 1]]
        bounds[:, s] = asked[:, terms[part]] @ scores[part]
    documents = np.append(firsts, len(m))
    for query in range(len(asked)):
        for s in np.argsort(-bounds[query], kind="stable"):
            if bounds[query, s] < hits.least[query]:
                break
            chosen = np.arange(where[s], where[s + 1])[asked[query, terms[leads[where[s] : where[s + 1]]]] > 0]
            at = np.concatenate([np.arange(leads[c], stops[c]) for c in chosen])
            a, b = documents[s], documents[s + 1]
            total = np.bincount(owner[at] - a, scores[at], b - a)
            good = np.flatnonzero(total >= hits.least[query])
            if len(good):
                hits.add(query, total[good].astype(np.int64), ids[a + good])


def search(
    documents: DataFrame,
    queries: DataFrame,
    most: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0."""
    spark = documents.sparkSession
    found = spark.createDataFrame([], f"item_id {dict(queries.dtypes)[query_id_col]}, rank int, doc_id long, score long")
    for ids, terms in _query_blocks(queries, query_id_col, query_text_col):
        wanted = np.unique(np.concatenate(terms))
        work = new_output_dir(spark, "lexical-search")
        count_terms(documents, wanted, id_col, text_col).write.parquet(work)
        counted = spark.read.parquet(work)
        total, length = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        frequencies = np.zeros(len(wanted), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequencies[term] = holders  # no more rows than the block has terms
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
        places = [np.searchsorted(wanted, t) for t in terms]

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = np.zeros((len(places), len(weights)), np.float32)
            for query, held in enumerate(places):
                asked[query, held] = 1
            hits, parts, size = _Hits(len(places), most), [], 0

            def finish() -> None:
                table = pa.Table.from_batches(parts).combine_chunks()
                held, tf = table.column("terms").chunk(0), table.column("tf").chunk(0)
                ends = held.offsets.to_numpy()
                doc_ids = table.column("doc_id").fill_null(LAST).to_numpy()
                _search_block(table.column("m").to_numpy(), doc_ids, ends - ends[0], held.flatten().to_numpy(), tf.flatten().to_numpy(), weights, asked, hits)

            for batch in batches:
                parts.append(batch)
                size += len(batch.column(2).flatten())
                if size >= BLOCK_POSTINGS:
                    finish()
                    parts, size = [], 0
            if size:
                finish()
            query = np.repeat(np.arange(len(places)), [len(s) for s in hits.scores])
            doc_id, score = (np.concatenate([np.empty(0, np.int64), *columns]) for columns in (hits.ids, hits.scores))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc_id, mask=doc_id == LAST), pa.array(score)], names=["query", "doc_id", "score"])

        m = F.expr(f"{FIXED} + {PROPORTIONAL} * n * {total} div {length or 1}")
        strata = counted.filter(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "tf")
        best = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m").mapInArrow(rank, HITS)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {dict(queries.dtypes)[query_id_col]}")
        found = found.union(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
