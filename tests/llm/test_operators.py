"""Every operator against a brute-force version on small tables, and on odd and empty ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import (
    exact_duplicates,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    repeats,
    textblocks,
    token_files,
    toxicity,
)
from tickerlake.llm.tokens import WordTokenizer

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_of(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_exact_duplicates_and_a_second_batch(spark, corpus, scratch):
    index = exact_duplicates.DigestIndex(spark, f"{scratch}/index", buckets=2)
    groups = defaultdict(list)
    for doc_id, text in texts_of(corpus).items():
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for _ in range(2):
        got = exact_duplicates.mark_duplicates(corpus, index).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    later = corpus.withColumn("doc_id", F.col("doc_id") + 100)
    assert not exact_duplicates.mark_duplicates(later, index).filter("kept").count()


@pytest.mark.parametrize("block", [2, 1000])
def test_near_duplicates_equal_all_pairs(corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {}
    for doc_id, text in texts_of(corpus).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
            label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicates(corpus, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_all_components_of_a_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    buckets = {1: [0] * 300 + [1, 2, 2], 2: [5] * 12 + [6] * 12 + [7] * 12, 3: [8]}
    members = [(band, 1000 * band + n, component) for band, of in buckets.items() for n, component in enumerate(of)]
    apart = spark.createDataFrame(members, "band long, class long, component long")
    blocks = defaultdict(set)
    placed = near_duplicates._in_blocks(apart, near_duplicates._bucket_sizes(apart)).collect()
    for r in placed:
        assert (r["class"], r.component) not in blocks[r.band, r.low, r.high]
        blocks[r.band, r.low, r.high].add((r["class"], r.component))
    met = {(a, b) for block in blocks.values() for a, x in block for b, y in block if x != y}
    assert met == {(a, b) for i, a, x in members for j, b, y in members if i == j and x != y}
    assert sum(r.band == 1 for r in placed) < 400 and max(map(len, blocks.values())) < 40


def test_repeats_equal_a_scan_of_all_windows(corpus):
    seen, want = set(), {}
    for doc_id, text in sorted(texts_of(corpus).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        want[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(corpus).collect()}
    assert got == want


def test_only_segments_that_can_share_a_window_are_sorted(monkeypatch):
    rng, sorted_bytes = np.random.default_rng(5), []
    phrases = rng.integers(97, 123, (4000, repeats.GRAM), np.uint8)
    sums = textblocks.running_hash(phrases.ravel())
    starts = np.arange(len(phrases)) * repeats.GRAM
    phrase = phrases[np.argmin(textblocks.span_hash(sums, starts, starts + repeats.GRAM))].tobytes()  # an anchor wherever it stands

    def around(before: bytes, after: bytes) -> str:
        return (rng.bytes(90).hex().encode() + before + phrase + after + rng.bytes(90).hex().encode()).decode()

    def spans(texts: list[str]) -> list[tuple]:
        (block,) = textblocks.blocks(pa.array(texts))
        row, start, windows, key, _ = repeats._segments(block, 100)
        common = key == Counter(key.tolist()).most_common(1)[0][0]
        pieces = [texts[r][s : s + w + 99].encode() for r, s, w in zip(row[common], start[common], windows[common])]
        columns = {"key": key[common], "doc_id": row[common], "start": start[common], "bytes": pa.array(pieces, pa.binary())}
        found = repeats._repeated_windows(pa.table(columns), 100)
        return [tuple(r.values()) for r in found.to_pylist()]

    whole = repeats.shared_prefix_groups
    monkeypatch.setattr(repeats, "shared_prefix_groups", lambda text, length: sorted_bytes.append(len(text)) or whole(text, length))
    apart = [around(b"", b"") for _ in range(40)]
    assert spans(apart) == [] and not sorted_bytes
    for left in (0, 1, 30, 42, 83, 84):  # one shared window, wherever the phrase stands in it
        before, after = b"x" * left, b"y" * (84 - left)
        pair = [around(edge + before, after + edge) for edge in (b"<", b">")]
        assert spans([*apart, *pair]) == [(41, 181, 281)]
    assert max(sorted_bytes) < 400


def test_hot_keys_are_matched_by_window_hashes(corpus, monkeypatch):
    want = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(corpus).collect()}
    monkeypatch.setattr(repeats, "SORTED_BYTES", 150)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(corpus).collect()} == want


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_encode_as_the_library_does(path, corpus):
    words, library = WordTokenizer(path), Tokenizer.from_file(path)
    odd_texts = ["a  b", " \n a", "it's X'S", "é́ x", "a\x1cb \x1cc", "a b", "١٢ ²³", "İ ΑΣ", "in İstanbul", "a xİy, İ"]
    odd_texts += ["<|endoftext|> x", "see <|endoftext|> x", "a<|startoftext|>b", "see <|ENDOFTEXT|> x"]
    for text in [*texts_of(corpus).values(), *odd_texts]:
        assert words.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, corpus, scratch):
    library = Tokenizer.from_file(WORDS)
    files = token_files.write_token_files(corpus, scratch, WORDS, end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, files).orderBy("doc_id").collect():
        ids = [*library.encode(texts_of(corpus)[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_loses_no_token(corpus):
    pieces = packing.pack_documents(corpus, BYTES, end_id=0, window=64).collect()
    library, found, filled = Tokenizer.from_file(BYTES), defaultdict(bytes), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start * 4 == len(found[piece.doc_id])
        found[piece.doc_id] += bytes(piece.ids)
        filled[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in texts_of(corpus).items():
        assert found[doc_id] == np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_packing_brings_like_texts_together_from_the_whole_corpus(spark):
    pick = np.random.default_rng(5)
    drawn = [pick.choice(900, 10, replace=False) + 100 for _ in range(4000)]
    drawn += [numbers[::-1] for numbers in drawn]  # far apart in the table, but with the same words
    rows = [(i, " ".join(map(str, numbers))) for i, numbers in enumerate(drawn)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = defaultdict(set)
    for piece in packing.pack_documents(documents, BYTES, end_id=0, window=32).collect():
        found[piece.doc_id].add(piece.sequence_id)
    assert sum(bool(found[i] & found[i + 4000]) for i in range(4000)) > 1500


def test_packing_spreads_rows_that_repeat_a_document(spark):
    pick = np.random.default_rng(6)
    rows = [(i, " ".join(map(str, pick.integers(100, 999, 10)))) for i in range(300)] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    held = defaultdict(list)
    for piece in packing.pack_documents(documents, BYTES, end_id=0, window=64).collect():
        held[piece.sequence_id].append(piece.doc_id)
    assert sum(len(ids) > len(set(ids)) for ids in held.values()) < len(held) / 10


def test_fingerprints_add_up_and_show_edits(corpus):
    two = corpus.sparkSession.createDataFrame([(1, "a b c\nd e"), (2, "d e\na b c"), (3, "a b c"), (4, "d e")], "doc_id long, text string")
    made = {r.doc_id: r.sums for r in fingerprints.fingerprint_texts(two, ["doc_id"]).collect()}
    assert made[1] == made[2] == [a + b for a, b in zip(made[3], made[4])]
    order = sorted(texts_of(corpus).items(), reverse=True)
    want = {}
    for place, (doc_id, text) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(place + 1) % len(order)][1][:half]
        want[doc_id] = hashlib.sha256(edited.encode()).hexdigest()
    rows = fingerprints.fingerprint_edits(corpus).collect()
    assert {r.doc_id: r.edited_sha256 for r in rows} == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_mixing_meets_its_weights(spark):
    rows = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights)
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["a"] - 30_000) < 900 and abs(shares["b"] - 10_000) < 500
    assert mixed.collect() == mixing.mix_sources(rows.repartition(7), weights).collect()


def test_large_repetition_rates_stay_exact_on_average(spark):
    rows = spark.range(200).selectExpr("id AS doc_id", "'a' AS source")
    mixed = mixing.mix_sources(rows, spark.createDataFrame([("a", 1.0)], "source string, weight double"), size=50.0)
    assert abs(mixed.count() - 10_000) < 500


def test_languages_of_held_out_texts(spark, nothing):
    words = {"x": ["the", "and", "shall", "with"], "y": ["der", "und", "nicht", "mit"]}  # made up for the test
    pick = np.random.default_rng(3)
    rows = [(i, " ".join(pick.choice(words["xy"[i % 2]], 30)), "xy"[i % 2]) for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(documents.filter("doc_id < 200"))
    got = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 200)
    assert {got[900].lang_pred, got[901].lang_pred} == {"und"}
    assert language.identify(nothing, language.train(nothing)).count() == 0


def test_toxicity_of_held_out_texts(spark, nothing):
    pick = np.random.default_rng(4)
    rows = []  # made-up insults among made-up words
    for i in range(400):
        text = [f"word{n}" for n in pick.integers(0, 80, 30)] + ([f"zilch{pick.integers(0, 5)}", "grubber"] if i % 8 == 0 else [])
        rows.append((i, " ".join(text), int(i % 8 == 0)))
    documents = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.train(documents.filter("doc_id < 200"))).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows) and scores[900] < 0.5


def test_licence_phrases_and_expressions(corpus):
    found = {r.doc_id: r for r in licenses.scan_licences(corpus).collect()}
    assert found[17].labels == ["apache-2.0", "bsd-3-clause", "mit", "reserved"] and found[17].places[0].word == 0
    assert [p.word for p in found[18].places] == [0, 2, 4]
    assert found[0].n_words == 0 and found[0].score == 0
    for text in ("AND MIT", "(MIT OR", "see NOTICE", ""):
        with pytest.raises(ValueError):
            licenses.evaluate(text)


def test_rare_languages_are_learned(spark):
    words = {"aa": "river stone", "bb": "fluss stein", "cc": "пътека камък"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(["aa"] * 3000 + ["bb"] * 3000 + ["cc"] * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = Counter(r.lang for r in language._sample_by_language(labelled, 300).collect())
    assert sample["cc"] == 40 and all(60 < sample[x] < 150 for x in ("aa", "bb"))
    found = language.identify(labelled, language.train(labelled, rows=300))
    assert found.join(labelled, "doc_id").filter("lang != lang_pred").count() == 0


def test_licence_terms():
    tag = "x SPDX-License-Identifier: "
    for text, labels, terms in [
        ("MIT OR GPL-3.0-only", ["gpl-3.0-only", "mit"], "permissive"),
        ("MIT AND GPL-3.0-only", ["gpl-3.0-only", "mit"], "copyleft"),
        ("GPL-2.0+ WITH Classpath-exception-2.0 */", ["gpl-2.0+ with classpath-exception-2.0"], "weak-copyleft"),
        ("MIT and see NOTICE", ["mit"], "permissive"),
        (f"MIT\n{tag}BUSL-1.1.", ["busl-1.1", "mit"], "restricted"),
        ("none", ["unparsed"], "unknown"),
    ]:
        found = licenses.scan_text(tag + text)
        assert (found.labels, found.terms, found.score) == (labels, terms, 1)
    prose = licenses.scan_text("Every file needs an SPDX license identifier near its top.")
    assert (prose.labels, prose.terms, prose.score) == ([], None, 0)
    assert licenses.scan_text("The MIT License (MIT)").labels == ["mit"]


def test_licence_expressions_equal_their_trees():
    pick = random.Random(6)

    def tree(depth: int) -> tuple[str, int]:
        """A random expression in brackets, and its terms."""
        if not depth or pick.random() < 0.2:
            name, terms = pick.choice([("MIT", 0), ("MPL-2.0", 1), ("GPL-3.0-only", 2), ("BUSL-1.1", 3), ("LicenseRef-x", 4)])
            return name, terms
        (a, x), (b, y), either = tree(depth - 1), tree(depth - 1), pick.random() < 0.5
        return f"({a} {'OR' if either else 'AND'} {b})", min(x, y) if either else max(x, y)

    for _ in range(200):
        groups = [[tree(2) for _ in range(pick.randint(1, 3))] for _ in range(pick.randint(1, 3))]
        text = " or ".join(" and ".join(name for name, _ in group) for group in groups)
        assert licenses.evaluate(text).terms == min(max(terms for _, terms in group) for group in groups)


OPERATORS = {
    "exact": lambda d, at: exact_duplicates.mark_duplicates(d, exact_duplicates.DigestIndex(d.sparkSession, f"{at}/index", 2)),
    "near": lambda d, at: near_duplicates.near_duplicates(d),
    "repeats": lambda d, at: repeats.remove_repeats(d),
    "licences": lambda d, at: licenses.scan_licences(d),
    "files": lambda d, at: token_files.read_token_files(d.sparkSession, token_files.write_token_files(d, f"{at}/files", WORDS, 2)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_give_one_row_and_no_rows_give_none(name, odd, nothing, scratch):
    ids = Counter(r.doc_id for r in OPERATORS[name](odd, scratch).collect())
    assert ids == Counter(r.doc_id for r in odd.collect())
    assert OPERATORS[name](nothing, f"{scratch}/none").count() == 0


def test_empty_tables(nothing):
    assert packing.pack_documents(nothing, BYTES, 0).count() == 0
    assert fingerprints.fingerprint_edits(nothing).count() == 0
    assert mixing.mix_sources(nothing, mixing.smoothed_weights(nothing)).columns[:6] == nothing.columns


def test_checksums_are_those_of_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"abc"))).first()[0] == zlib.crc32(b"abc")
