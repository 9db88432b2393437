"""Token alignment, byte-pair coding and ranked search against the libraries themselves and brute force."""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tickerlake.llm import alignment, byte_pairs, lexical_search

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
#: Made up for the tests: white space of all kinds, signs that tokenizers treat apart, and letters of many scripts.
ODD_TEXTS = [
    " ", "a ", "  a  b ", "a\n b", "a \n\n b\t", "it's we're X'S", "é́ x", "ñandú ¡no!", "a\x1cb \x1cc", "a\x85 \xa0b", "▁a ▁", "a\x00b",
    "x;\r\ny", "中文 字　符", "١٢ ²³", "𝒳՘\U0003fc3d !՘", "🙂👍🏽 ok", "<|endoftext|> <s> </s> <unk>", "haha haha the the", "İstanbul in İ",
]


@pytest.fixture(scope="module")
def odd_texts(spark, corpus):
    rows = spark.createDataFrame([(100 + i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return corpus.select("doc_id", "text").union(rows)


def brute_alignment(texts: dict) -> dict:
    """Groups and links of every text, straight from both libraries."""
    a_side, b_side = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    links, groups, sizes = {}, {}, {}
    for doc_id, text in texts.items():
        links[doc_id], groups[doc_id], sizes[doc_id] = Counter(), "", (0, 0, 0)
        if not text:
            continue
        a, b, data = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text), (" " + text).encode()
        letters = [a_side.id_to_token(i).translate(alignment.BYTE_LEVEL).encode("latin-1") for i in a]
        pieces = [alignment.piece_bytes(b_side, i) for i in b]
        if b"".join(letters) != data or b"".join(pieces) != data:
            continue
        a_ends, b_ends = [0, *accumulate(map(len, letters))], [0, *accumulate(map(len, pieces))]
        found, edges = [], sorted({*a_ends} & {*b_ends})
        for low, high in zip(edges, edges[1:]):
            i, j = (range(ends.index(low), ends.index(high)) for ends in (a_ends, b_ends))
            found.append(",".join(str(a[x]) for x in i) + "|" + ",".join(str(b[y]) for y in j))
            links[doc_id].update((a[x], b[y]) for x in i for y in j if a_ends[x] < b_ends[y + 1] and b_ends[y] < a_ends[x + 1])
        groups[doc_id], sizes[doc_id] = ";".join(found), (len(a), len(b), len(found))
    held, highest = Counter(pair for pairs in links.values() for pair in pairs), defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    return {
        i: (*sizes[i], pairs.total(), sum(n for p, n in pairs.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in pairs.items()), groups[i])
        for i, pairs in links.items()
    }


@pytest.mark.parametrize("run_words", [alignment.RUN_WORDS, 30])
def test_alignment_equals_that_of_all_byte_ranges(odd_texts, monkeypatch, run_words):
    monkeypatch.setattr(alignment, "RUN_WORDS", run_words)  # tasks get the value with their function
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(odd_texts, BYTES, PIECES).collect()}
    assert got == brute_alignment({r.doc_id: r.text for r in odd_texts.collect()})


def test_runs_merge_into_counts_of_the_whole_corpus():
    """Two runs of three documents in one task, as the heap merge sees them."""
    known = alignment.Aligner(BYTES, PIECES)
    rows = []
    known.learn(["cat", "dog", "the"])
    for run, texts in enumerate([["the cat", "the"], ["the the dog"]]):
        words = [alignment.array("I", [known.words[w] for w in text.split(" ")]) for text in texts]
        for batch in alignment._finish_run(run, list(range(len(texts))), words, known):
            rows += batch.to_pylist()
    parts = defaultdict(list)
    for row in rows:
        if row["kind"] == "pairs":
            parts[row["part"]].append(row)
    found = Counter()
    for part in parts.values():
        table = alignment.pa.Table.from_pylist(part)
        for row, back in zip(part, alignment._merge_runs(table).column("data")):
            pairs, counts = alignment.unpack(row["data"]).column("pair"), alignment.unpack(back.as_py()).column("found")
            found.update({(row["run"], known.a.id_to_token(p >> 24 & 0xFFFFFF)): c for p, c in zip(pairs.to_pylist(), counts.to_pylist())})
    assert found[0, "Ġthe"] == found[1, "Ġthe"] == 7 and found[0, "Ġcat"] == 3  # twice the documents, and 1 for the highest


def test_byte_pairs_encode_as_tiktoken_does_and_decode_to_the_text(odd_texts):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    got = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(odd_texts, RANKS), RANKS).collect()}
    assert {i: r.ids for i, r in got.items()} == {i: library.encode_ordinary(text) for i, text in texts.items()}
    assert {i: bytes(r.data) for i, r in got.items()} == {i: text.encode() for i, text in texts.items()}


def test_long_texts_are_cut_only_between_words():
    coder, text = byte_pairs.codec(RANKS), " ".join(ODD_TEXTS) * 3
    parts = list(byte_pairs.portions(text, 5))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for part in parts for i in coder.encode(part).tolist()] == coder.encode(text).tolist()


def terms_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_search(texts: list, queries: list, most: int) -> list:
    counted = [(i, c, c.total()) for i, c in ((i, Counter(terms_of(text))) for i, text in texts) if c]
    total, length = len(counted), sum(n for *_, n in counted)
    held, out = Counter(term for _, c, _ in counted for term in c), []
    for item, text in queries:
        scores = []
        for doc_id, counts, n in counted:
            m = 50 + 50 * n * total // length
            hit = [(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))), counts[t]) for t in {*terms_of(text)} if counts[t]]
            scores.append((-sum(w * (1_000_000_000 * tf // (1000 * tf + 20 * m)) for w, tf in hit), doc_id is None, doc_id))
        out += [(item, place + 1, doc_id, -score) for place, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0])[:most])]
    return sorted(out)


@pytest.mark.parametrize("limits", [(lexical_search.BLOCK_TERMS, lexical_search.BLOCK_POSTINGS), (1, 20)])
def test_search_equals_scores_of_all_documents(spark, odd_texts, monkeypatch, limits):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", limits[0])
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", limits[1])
    more = [(200 + i, f"w{i % 7} " * (i % 9) + f"W{i % 4} x") for i in range(300)]  # many ties
    texts = [(r.doc_id, r.text) for r in odd_texts.collect()] + more + [(None, "w1 w2"), (7, "w1 w2")]
    queries = [(1, "w1 W2, w2 é"), (2, None), (3, ""), (4, "absent"), (5, "x w0 w7919 haha"), (5, "the")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = sorted(tuple(r) for r in lexical_search.search(documents, items, most=20).collect())
    assert found == brute_search(texts, queries, 20) and found


def test_odd_and_empty_tables(spark, odd, nothing):
    ids = Counter(r.doc_id for r in odd.collect())
    for function in (lambda d: alignment.align_tokens(d, BYTES, PIECES), lambda d: byte_pairs.encode_texts(d, RANKS)):
        assert Counter(r.doc_id for r in function(odd).collect()) == ids
        assert function(nothing).count() == 0
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(nothing, items).count() == lexical_search.search(odd, items.limit(0)).count() == 0
