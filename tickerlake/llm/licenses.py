"""Licence scan: identifier tags and notice phrases found by Aho-Corasick, licence expressions by shunting-yard.

A text is reduced to its words (runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased), and one
automaton finds every phrase of :data:`PHRASES` and :data:`NOTICES` in a single pass, whatever punctuation or line
breaks stand between the words.  Where an ``SPDX-License-Identifier:`` tag occurs, the expression that follows it in
the original text is evaluated: ``WITH`` binds closest, then ``AND``, then ``OR``.  Its value is what the expression asks
of a user (:data:`TERMS`): who may choose takes the mildest licence, who must keep to several is bound by the strictest, and
an exception makes a licence milder.  All expressions of a text hold together.  One that does not parse gives the label
``unparsed`` and the terms ``unknown``; without a tag the terms are null.

A null or empty text has no words, no labels and score 0.  Rows that repeat, or have no id, are each scanned by themselves.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted and located, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that name one licence, with its SPDX identifier.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "licensed under the apache license": "apache-2.0",
    "permission is hereby granted free of charge": "mit",
    "mit license": "mit",
    "isc license": "isc",
    "zlib license": "zlib",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "boost software license": "bsl-1.0",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "server side public license": "sspl-1.0",
    "gnu free documentation license": "gfdl",
    "sil open font license": "ofl-1.1",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0-1.0",
    "public domain": "public-domain",
    "unlicense": "unlicense",
}
TAG = "spdx license identifier"

#: What licences ask of a user, mildest first.
TERMS = ("permissive", "weak-copyleft", "copyleft", "restricted", "unknown")

#: Licence identifiers, or how they begin, by their terms.
FAMILIES = {
    "permissive": "0bsd apache artistic beerware blueoak bsd bsl cc-by cc0 curl isc json libpng mit ncsa ofl openssl php postgresql python "
    "ruby unlicense upl vim w3c wtfpl x11 zlib",
    "weak-copyleft": "cddl cecill-c epl lgpl mpl ms-rl",
    "copyleft": "agpl cc-by-sa cecill eupl gfdl gpl osl",
    "restricted": "busl cc-by-nc cc-by-nd elastic polyform sspl",
}
_TERMS_OF = {family: TERMS.index(terms) for terms, families in FAMILIES.items() for family in families.split()}

#: How sure a label of each kind makes the scan that the text carries a licence statement.
TAG_SCORE, NOTICE_SCORE, PHRASE_SCORE = 1.0, 0.9, 0.6

#: A-Z to a-z; ASCII characters other than letters and digits to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def terms_of(licence: str) -> int:
    """The place in :data:`TERMS` of a lower-case licence identifier, by the longest family name that it begins with."""
    parts = licence.rstrip("+").split("-")
    names = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((_TERMS_OF[name] for name in names if name in _TERMS_OF), len(TERMS) - 1)


def _is_identifier(token: str) -> bool:
    """Whether a token can name a licence or an exception, rather than being a word of the text that follows."""
    return TERMS[terms_of(token)] != "unknown" or "ref-" in token or "exception" in token or any(c.isdigit() for c in token)


@dataclass(frozen=True)
class Expression:
    """Licences named by an expression, and the place in TERMS of what it asks of a user."""

    licences: tuple[str, ...]
    terms: int

    def combined(self, operator: str, other: Expression) -> Expression:
        if operator == "with":
            milder = self.terms - 1 if TERMS[self.terms] == "copyleft" else self.terms
            return Expression(tuple(f"{a} with {b}" for a in self.licences for b in other.licences), milder)
        choose = min if operator == "or" else max
        return Expression(self.licences + other.licences, choose(self.terms, other.terms))


def evaluate(expression: str) -> Expression:
    """Value of an SPDX expression, read up to where it stops being one; ``ValueError`` if it is none.

    ``GPL-2.0-only WITH Classpath-exception-2.0`` names one licence: the licence and its exception belong together.
    """
    values: list[Expression] = []
    pending: list[str] = []

    def reduce() -> None:
        right, left = values.pop(), values.pop()
        values.append(left.combined(pending.pop(), right))

    tokens = [token.strip(".:") or token for token in _TOKEN.findall(expression.lower())]
    ready = False  # whether the last token ended an operand
    for token, following in zip(tokens, [*tokens[1:], ""]):
        if token in _BINDS:
            if not ready:
                raise ValueError(expression)
            if following != "(" and not _is_identifier(following):
                break  # the operator is a word of the text that follows
            while pending and pending[-1] != "(" and _BINDS[pending[-1]] >= _BINDS[token]:
                reduce()
            pending.append(token)
            ready = False
        elif token == ")":
            if not ready or "(" not in pending:
                break
            while pending[-1] != "(":
                reduce()
            pending.pop()
        elif ready:
            break  # ordinary text follows the expression
        elif token == "(":
            pending.append(token)
        elif _is_identifier(token):
            values.append(Expression((token,), terms_of(token)))
            ready = True
        else:
            break
    if not ready or "(" in pending:
        raise ValueError(expression)
    while pending:
        reduce()
    return values[0]


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    """Every phrase between spaces, so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for phrase in {**NOTICES, **PHRASES, TAG: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


@dataclass(frozen=True)
class LicenceScan:
    n_words: int
    #: First word and label of every place where a phrase of PHRASES stands.
    places: list[tuple[int, str]]
    labels: list[str]
    score: float
    terms: str | None


def scan_text(text: str) -> LicenceScan:
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).decode("utf-8", "surrogatepass").split(" ")
    words = [word for word in words if word]
    plain = f" {' '.join(words)} "
    places, labels, score, tagged, terms = [], set(), 0.0, False, None
    at = counted = 0
    for end, phrase in sorted(_automaton().iter(plain), key=lambda hit: hit[0] - len(hit[1])):
        start = end - len(phrase) - 1  # the space before the phrase
        counted += plain.count(" ", at, start)
        at = start
        if phrase == TAG:
            tagged = True
            continue
        if phrase in PHRASES:
            places.append((counted, PHRASES[phrase]))
            labels.add(PHRASES[phrase])
            score = max(score, PHRASE_SCORE)
        if phrase in NOTICES:
            labels.add(NOTICES[phrase])
            score = max(score, NOTICE_SCORE)
    for found in _EXPRESSION.finditer(text) if tagged else ():
        score = TAG_SCORE
        try:
            value = evaluate(found[1])
        except ValueError:
            value = Expression(("unparsed",), len(TERMS) - 1)
        labels.update(value.licences)
        terms = max(terms or 0, value.terms)
    return LicenceScan(len(words), places, sorted(labels), score, None if terms is None else TERMS[terms])


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every text: its number of words, the places of the counted phrases, all labels, a score, and the terms."""
    given = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x.n_words for x in found], pa.int64()),
                    pa.array([[{"word": word, "label": label} for word, label in x.places] for x in found], pa.list_(place)),
                    pa.array([x.labels for x in found], pa.list_(pa.string())),
                    pa.array([x.score for x in found], pa.float64()),
                    pa.array([x.terms for x in found], pa.string()),
                ],
                names=["doc_id", "n_words", "places", "labels", "score", "terms"],
            )

    kind = dict(given.dtypes)["doc_id"]
    places = "array<struct<word: long, label: string>>"
    return given.mapInArrow(scan, f"doc_id {kind}, n_words long, places {places}, labels array<string>, score double, terms string")
