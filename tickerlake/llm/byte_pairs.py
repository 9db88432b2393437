"""Byte-level BPE with the sentencepiece library: a rank file becomes a sentencepiece model.

The model is serialised here from the vocabulary alone, without training.  Every byte is written as one character, each
token is a piece, and its score is its rank below zero, so that sentencepiece merges the pair of lowest rank first, as
byte-pair encoding does.  The model changes nothing in its input and adds nothing to it.

A text is split by a pattern into words that are encoded each on its own; a word that is a token itself is that token.
Words repeat, so their ids are remembered.  Decoding turns each id's piece back into its bytes.

Null and empty texts have no ids.  Rows that repeat a document are encoded each.  A very long text is worked on in
portions that end where no word crosses, so memory beyond the text and its ids stays bounded.
"""

from __future__ import annotations

import base64
import functools
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, then letters, digits or signs after at most one space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after something other than white space; no word goes on across it.
AFTER_SIGN = re.compile(r" (?<=\S )")
#: Characters of a text that are split at once, and words remembered by one Python worker.
PORTION, MOST_WORDS = 1 << 20, 500_000
#: Each byte is written as a character that is neither space nor control, and back.
LETTERS = {byte: 0x100 + byte for byte in range(256)}
BYTES = {letter: byte for byte, letter in LETTERS.items()}
NORMAL, UNKNOWN = 1, 2  # kinds of sentencepiece pieces
BPE = 2  # sentencepiece's number for this kind of model


def as_letters(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(LETTERS)


def as_bytes(letters: str) -> bytes:
    """The bytes that the characters stand for."""
    return letters.translate(BYTES).encode("latin-1")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, whose lines hold a token in base64 and its rank; the ranks have no gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks do not count up from 0: {path}")
    return [token for _, token in ranked]


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model in protobuf's wire format in which each token's id is its rank."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + np.float32(score).tobytes() + _number(3, kind))

    pieces = [piece(as_letters(token), -rank, NORMAL) for rank, token in enumerate(tokens)]
    unknown = piece("<unk>", 0, UNKNOWN)  # required, and never used, since every byte is a token
    trainer = _message(2, _number(3, BPE) + _number(4, len(tokens) + 1) + _number(40, len(tokens)))
    # No dummy prefix, no removal of white space, no sign in place of spaces.
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*pieces, unknown, trainer, normaliser])


def _later_letters() -> np.ndarray:
    """Marks characters that the pattern library takes for letters or digits, but the tables of tiktoken don't know yet."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    new = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    ranks = {token: rank for rank, token in enumerate([*(bytes([b]) for b in range(256)), *(f"!{c}".encode() for c in new)])}
    signs = tiktoken.Encoding("signs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    marks = np.zeros(0x110000, bool)
    marks[[ord(c) for c in new if len(signs.encode_ordinary(f"!{c}")) == 1]] = True  # one word with a sign: a sign
    return marks


class BytePairCodec:
    """Encodes texts by a rank file, and decodes their ids."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        model = sentencepiece_model(read_ranks(path))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.pieces.unk_id()
        self.tokens = [as_bytes(self.pieces.id_to_piece(i)) for i in range(self.unknown)]
        self.pattern = regex.compile(pattern)
        self.later = _later_letters()
        self.first_later = chr(self.later.argmax()) if self.later.any() else "\U0010ffff"
        self.words: dict[str, bytes] = _Known(self.encode_word)
        self.after_space: dict[str, bytes] = _Known(lambda part: self.encode_words(" " + part))

    def split(self, text: str) -> list[str]:
        """The words of the text; together they are the text."""
        if text and max(text) >= self.first_later:
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            later = self.later[codes]
            if later.any():
                plain = np.where(later, ord("!"), codes).astype("<u4").tobytes().decode("utf-32-le")
                ends = np.cumsum([0, *map(len, self.pattern.findall(plain))]).tolist()
                return [text[a:b] for a, b in zip(ends, ends[1:])]
        return self.pattern.findall(text)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as 32-bit integers."""
        found = []
        for portion in portions(text):
            if len(self.after_space) > MOST_WORDS:
                self.words.clear()
                self.after_space.clear()
            first, *rest = AFTER_SIGN.split(portion)
            found.append(b"".join([self.encode_words(first), *map(self.after_space.__getitem__, rest)]))
        return np.frombuffer(b"".join(found), np.int32)

    def encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def encode_word(self, word: str) -> bytes:
        letters = as_letters(word.encode())
        whole = self.pieces.piece_to_id(letters)
        return array("i", self.pieces.encode(letters) if whole == self.unknown else [whole]).tobytes()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Known(dict):
    """Remembers what a function returned."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.function(key)
        return value


def portions(text: str, size: int = PORTION) -> Iterator[str]:
    """Cut a long text where no word goes on: before a space that follows something other than white space."""
    start = 0
    while len(text) - start > size and (cut := AFTER_SIGN.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.cache
def codec(path: str) -> BytePairCodec:
    """One codec per file and Python worker, so that tasks share what it remembers."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codec(ranks_path).encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``data`` they stand for: the bytes of the text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = pa.array([codec(ranks_path).decode(ids.as_py()) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")
