"""Token ids of texts, exactly as the tokenizers library gives them, with every word encoded once.

Byte-pair encoding is slow and words repeat, so the ids of each word are remembered.  Everything goes through the
tokenizer's own normaliser, word splitter and model.  It has to be one that splits words at white space and between
letters and punctuation, as byte-level and word-end vocabularies do.  Texts in which white space meets a space can
split differently as a whole than piece by piece; they are encoded as a whole.  So are texts that spell an added token,
such as an end mark, which the library gives that token's own id.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Composed Latin letters, each of which is normalised on its own, then nothing or a tail that starts with punctuation.
#: The capital dotted I is left out: in lower case it is a letter and a mark, between which a word can split.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([,.;:!?|)\"*#$%&]\S*)?")


class WordTokenizer:
    """Encodes texts with a tokenizer file.  ``most`` bounds the number of pieces and of words remembered."""

    def __init__(self, path: str, most: int = 900_000) -> None:
        self.library = Tokenizer.from_file(path)
        #: Texts with one of these are encoded as a whole; that is every text if a token is looked for in normalised text.
        self.added = ["" if token.normalized else token.content for token in self.library.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.most = most
        self.alphabet = _Alphabet(self)
        #: What the model sees of a space before a word: nothing, or a sign that belongs to the word.
        self.space = self.split(" a")[0].removesuffix(self.split("a")[0])
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.line_break = self.encode_anything("\n")
        self.pieces = _Pieces(self)

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, in the smallest unsigned type that holds the vocabulary."""
        for known in (self.pieces, self.words, self.tails):
            if len(known) > self.most:
                known.clear()
        if any(token in text for token in self.added):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        try:
            return np.frombuffer(b"".join([self.encode_anything(first), *map(self.pieces.__getitem__, rest)]), self.kind)
        except TypeError:
            return self.encode_whole(text)

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.kind)

    def split(self, text: str) -> list[str]:
        """The words of the text as the model takes them."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = array(self.code, [t.id for t in self.library.model.tokenize(word)]).tobytes()
        return ids

    def encode_anything(self, text: str) -> bytes:
        return b"".join(map(self.encode_word, self.split(text))) if text else b""

    def encode_tail(self, tail: str) -> bytes:
        ids = self.tails.get(tail)
        if ids is None:
            ids = self.tails[tail] = self.encode_anything(tail)
        return ids


class _Alphabet(dict):
    """How the tokenizer writes a letter for its model, by code point."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = written = "".join(self.tokenizer.split(chr(letter)))
        return written


class _Pieces(dict):
    """Ids of pieces that follow a space; None where the piece can't be told apart from the white space before it."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes | None:
        if not piece or piece[0].isspace():
            return None
        tokenizer = self.tokenizer
        space, lines = tokenizer.space, []
        for part in piece.split("\n"):
            found = WORD.fullmatch(part)
            if found is None:
                lines = [tokenizer.encode_anything(" " + piece)]
                break
            letters, tail = found.groups()
            ids = tokenizer.encode_word(space + letters.translate(tokenizer.alphabet))
            lines.append(ids + tokenizer.encode_tail(tail) if tail else ids)
            space = ""
        ids = tokenizer.line_break.join(lines)
        if "\n" not in piece:  # pieces with a line break seldom return
            self[piece] = ids
        return ids


@functools.cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker, so that tasks share what it remembers."""
    return WordTokenizer(path)
