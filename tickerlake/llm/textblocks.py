"""Whole texts as flat byte arrays, so that numpy handles many documents at once.

An Arrow column already holds its texts end to end.  It is cut between documents into blocks of a few megabytes,
which bounds the memory of what is derived from each byte; only a single text that is longer makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

#: A-Z to a-z, all other bytes as they are.
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32
#: Space, tab and the line breaks from 0x0A to 0x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_GENERATOR = np.random.default_rng(20_240_601)
_BYTE_VALUES = _GENERATOR.integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass(frozen=True)
class Block:
    """Some rows of a text column: their bytes end to end, and where each row starts and the last one ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield Block(first, every[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, from 0 up to ``length``."""
    global _powers, _inverse_powers
    if len(_powers) <= length:
        steps = np.full(max(length, BLOCK_BYTES) + 1, _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _INVERSE
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse_powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` gets the hash of any stretch of the bytes."""
    up, _ = powers(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, equal for equal bytes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass(frozen=True)
class Words:
    """The words of a block: first and last byte positions, and where each document's words start in the lists."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(block: Block, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Runs of bytes that are not separators; none crosses documents."""
    size = len(block.data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = ~separators[block.data]
    opens = inside[:size].copy()
    opens[1:] &= ~inside[: size - 1]
    edges = block.offsets[:-1][block.offsets[:-1] < size]
    opens[edges] = inside[edges]
    closes = inside[:size] & ~inside[1:]
    closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def bounded_sample(rows: DataFrame, most: int, id_col: str, seed: int = 0) -> DataFrame:
    """About ``most`` rows, and never over twice as many, chosen by a hash of their id."""
    count = rows.count()
    chosen = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(count, 1)))
    return rows.filter(chosen).limit(2 * most)
