"""Reading text tables, and hashing the words of many texts at once.

Word work on whole texts runs inside Spark tasks on Arrow batches.  The texts
of a batch lie one after another in a single byte buffer, so words are found
and hashed for all of them together with numpy instead of one string at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``IN_PLAIN_WORD`` leaves out ASCII punctuation too.  Hashes have 64 bits and are taken as equal only for
equal words: among a billion distinct values a clash has a chance of about 3 %,
and it would have to fall in the same place of two comparisons to matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 1 << 20
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
IN_PLAIN_WORD = IN_WORD.copy()
IN_PLAIN_WORD[[b for b in range(128) if not chr(b).isalnum()]] = False
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def read_text_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit value per byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * BYTE_BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept and doubled as needed."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        size = max(n, 2 * BLOCK_BYTES)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _POWERS[int(base)] = known
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, whatever its place.

    It is the difference of two prefix sums of value * base**place, brought
    back to place 0 with the inverse power (``base`` is odd, so it has one).
    """
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * powers(inverse, n + 1)[starts]
               + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``.

    Yields (index of the first text, bytes, offsets of the texts in them).  A
    NULL text is an empty one; a longer text makes a block of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and for each text of the block
    the index of its first word (with the number of all words at the end)."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool,
                word_bytes: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each text's first word as in ``word_spans``."""
    starts, ends, firsts = word_spans(data, offsets, word_bytes)
    return span_hashes(byte_values(fold_case)[data], starts, ends, BYTE_BASE), firsts


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text that each word of a block belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def window_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``size`` words within one text."""
    starts = np.arange(max(0, len(words) - size + 1))
    ends_of = np.repeat(firsts[1:], np.diff(firsts))[:len(starts)]
    starts = starts[starts + size <= ends_of]
    return starts, span_hashes(words, starts, starts + size, WORD_BASE)
