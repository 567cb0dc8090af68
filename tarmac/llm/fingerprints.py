"""Context-triggered piecewise hashes of texts.

A rolling hash of the last ``CONTEXT`` bytes cuts a text into chunks wherever it
ends in enough one-bits, so an edit moves only the cuts around it.  Each chunk
becomes one character of the signature.  The number of bits, the block size, is
the smallest that leaves at most ``MAX_CHUNKS`` chunks; a fingerprint holds the
signatures for that block size and for the next, ``bits:signature:signature``.

Two fingerprints are compared where their block sizes agree, by the edit
distance of the signatures.  Equal texts have equal fingerprints, whatever their
length; every byte of a text counts.  NULL is fingerprinted as the empty text,
which is like the empty text only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.llm.texts import BYTE_BASE, byte_values, powers, span_hashes, text_blocks

CONTEXT = 7
MAX_CHUNKS = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def cut_bits(values: np.ndarray) -> np.ndarray:
    """For every byte, in how many one-bits the rolling hash ends there (at most 40)."""
    n = len(values)
    rolling = np.zeros(n, np.uint64)
    for i, power in enumerate(powers(BYTE_BASE, CONTEXT)[:n]):
        rolling[i:] += values[:n - i] * power
    rolling ^= rolling >> np.uint64(32)
    lowest_zero = ~rolling & (rolling + np.uint64(1)) | np.uint64(1 << 40)
    lowest_zero &= np.uint64(0) - lowest_zero
    return np.log2(lowest_zero.astype(np.float64)).astype(np.int64)


def signatures(values: np.ndarray, offsets: np.ndarray, owner: np.ndarray, bits: np.ndarray,
               level: np.ndarray) -> list[bytes]:
    """One letter per chunk of each text, cut after bytes of at least ``level`` bits."""
    cut = bits >= level[owner]
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    letters = LETTERS[(span_hashes(values, starts, ends, BYTE_BASE) & np.uint64(63)).astype(np.int64)].tobytes()
    at = np.searchsorted(ends, offsets, "right")
    return [letters[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column."""
    out: list[bytes] = []
    for _, data, offsets in text_blocks(texts):
        values, n = byte_values(False)[data], len(offsets) - 1
        owner = np.repeat(np.arange(n), np.diff(offsets))
        # The context does not reach into the text before: its first bytes never cut.
        bits = cut_bits(values)
        place = np.arange(len(data)) - offsets[owner]
        bits[place < CONTEXT - 1] = 0
        counts = np.bincount(owner * 42 + bits + 1, minlength=n * 42).reshape(n, 42)
        chunks = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1][:, 1:]  # cuts at each level, 0 to 40
        level = np.argmax(chunks < MAX_CHUNKS, axis=1)
        fine = signatures(values, offsets, owner, bits, level)
        coarse = signatures(values, offsets, owner, bits, level + 1)
        out += [b"%d:%s:%s" % x for x in zip(level.tolist(), fine, coarse, strict=True)]
    return pa.array(out, pa.binary()).cast(pa.string())


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: one minus the edit distance of the signatures of a
    common block size, over the longer one's length.  0 if the block sizes are not compatible."""
    def part(x: Column, i: int) -> Column:
        return F.split_part(x, F.lit(":"), F.lit(i))

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(F.lit(1.0))

    step = part(a, 1).cast("int") - part(b, 1).cast("int")
    return (F.when(a == b, 1.0)
            .when(step == 0, F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
            .when(step == -1, alike(part(a, 3), part(b, 2)))
            .when(step == 1, alike(part(a, 2), part(b, 3))).otherwise(0.0))
