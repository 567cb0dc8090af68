"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that reaches ``MIN_EXPONENT`` periods and ``MIN_WORDS`` words and that no
neighbouring word extends.

Runs are found through longest common extensions.  Ukkonen's algorithm builds
the suffix trees of the words and of their reversal; on a tour through a tree,
two suffixes agree up to the depth of the highest node passed between their
leaves, which a table of minima gives in constant time.  Every run has a Lyndon
word as its root, the longest one that starts at its place in one of the two
orders of the words, so the next smaller and the next greater suffix of each
place name all candidates.  Each is extended in both directions and kept if it is
long enough.

Trees are built only where a run can be.  All groups of a few consecutive words
in a run occur again within one period, so words outside such groups are left
out first; what remains of a text shares one tree, held apart by separators.

NULL and empty texts have no words and no runs.  A text is worked on whole; its
repetitive part takes about a kilobyte a word while its trees exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.texts import owners, text_blocks, window_hashes, word_hashes

MIN_EXPONENT, MIN_WORDS = 4, 6

Run = tuple[int, int, int]
FOUND = "array<struct<start:long,length:long,period:long>>"


def suffix_tree(symbols: list[int]) -> tuple[dict[tuple[int, int], int], list[int], list[int]]:
    """Ukkonen's suffix tree: children by (node, first symbol), and where each node's edge starts and ends.

    Node 0 is the root.  ``symbols`` ends with one that occurs once.  Leaves have
    the end of the text as their edge's end, and appear in the order of their suffixes.
    """
    n = len(symbols)
    child: dict[tuple[int, int], int] = {}
    start, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = (node, symbols[edge])
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                size = end[below] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = child[key] = len(start)
                start += first, i
                end += first + length, n
                link += 0, 0
                child[middle, symbol] = middle + 1
                start[below] = first + length
                child[middle, symbols[first + length]] = below
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return child, start, end


class Extensions:
    """Longest common extensions of the suffixes of a text, each in constant time."""

    def __init__(self, symbols: list[int]):
        child, start, end = suffix_tree(symbols)
        n = len(symbols)
        branches: dict[int, list[tuple[int, int]]] = {}
        for (node, symbol), below in child.items():
            branches.setdefault(node, []).append((symbol, below))
        tour, passed = [], []
        waiting, high = [(0, 0, 0)], 0
        while waiting:
            node, above, depth = waiting.pop()
            high = min(high, above)
            if node in branches:
                waiting += [(below, depth, depth + end[below] - start[below]) for _, below in sorted(branches[node], reverse=True)]
            else:
                tour.append(n - depth)
                passed.append(high)
                high = n
        #: The place of each suffix among all suffixes in order.
        self.rank = np.empty(n, np.int64)
        self.rank[tour] = np.arange(n)
        self.lowest = [np.array(passed, np.int32)]
        while 2 << (len(self.lowest) - 1) <= n:
            last, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the different suffixes ``a`` and ``b`` share at their start."""
        x, y = self.rank[a], self.rank[b]
        first, last = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] - (1 << int(k))])
        return out


def next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the number of places."""
    out, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            out[open_.pop()] = i
        open_.append(i)
    return out


def runs(symbols: list[int], min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> list[Run]:
    """(start, length, period) of every run, by start and period.  ``symbols`` are positive."""
    n = len(symbols)
    if n < min_words:
        return []
    ahead, back = Extensions([*symbols, 0]), Extensions([*reversed(symbols), 0])
    rank = ahead.rank.tolist()
    places = np.arange(n)
    found = []
    for values in (rank, [-r for r in rank]):
        root_end = np.array(next_smaller(values)[:n])
        held = root_end < n
        first, second = places[held], root_end[held]
        # Suffixes n - i of the reversal start with the symbol before place i.
        begin = first - back.common(n - first, n - second)
        length, period = second + ahead.common(first, second) - begin, second - first
        long_enough = (length >= min_words) & (length >= min_exponent * period)
        found.append(np.stack([begin, length, period], 1)[long_enough])
    return sorted({(start, length, period) for start, length, period in np.concatenate(found).tolist()}, key=lambda r: (r[0], r[2]))


def repetitive(words: np.ndarray, firsts: np.ndarray, min_exponent: int, min_words: int) -> np.ndarray:
    """Which words of a block of texts can lie in a run.

    In a run of length n and period q, each group of n - q consecutive words or
    fewer occurs again q words on, and q is at most n / ``min_exponent``.  A group
    whose nearest copies are farther away than that, for the stretch it lies in,
    is no part of a run; leaving it out may shorten the stretch.
    """
    size = min(max(min_words, min_exponent * q) - q for q in range(1, min_words + 1))
    starts, groups = window_hashes(words, firsts, size)
    text = owners(firsts)
    order = np.lexsort((starts, groups, text[starts]))
    place, group, of = starts[order], groups[order], text[starts[order]]
    apart = np.where((group[1:] == group[:-1]) & (of[1:] == of[:-1]), np.diff(place), len(words)) if len(place) else place
    nearest = np.full(len(words), len(words))
    nearest[place[1:]] = apart
    nearest[place[:-1]] = np.minimum(nearest[place[:-1]], apart)
    limit = (np.diff(firsts) // min_exponent)[text]
    inside = np.zeros(len(words), bool)
    while True:
        change = np.zeros(len(words) + 1, np.int64)
        near = np.flatnonzero(nearest <= limit)
        change[near] += 1
        change[near + size] -= 1
        before, inside = inside, np.cumsum(change[:-1]) > 0
        if (before == inside).all():
            return inside
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        limit = np.zeros(len(words), np.int64)
        limit[inside] = np.repeat((edges[1::2] - edges[::2]) // min_exponent, edges[1::2] - edges[::2])


def runs_of_text(words: list[bytes], candidate: np.ndarray, min_exponent: int, min_words: int) -> list[Run]:
    """The runs among a text's words, looked for where ``candidate`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], candidate, [False]]))).tolist()
    known: dict[bytes, int] = {}
    symbols, places = [], []
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        if b - a >= min_words:
            symbols += [known.setdefault(w, len(known) + 1) for w in words[a:b]]
            known[b" %d" % a] = len(known) + 1  # no word has a space
            symbols.append(len(known))
            places += range(a, b + 1)
    return [(places[start], length, period) for start, length, period in runs(symbols, min_exponent, min_words)]


def collapse(words: list[bytes], found: list[Run]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exponent: int = MIN_EXPONENT,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """(id, runs, collapsed): each text's runs, by start and period, and the text with every run cut to one period."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, firsts = word_hashes(data, offsets, fold_case=False)
                candidate = repetitive(hashes, firsts, min_exponent, min_words)
                found, collapsed = [], []
                for i in range(len(offsets) - 1):
                    words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    here = candidate[firsts[i]:firsts[i + 1]]
                    found.append(runs_of_text(words, here, min_exponent, min_words) if here.any() else [])
                    collapsed.append(collapse(words, found[-1]))
                lists = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in found],
                                 pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), lists, pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(find, f"id {rows.dtypes[0][1]}, runs {FOUND}, collapsed string")
