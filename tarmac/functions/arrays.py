"""Array-column expressions with list semantics: 0-based positions, negative
positions counting from the end, and no error on a missing element (lookups
give NULL, searches give -1, edits of something absent change nothing)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def element(col: str | Column, pos: int) -> Column:
    """Element at a 0-based position; negative counts from the end."""
    c = _c(col)
    return F.get(c, F.lit(pos)) if pos >= 0 else F.try_element_at(c, F.lit(pos))


def extend(col: str | Column, other: str | Column) -> Column:
    """All elements of ``other`` appended in order; a NULL ``other`` adds none."""
    c, o = _c(col), _c(other)
    return F.when(o.isNull(), c).otherwise(F.concat(c, o))


def remove_first(col: str | Column, value: Column) -> Column:
    """Drop only the first element equal to ``value``."""
    c = _c(col)
    first = F.array_position(c, value)
    return F.filter(c, lambda x, j: j + 1 != first)


def cleared(col: str | Column) -> Column:
    """An empty array of the same type; NULL stays NULL."""
    return F.slice(_c(col), 1, 0)


def count_equal(col: str | Column, value: Column) -> Column:
    c = _c(col)
    return F.when(c.isNotNull(), F.size(F.filter(c, lambda x: x == value)))


def position_from(col: str | Column, value: Column, start: int) -> Column:
    """Smallest 0-based position >= ``start`` holding ``value``; -1 if none."""
    c = _c(col)
    hits = F.transform(c, lambda x, j: (j >= start) & (x == value))
    return F.array_position(hits, F.lit(True)).cast("int") - 1


def contains_value(col: str | Column, value: Column) -> Column:
    """True when some element equals ``value`` (NULL elements never match)."""
    return F.array_position(_c(col), value) > 0


def zip_to_shorter(a: str | Column, b: str | Column) -> Column:
    """arrays_zip cut to the shorter input (arrays_zip pads the shorter)."""
    a, b = _c(a), _c(b)
    return F.slice(F.arrays_zip(a, b), 1, F.least(F.size(a), F.size(b)))


def flatten_rows(col: str | Column, row_type: str = "array<bigint>") -> Column:
    """Row-by-row flattening of a 2-D array; a NULL row counts as empty."""
    return F.flatten(F.transform(_c(col), lambda r: F.coalesce(r, F.array().cast(row_type))))


def row_sums(col: str | Column) -> Column:
    return F.transform(_c(col), lambda r: F.aggregate(F.coalesce(r, F.array().cast("array<bigint>")),
                                                      F.lit(0).cast("bigint"),
                                                      lambda t, x: t + F.coalesce(x, F.lit(0).cast("bigint"))))


def row_max(col: str | Column) -> Column:
    return F.transform(_c(col), lambda r: F.array_max(r))


def total(col: str | Column) -> Column:
    """Sum of the non-NULL elements of a 2-D array, 0 when empty."""
    return F.aggregate(flatten_rows(col), F.lit(0).cast("bigint"),
                       lambda t, x: t + F.coalesce(x, F.lit(0).cast("bigint")))


def transpose(col: str | Column) -> Column:
    """Transpose a 2-D array, cutting ragged rows to the shortest row."""
    c = _c(col)
    shortest = F.array_min(F.transform(c, lambda r: F.coalesce(F.size(r), F.lit(0))))
    columns = F.array_repeat(F.lit(0), F.coalesce(shortest, F.lit(0)))
    return F.when(c.isNotNull(), F.transform(columns, lambda _, j: F.transform(c, lambda r: F.get(r, j))))


# ---------------------------------------------------------------- general forms
def _norm_index(c: Column, index: int) -> Column:
    """A 0-based index, negative counting from the end, as a 0-based Column."""
    return F.lit(index) if index >= 0 else F.size(c) + F.lit(index)


def get_slice(col: str | Column, start: int, stop: int | None = None) -> Column:
    """One element (``stop`` None) or the half-open slice ``start:stop``;
    negative positions count from the end, bounds are clamped as Python does."""
    c = _c(col)
    if stop is None:
        return element(c, start)
    n = F.size(c)

    def clamp(i: int) -> Column:
        raw = F.lit(i) if i >= 0 else n + F.lit(i)
        return F.least(F.greatest(raw, F.lit(0)), n)
    lo, hi = clamp(start), clamp(stop)
    return F.when(c.isNotNull(), F.slice(c, lo + 1, F.greatest(hi - lo, F.lit(0))))


def insert_at(col: str | Column, index: int, value: Column, replace: bool = False) -> Column:
    """Insert ``value`` before ``index`` (clamped, as Python's insert does),
    or overwrite the element at ``index`` (unchanged when out of range)."""
    c = _c(col)
    i = _norm_index(c, index)
    if replace:
        return F.transform(c, lambda x, j: F.when(j == i, value).otherwise(x))
    clamped = F.least(F.greatest(i, F.lit(0)), F.size(c))
    return F.array_insert(c, clamped + 1, value)


def pop_at(col: str | Column, index: int = -1) -> tuple[Column, Column]:
    """(the element at ``index`` or NULL when out of range, the array without
    it; unchanged when out of range)."""
    c = _c(col)
    i = _norm_index(c, index)
    inside = (i >= 0) & (i < F.size(c))
    popped = F.when(inside, F.get(c, i))
    rest = F.filter(c, lambda x, j: ~(inside & (j == i)))
    return popped, rest


def search(col: str | Column, value: Column, start: int = 0) -> Column:
    """struct(n, has, matches, first_pos): length, membership, match count and
    the first 0-based position >= ``start`` holding ``value`` (-1 if none)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.struct(
        F.size(c).alias("n"), contains_value(c, value).alias("has"),
        count_equal(c, value).alias("matches"), position_from(c, value, start).alias("first_pos")))


def sort_values(col: str | Column, key: str = "value", descending: bool = False) -> Column:
    """Stable sort by ``'value'``, ``'upper'`` (upper-cased value) or
    ``'length'``; NULL elements last either way; equal keys keep their order."""
    c = _c(col)
    keys = {"value": lambda x: x, "upper": lambda x: F.upper(x), "length": lambda x: F.length(x)}
    if key not in keys:
        raise ValueError(f"unknown sort key {key!r}")
    k = keys[key]
    if descending:
        keyed = F.transform(c, lambda x, j: F.struct(x.isNotNull().alias("nn"), k(x).alias("k"),
                                                      (-j).alias("i"), x.alias("v")))
        return F.transform(F.sort_array(keyed, asc=False), lambda s: s["v"])
    keyed = F.transform(c, lambda x, j: F.struct(x.isNull().alias("nl"), k(x).alias("k"), j.alias("i"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def set_edit(col: str | Column, add: list | None = None, remove: list | None = None) -> Column:
    """First occurrences in order, then ``add`` appended where absent and
    ``remove`` taken out."""
    out = F.array_distinct(_c(col))
    if add:
        out = F.array_union(out, F.array(*[F.lit(v) for v in add]))
    if remove:
        out = F.array_except(out, F.array(*[F.lit(v) for v in remove]))
    return out
