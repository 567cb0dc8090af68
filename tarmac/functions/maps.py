"""Map-column expressions: inspection, merging with the right side winning,
key removal and value totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sorted_keys(col: str | Column) -> Column:
    return F.array_sort(F.map_keys(_c(col)))


def values_by_sorted_key(col: str | Column) -> Column:
    m = _c(col)
    return F.transform(sorted_keys(m), lambda k: F.element_at(m, k))


def literal_map(entries: dict, value_type: str = "bigint") -> Column:
    """A map column from a Python dict, keys in sorted order."""
    keys = sorted(entries)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(entries[k]).cast(value_type) for k in keys]))


def upsert(col: str | Column, updates: dict, value_type: str = "bigint") -> Column:
    """Merge ``updates`` into the map; on a shared key the update wins.

    ``map_concat`` rejects repeated keys, so the overlap is filtered out of the
    left side first.
    """
    m = _c(col)
    keys = F.array(*[F.lit(k) for k in sorted(updates)])
    kept = F.map_filter(m, lambda k, v: ~F.array_contains(keys, k))
    return F.map_concat(kept, literal_map(updates, value_type))


def drop_key(col: str | Column, key: str) -> Column:
    return F.map_filter(_c(col), lambda k, v: k != F.lit(key))


def sum_values(col: str | Column) -> Column:
    """Sum of the non-NULL values; 0 for an empty map; NULL for a NULL map."""
    return F.aggregate(F.map_values(_c(col)), F.lit(0).cast("bigint"),
                       lambda t, x: t + F.coalesce(x, F.lit(0).cast("bigint")))


def inspect(col: str | Column, key: str) -> Column:
    """struct(keys, values, has_key): keys sorted ascending, their values in
    that order (NULL values kept), and whether ``key`` is present."""
    m = _c(col)
    return F.when(m.isNotNull(), F.struct(sorted_keys(m).alias("keys"), values_by_sorted_key(m).alias("values"),
                                          F.map_contains_key(m, F.lit(key)).alias("has_key")))
