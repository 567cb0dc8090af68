"""Filters, joins, grouped summaries and set algebra.

Scale notes
-----------
* Dimension joins broadcast the small side only after checking its rows and
  bytes, added up where they lie, against a bound; beyond it the join is left
  to the planner (sort-merge, with adaptive skew splitting).
* Grouped summaries are written as plain ``groupBy().agg()`` so Spark
  combines partial aggregates map-side before the shuffle; a key holding a
  third of the rows costs one partial row per task, not a hot reducer.
* A comparison against a whole-table aggregate uses a scalar subquery, which
  Spark evaluates once and inlines as a constant: no join at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import exact_mean

# A side is broadcast to every task only when it has at most this many rows
# and its measured size is at most this many bytes.
BROADCAST_ROW_BOUND = 1_000_000
BROADCAST_BYTE_BOUND = 64 * 1024 * 1024
# Bytes counted for each value of a fixed-width column (numbers, dates, times).
FIXED_VALUE_BYTES = 16


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def measured_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """(rows, bytes) of ``df``; more than ``max_rows`` rows are told as ``max_rows + 1``.

    Text and binary values count their bytes, nested values the bytes of
    their JSON form, fixed-width values ``FIXED_VALUE_BYTES`` each.  Every task
    adds up its own part, so only sums are moved.
    """
    sizes = []
    fixed = 0
    for field in df.schema.fields:
        name = field.dataType.typeName()
        c = F.col(f"`{field.name}`")
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)))
        elif name in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.sum(F.octet_length(F.to_json(c))), F.lit(0)))
        else:
            fixed += FIXED_VALUE_BYTES
    row = df.agg(F.count(F.lit(1)), *sizes).first()
    return min(row[0], max_rows + 1), row[0] * fixed + sum(int(v) for v in row[1:])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_BOUND,
                   max_bytes: int = BROADCAST_BYTE_BOUND) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and at most ``max_bytes`` of measured data."""
    n_rows, n_bytes = measured_size(df, max_rows)
    return n_rows <= max_rows and n_bytes <= max_bytes


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's cores) when its scan yields fewer.

    A file stored as one Parquet row group is read by a single task; heavy
    per-row work on it would then run on one core.  A scan that already has
    enough partitions, as on a cluster reading many files, is left alone, so
    no shuffle is added there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_rows: int = BROADCAST_ROW_BOUND) -> DataFrame:
    """Many-to-one equi-join of a fact table to a dimension.

    The dimension is broadcast only when its measured size is within
    ``max_rows`` rows and ``BROADCAST_BYTE_BOUND`` bytes; otherwise the
    planner picks the strategy (sort-merge, with adaptive skew splitting).
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on=_cols(on), how=how)


def filter_project(df: DataFrame, predicate: Column, cols: Sequence[str]) -> DataFrame:
    """Keep matching rows and the chosen columns (pushed down to the scan)."""
    return df.where(predicate).select(*cols)


def in_range(col: str | Column, lo, hi, inclusive: bool = True) -> Column:
    """Closed (``lo <= c <= hi``) or open (``lo < c < hi``) range test."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(lo, hi) if inclusive else (c > lo) & (c < hi)


def above_global_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of all non-NULL values.

    The mean is a scalar subquery: computed once, then compared row by row.
    """
    mean = df.select(exact_mean(value)).scalar()
    return df.where(F.col(value).cast("double") > mean)


def global_summary(df: DataFrame, value: str) -> DataFrame:
    """Whole-table row count, non-NULL count, exact sum, exact mean, maximum."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_priced"),
                  F.sum(value).alias("total_price"), exact_mean(value).alias("avg_price"),
                  F.max(value).alias("max_price"))


def group_mean(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "avg_price") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(exact_mean(value).alias(out))


def group_count_mean(df: DataFrame, keys: str | Sequence[str], id_col: str, value: str) -> DataFrame:
    """Non-NULL id count and exact mean in one aggregation pass."""
    return df.groupBy(*_cols(keys)).agg(F.count(id_col).alias("total_flights"),
                                        exact_mean(value).alias("avg_price"))


def group_count_mean_joined(df: DataFrame, keys: str | Sequence[str], id_col: str, value: str) -> DataFrame:
    """The same two summaries computed separately and joined on the key.

    Equi-join semantics: a NULL key group matches nothing and drops out.
    """
    keys = _cols(keys)
    counts = df.groupBy(*keys).agg(F.count(id_col).alias("total_flights"))
    means = df.groupBy(*keys).agg(exact_mean(value).alias("avg_price"))
    return counts.join(means, on=keys, how="inner")


def group_filter_mean(df: DataFrame, keys: str | Sequence[str], value: str, threshold) -> DataFrame:
    """Groups whose exact mean is strictly above ``threshold``."""
    return group_mean(df, keys, value).where(F.col("avg_price") > F.lit(threshold))


def conditional_sum(df: DataFrame, keys: str | Sequence[str], value: str, predicate: Column) -> DataFrame:
    """Row count, matching count and the sum of matching values per group."""
    return df.groupBy(*_cols(keys)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(predicate).alias("n_match"),
        F.coalesce(F.sum(F.when(predicate, F.col(value))),
                   F.lit(0).cast(df.schema[value].dataType)).alias("match_total"))


def percent_share(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Each group's row count as a percentage of all rows.

    The total is a scalar subquery over the (small) grouped result.
    """
    counts = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.select(F.sum("n_rows")).scalar()
    return counts.withColumn("pct", F.try_divide(F.col("n_rows") * F.lit(100.0), total.cast("double")))


def collect_ordered(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
                    fields: Sequence[Column], out: str = "history") -> DataFrame:
    """One ordered array of records per key.

    Records are built as ``struct(*order, *fields)`` so ``array_sort`` orders
    them by the order columns; the order columns stay in the record.  The
    per-key array is the requested output, so its size grows with the key's
    row count; partial collection happens map-side.
    """
    rec = F.struct(*[F.col(o) for o in order], *fields)
    return df.groupBy(*_cols(keys)).agg(F.array_sort(F.collect_list(rec)).alias(out))


def collect_distinct_sorted(df: DataFrame, keys: str | Sequence[str], value: str,
                            out: str = "values", count_out: str = "n_values") -> DataFrame:
    """Sorted distinct non-NULL values per key and how many there are.

    Deduplicating (key, value) first bounds each key's array by the number of
    distinct values, not by the key's row count.
    """
    keys = _cols(keys)
    pairs = df.select(*keys, value).distinct()
    agg = pairs.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(out))
    return agg.withColumn(count_out, F.size(out).cast("bigint"))


def nth_largest(df: DataFrame, value: str, n: int = 2) -> DataFrame:
    """The n-th largest non-NULL value counting duplicates; no row if fewer.

    ``orderBy().offset().limit()`` plans as a top-k, never a full sort.
    """
    return (df.where(F.col(value).isNotNull()).select(value)
            .orderBy(F.col(value).desc()).offset(n - 1).limit(1))


def flag_membership(df: DataFrame, lookup: DataFrame, on: str, flag: str) -> DataFrame:
    """Every row of ``df`` with ``flag`` true when its key is in ``lookup``.

    The lookup is reduced to distinct non-NULL keys before the join.
    """
    keys = lookup.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union keeping duplicates (no shuffle)."""
    return a.union(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both (NULL equals NULL)."""
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (NULL equals NULL)."""
    return a.subtract(b)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def groups_containing_all(df: DataFrame, keys: str | Sequence[str], item: str,
                          required: Sequence[str]) -> DataFrame:
    """Keys whose items include every element of ``required`` (relational
    division).  An empty requirement returns every key.

    Only (key, required item) pairs survive the filter, deduplicated with
    map-side combining, so the final count per key is at most len(required).
    """
    keys = _cols(keys)
    if not required:
        return df.select(*keys).distinct()
    hits = df.where(F.col(item).isin(list(required))).select(*keys, item).distinct()
    return (hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hits"))
            .where(F.col("_hits") == len(set(required))).select(*keys))
