"""Ranks, running totals and duplicate numbering that survive hot groups.

A window partitioned by a group key sends every row of a group to one task,
so a group holding a third of the table would be a single-task job.  The
operators here compute the same answers from aggregates instead:

* ties are collapsed first (one row per group and order value, combined
  map-side), the window then runs over those distinct values only, and the
  result is joined back to the rows;
* numbering by a unique order column (``row_number``) splits each group into
  fixed-width ranges of that column: a window over per-range counts gives each
  range's offset, and the row-level window runs within one range, whose size
  the width bounds.

Joins back use null-safe equality so NULL group keys and NULL order values
keep their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import epoch_micros
from tarmac.session import checkpoint_dir, work_path

# Width of the order-column ranges used to number rows inside huge groups.
ROW_NUMBER_RANGE = 1 << 20


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def join_back(df: DataFrame, table: DataFrame, cols: Sequence[str], new_cols: Sequence[str]) -> DataFrame:
    """Attach ``new_cols`` of ``table`` to ``df`` by null-safe equality on ``cols``."""
    renamed = table.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *new_cols)
    cond = None
    for c in cols:
        part = df[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in cols])


def rank_desc(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` by descending ``value`` within ``keys``: 1 + the number of
    rows with a strictly higher value; ties share a rank and leave a gap.  NULL
    values rank after every non-NULL value and share one rank."""
    keys = _cols(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.withColumn(out, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    return join_back(df, ranks, keys + [value], [out])


def running_sum(df: DataFrame, keys: str | Sequence[str], order: str, value: str,
                out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` over rows with ``order`` <= the row's own,
    within ``keys`` (SQL's default RANGE frame: equal order values share a
    total).  Rows with a NULL order value neither contribute nor get a total."""
    keys = _cols(keys)
    sums = (df.groupBy(*keys, order).agg(F.sum(value).alias("_s"))
            .withColumn("_s", F.when(F.col(order).isNotNull(), F.col("_s"))))
    w = (Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = sums.withColumn(out, F.when(F.col(order).isNotNull(), F.sum("_s").over(w)))
    return join_back(df, totals, keys + [order], [out])


def group_number_desc(df: DataFrame, keys: str | Sequence[str], order: str, out: str = "rnk",
                      range_width: int = ROW_NUMBER_RANGE) -> DataFrame:
    """``row_number()`` by descending ``order`` within ``keys``, for an order
    column that is unique and never NULL (such as a primary key)."""
    keys = _cols(keys)
    ranged = df.withColumn("_r", F.floor(F.col(order) / F.lit(range_width)))
    counts = ranged.groupBy(*keys, "_r").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*keys).orderBy(F.col("_r").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0)))
    w_row = Window.partitionBy(*keys, "_r").orderBy(F.col(order).desc())
    local = ranged.withColumn("_local", F.row_number().over(w_row))
    out_df = join_back(local, offsets, keys + ["_r"], ["_off"])
    return out_df.withColumn(out, (F.col("_off") + F.col("_local")).cast("int")).drop("_r", "_off", "_local")


def top_one_per_group(df: DataFrame, keys: str | Sequence[str], value: str, tiebreak: str,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Exactly one row per group: the highest ``value`` (NULLs below every
    value), ties to the smallest ``tiebreak``.  A plain aggregation, so hot
    groups are combined map-side."""
    keys = _cols(keys)
    rank_key = F.struct(F.col(value).isNotNull().alias("a"), F.col(value).alias("b"),
                        (-F.col(tiebreak)).alias("c"))
    payload = F.struct(*[F.col(c) for c in [tiebreak, value, *carry]])
    best = df.groupBy(*keys).agg(F.max_by(payload, rank_key).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [tiebreak, value, *carry]])


def with_first_copy(df: DataFrame, keys: Sequence[str], id_col: str, out: str = "_first") -> DataFrame:
    """``df`` with the smallest ``id_col`` of each row's copy set (equal ``keys``, NULL equal to NULL).

    Grouping and joining on one struct compares NULL fields as equal with plain
    equality, so the join reuses the partitioning of the aggregate.
    """
    keyed = df.withColumn("_key", F.struct(*keys))
    firsts = keyed.groupBy("_key").agg(F.min(id_col).alias(out))
    return keyed.join(firsts, "_key").drop("_key")


def surplus_copies_keep_min(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Rows of each copy set other than the one with the smallest ``id_col``."""
    return with_first_copy(df, keys, id_col).where(F.col(id_col) != F.col("_first")).drop("_first")


def surplus_copies_keep_max(df: DataFrame, keys: Sequence[str], id_col: str, out: str = "rnk",
                            range_width: int = ROW_NUMBER_RANGE) -> DataFrame:
    """Rows of each copy set numbered by descending id, without the first.

    Rows of sets with more than one row are found once, with a map-side-combined
    count, and checkpointed; only they reach the windows.
    """
    checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_key", F.struct(*keys))
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    copies = keyed.join(repeated, "_key", "left_semi").drop("_key").checkpoint()
    return group_number_desc(copies, list(keys), id_col, out, range_width).where(F.col(out) > 1)


def running_product(df: DataFrame, keys: str | Sequence[str], ts: str, tiebreak: str, factor: Column,
                    out: str = "growth_index", range_micros: int = 86_400_000_000) -> DataFrame:
    """Cumulative product of ``factor`` row by row, ordered by (``ts``,
    ``tiebreak``) within ``keys``; ties in ``ts`` do not share a value.

    Each group is cut into fixed time ranges of ``ts``: a window over the
    per-range products gives each range's starting product, and the row-level
    window runs inside one range only, so a group with a huge history never
    lands on a single task.
    """
    keys = _cols(keys)
    ranged = df.withColumn("_f", factor).withColumn(
        "_r", F.floor(epoch_micros(ts) / F.lit(range_micros)))
    per_range = ranged.groupBy(*keys, "_r").agg(F.product("_f").alias("_p"))
    w_off = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_off", F.coalesce(F.product("_p").over(w_off), F.lit(1.0)))
    w_row = (Window.partitionBy(*keys, "_r").orderBy(F.col(ts), F.col(tiebreak))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.product("_f").over(w_row))
    joined = join_back(local, offsets, keys + ["_r"], ["_off"])
    return joined.withColumn(out, F.col("_off") * F.col("_local")).drop("_f", "_r", "_off", "_local")


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "line_no") -> DataFrame:
    """``df`` with each row's place, from 1 without gaps, in the order of ``order``, which must leave no ties.

    The rows are sorted by range and stored with their place within their range;
    what comes before a range is summed over one count per range.
    """
    spark = df.sparkSession
    path = work_path(spark, "numbered_rows")
    place = F.monotonically_increasing_id()  # the partition above bit 33, the place within it below
    df.orderBy(*order).withColumn("_place", place).write.parquet(path)
    placed = spark.read.parquet(path).withColumns({
        "_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range").select((F.col("_start") + F.col("_place") + 1).alias(out), *df.columns)
