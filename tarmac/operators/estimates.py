"""Missing values estimated from like rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import join_dimension


def estimate_missing(df: DataFrame, value: str, classes: Sequence[Column], out: str, min_rows: int = 5) -> DataFrame:
    """The rows without a ``value``, each with the median value of the rows most like it, as a double.

    ``classes`` tell what makes rows alike, closest likeness first.  The first class
    that a row belongs to (it is not NULL) and that holds at least ``min_rows`` known
    values decides; without one, the median of all known values does.  Without any
    known value there are no rows.

    Medians are approximate (within a ten-thousandth in rank) and merge map-side, so
    a class may hold any share of the rows.
    """
    median = F.percentile_approx(F.col(value).cast("double"), 0.5, 10_000)
    names = [f"_class{i}" for i in range(len(classes))]
    classed = df.select("*", *[c.alias(name) for c, name in zip(classes, names, strict=True)])
    known, missing = classed.where(F.col(value).isNotNull()), classed.where(F.col(value).isNull())
    for name in names:
        medians = (known.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_n"), median.alias(f"_median{name}"))
                   .where(F.col("_n") >= min_rows).drop("_n"))
        missing = join_dimension(missing, medians, name, "left")
    overall = known.select(median).scalar()
    return (missing.withColumn(out, F.coalesce(*[F.col(f"_median{name}") for name in names], overall))
            .where(F.col(out).isNotNull()).select(*df.columns, out))
