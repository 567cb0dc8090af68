"""Choosing one version per key from a feed of re-sent and changed rows.

A version is ordered by (batch_id, received_at).  The earliest and latest
versions are found with ``min``/``max`` over structs whose leading fields are
the ordering, so the choice is a plain aggregation: partial results combine
map-side, a key re-sent many times never piles up in one task, and the
result does not depend on the order rows arrive in.

To detect a tie between *different* rows at the earliest position, a second
aggregate orders by the negated position and then by content: it lands on the
same position but on the largest content, while the first lands on the
smallest.  The two contents differ exactly when differing rows tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import epoch_micros
from tarmac.sources.feed import CONTENT_COLUMNS


def _received_micros() -> Column:
    return epoch_micros("received_at")


def _content_fields() -> list[Column]:
    return [F.col(c).alias(c) for c in CONTENT_COLUMNS]


def earliest_versions(rows: DataFrame, key: str = "flight_id") -> DataFrame:
    """Per key: ``lo`` (earliest position, smallest content), ``hi`` (earliest
    position, largest content) and ``conflict`` (differing rows tie earliest)."""
    lo = F.min(F.struct(F.col("batch_id").alias("k1"), _received_micros().alias("k2"), *_content_fields()))
    hi = F.max(F.struct((-F.col("batch_id")).alias("k1"), (-_received_micros()).alias("k2"), *_content_fields()))
    content = lambda version: F.struct(*[F.col(f"{version}.{c}") for c in CONTENT_COLUMNS])
    return rows.groupBy(key).agg(lo.alias("lo"), hi.alias("hi")).withColumn(
        "conflict", ~content("lo").eqNullSafe(content("hi")))


def latest_versions(rows: DataFrame, key: str = "flight_id") -> DataFrame:
    """Per key, ``v``: the latest version by (batch_id, received_at); among
    differing rows tied as latest, the largest content (deterministic)."""
    v = F.max(F.struct(F.col("batch_id").alias("k1"), _received_micros().alias("k2"), *_content_fields()))
    return rows.groupBy(key).agg(v.alias("v"))
