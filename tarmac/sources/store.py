"""The stored flights table that ingest jobs write to.

The table is a folder of versions.  A version is a Parquet folder with the
flights columns plus two that say where a row came from: ``load_batch``, the
feed batch, and ``load_time``, when that batch's row was received, in
microseconds.  Rows that the table started with have neither, so no batch id can
be mistaken for them.

Appending writes partitions of the current version by dynamic overwrite:
re-applying a batch replaces exactly the partitions it wrote before.  Replacing
writes a new version beside the current one and switches to it last; a run that
dies before the switch leaves the old table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import FLIGHTS, load_typed_table

LOAD_COLUMN = "load_batch"
LOAD_TIME = "load_time"
LOAD_COLUMNS = [LOAD_COLUMN, LOAD_TIME]


def create_store(flights: DataFrame, path: str) -> None:
    """Start a store at ``path`` from an existing flights snapshot."""
    no_load = {c: F.lit(None).cast("bigint") for c in LOAD_COLUMNS}
    _add_version(load_typed_table(flights, FLIGHTS).withColumns(no_load), path, 1)


def _switches(path: str) -> str:
    return path.rstrip("/") + "/switches"


def _current(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and folder of the version last switched to."""
    row = spark.read.schema("number bigint, folder string").parquet(_switches(path)).orderBy(F.desc("number")).first()
    return row.number, f"{path.rstrip('/')}/{row.folder}"


def _add_version(rows: DataFrame, path: str, number: int) -> None:
    folder = f"version-{number}-{uuid.uuid4().hex[:12]}"
    write_partitions(rows, f"{path.rstrip('/')}/{folder}", LOAD_COLUMN)
    spark = rows.sparkSession
    spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder")).coalesce(1).write.mode(
        "append").parquet(_switches(path))


def read_store(spark: SparkSession, path: str, with_load: bool = False) -> DataFrame:
    rows = spark.read.parquet(_current(spark, path)[1])
    load = [F.col(c).cast("bigint").alias(c) for c in LOAD_COLUMNS] if with_load else []
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHTS.fields], *load)


def append_to_store(rows: DataFrame, path: str) -> None:
    """Write feed rows, replacing what the store holds from the same batches."""
    write_partitions(rows, _current(rows.sparkSession, path)[1], LOAD_COLUMN)


def replace_store(rows: DataFrame, path: str) -> None:
    """Put ``rows`` in place of the whole table; they may be computed from it."""
    _add_version(rows, path, _current(rows.sparkSession, path)[0] + 1)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Rows are first gathered by partition, and large ones split again, so the
    number of files follows the amount of data, not tasks times partitions.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
