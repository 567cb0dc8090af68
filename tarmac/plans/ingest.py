"""Loading the raw insert feed into the stored flights table, and the checks
that guard it.

``ingest_batches`` appends each valid new flight once; ``upsert_batches``
merges the feed so the latest valid version of each flight wins.  Both
quarantine rejected rows with a reason, and both can be re-run on the same
batches without changing the result.  The read-only checks report key,
width and type violations without changing anything.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numeric import epoch_micros
from tarmac.operators import versions as ver
from tarmac.operators import windows as win
from tarmac.session import checkpoint_dir, work_path
from tarmac.sources import feed as fd
from tarmac.sources import store as st
from tarmac.sources.tables import DECLARED_WIDTHS, FLIGHT_INSERTS, FLIGHTS, append_rows, read_table

COPY_KEYS = ["source", "destination", "departure_time"]
RAW_COLUMNS = [f.name for f in FLIGHT_INSERTS.fields]


def _inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_inserts")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (cuts lineage so
    several writes reuse one computation and survive lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- read-only checks
def duplicate_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flight_id values of the feed that are NULL or occur in several rows."""
    counts = _inserts(spark, tables_dir).groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("flight_id").isNull() | (F.col("n_rows") > 1))


DUPLICATE_FEED_KEYS_SQL = """
SELECT flight_id, count(*) AS n_rows FROM flight_inserts GROUP BY flight_id
HAVING flight_id IS NULL OR count(*) > 1
"""


def feed_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (feed row, column) whose value is too wide or does not fit
    its declared type; NULL is never a violation.  Narrow: no shuffle."""
    f = _inserts(spark, tables_dir)
    w = DECLARED_WIDTHS
    checks = {
        "source": fd.too_wide("source", w["source"]),
        "destination": fd.too_wide("destination", w["destination"]),
        "departure_time": fd.parse_timestamp_text("departure_time").isNull(),
        "arrival_time": fd.parse_timestamp_text("arrival_time").isNull(),
        "price": fd.parse_price_text("price").isNull(),
    }
    items = F.array(*[F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"),
                                                                     F.col(c).alias("value")))
                      for c, bad in checks.items()])
    return (f.select("batch_id", "received_at", "flight_id", F.explode(F.array_compact(items)).alias("v"))
            .select("batch_id", "received_at", "flight_id", "v.column_name", "v.value"))


FEED_BOUND_VIOLATIONS_SQL = r"""
WITH p AS (SELECT *,
  CASE WHEN regexp_full_match(departure_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN try_strptime(departure_time, '%Y-%m-%d %H:%M:%S') END AS dep,
  CASE WHEN regexp_full_match(arrival_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') END AS arr,
  CASE WHEN regexp_full_match(trim(price), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS pr
  FROM flight_inserts)
SELECT batch_id, received_at, flight_id, 'source' AS column_name, source AS value FROM p WHERE length(source) > 50
UNION ALL SELECT batch_id, received_at, flight_id, 'destination', destination FROM p WHERE length(destination) > 50
UNION ALL SELECT batch_id, received_at, flight_id, 'departure_time', departure_time FROM p WHERE departure_time IS NOT NULL AND dep IS NULL
UNION ALL SELECT batch_id, received_at, flight_id, 'arrival_time', arrival_time FROM p WHERE arrival_time IS NOT NULL AND arr IS NULL
UNION ALL SELECT batch_id, received_at, flight_id, 'price', price FROM p WHERE price IS NOT NULL AND pr IS NULL
"""


def parsed_feed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's departure and arrival text as timestamps (NULL if invalid)."""
    return _inserts(spark, tables_dir).select(
        "batch_id", "flight_id", fd.parse_timestamp_text("departure_time").alias("departure_at"),
        fd.parse_timestamp_text("arrival_time").alias("arrival_at"))


PARSED_FEED_TIMES_SQL = """
SELECT batch_id, flight_id,
  CASE WHEN regexp_full_match(departure_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN try_strptime(departure_time, '%Y-%m-%d %H:%M:%S') END AS departure_at,
  CASE WHEN regexp_full_match(arrival_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
       THEN try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') END AS arrival_at
FROM flight_inserts
"""


def airline_catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(airline_id, rule) for repeated keys, missing names, and names or
    countries wider than declared.  One row per (id, rule) that holds."""
    a = read_table(spark, tables_dir, "airlines")
    dup = (a.groupBy("airline_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .select("airline_id", F.lit("dup_key").alias("rule")))
    rules = F.array(
        F.when(F.col("airline_name").isNull(), F.lit("null_name")),
        F.when(fd.too_wide("airline_name", DECLARED_WIDTHS["airline_name"]), F.lit("wide_name")),
        F.when(fd.too_wide("country", DECLARED_WIDTHS["country"]), F.lit("wide_country")))
    per_row = a.select("airline_id", F.explode(F.array_compact(rules)).alias("rule"))
    return dup.unionByName(per_row).distinct()


AIRLINE_CATALOG_ISSUES_SQL = """
SELECT airline_id, 'dup_key' AS rule FROM airlines GROUP BY airline_id HAVING count(*) > 1
UNION SELECT airline_id, 'null_name' FROM airlines WHERE airline_name IS NULL
UNION SELECT airline_id, 'wide_name' FROM airlines WHERE length(airline_name) > 100
UNION SELECT airline_id, 'wide_country' FROM airlines WHERE length(country) > 50
"""


# ---------------------------------------------------------------- plain appends
def append_flight_batches(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """Append each batch, in order, to the flights table stored at ``path``
    (coerced to the declared schema, duplicates kept) and return the stored
    table read back with that schema."""
    for batch in batches:
        append_rows(batch, path, FLIGHTS)
    return spark.read.schema(FLIGHTS).parquet(path)


# ---------------------------------------------------------------- batch ingest
def _ledger_path(store_path: str) -> str:
    return store_path.rstrip("/") + "_ledger"


def written_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table of earlier runs, or None before the first one.  It is read
    through Spark, so it may live on any file system the cluster can reach."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def label_feed(classified: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Label every typed feed row: ``appended`` for the one row whose version
    is kept, otherwise a rejection reason.  ``existing_ids`` holds the flights
    that are settled already, each with the reason to reject further rows."""
    exists = existing_ids.groupBy("flight_id").agg(F.min("settled").alias("_exists"))
    rows = classified.join(exists, "flight_id", "left")
    fresh = rows.where(F.col("reason").isNull() & F.col("_exists").isNull())
    versions = ver.earliest_versions(fresh)
    joined = rows.join(versions, "flight_id", "left")
    content = F.struct(*[F.col(c) for c in fd.CONTENT_COLUMNS])
    lo_content = F.struct(*[F.col(f"lo.{c}") for c in fd.CONTENT_COLUMNS])
    at_first = ((F.col("batch_id") == F.col("lo.k1"))
                & (epoch_micros("received_at") == F.col("lo.k2")))
    same = content.eqNullSafe(lo_content)
    label = (F.when(F.col("reason").isNotNull(), F.col("reason"))
             .when(F.col("_exists").isNotNull(), F.col("_exists"))
             .when(F.col("conflict") & at_first, F.lit("conflicting_tie"))
             .when(F.col("conflict"), F.lit("flight_in_conflict"))
             .when(same & at_first, F.lit("appended"))
             .when(same, F.lit("repeat"))
             .otherwise(F.lit("later_version")))
    return joined.withColumn("label", label)


def refused_rows(labeled: DataFrame) -> DataFrame:
    """The feed rows as sent that are not appended, each with its reason."""
    return labeled.where(F.col("label") != "appended").select(*RAW_COLUMNS, F.col("label").alias("reason"))


def accepted_rows(labeled: DataFrame) -> DataFrame:
    """One typed flights row per appended flight, with the batch and time it was received."""
    winners = labeled.where(F.col("label") == "appended").dropDuplicates(["flight_id"])
    return winners.select(*fd.as_flight_row(), F.col("batch_id").alias(st.LOAD_COLUMN),
                          epoch_micros("received_at").alias(st.LOAD_TIME))


def ingest_batches(spark: SparkSession, feed: DataFrame, store_path: str, airline_ids: DataFrame,
                   quarantine_path: str) -> DataFrame:
    """Append each valid new flight of the not-yet-applied feed batches once.

    * rows are validated (``sources.feed``) against the airline catalog;
    * a flight already stored before these batches is rejected, and so is one
      that an earlier run rejected because its earliest rows conflict, so the
      store does not depend on how batches are grouped into runs;
    * per new flight_id the earliest version wins; exact re-sends count once;
      differing rows tied earliest reject the flight;
    * winners are written as partitions ``load_batch = <batch>`` of the store
      and rejected rows, with a reason, as partitions of the quarantine table,
      both by dynamic overwrite; the batch ids are then recorded in a ledger.

    A batch already in the ledger is skipped.  A run that dies before the
    ledger write is repeated in full: the existence check ignores rows loaded
    from the batches being applied, so the repeat computes the same rows and
    overwrites the same partitions.  Returns the flights appended so far.
    """
    applied = written_table(spark, _ledger_path(store_path), "batch_id bigint")
    pending = feed
    if applied is not None:
        pending = feed.join(applied.distinct(), "batch_id", "left_anti")
    classified = fd.classify(pending, airline_ids)
    batches = _checkpointed(pending.select("batch_id").distinct())
    stored = st.read_store(spark, store_path, with_load=True).join(
        batches.withColumnRenamed("batch_id", st.LOAD_COLUMN), st.LOAD_COLUMN, "left_anti")
    existing = stored.select("flight_id", F.lit("existing_flight").alias("settled"))
    refused = written_table(spark, quarantine_path, "flight_id bigint, reason string, batch_id bigint")
    if refused is not None:
        existing = existing.unionByName(
            refused.where("reason = 'conflicting_tie'").join(batches, "batch_id", "left_anti")
            .select("flight_id", F.lit("flight_in_conflict").alias("settled")))
    existing = existing.join(classified.where(F.col("reason").isNull()).select("flight_id"), "flight_id", "left_semi")
    labeled = _checkpointed(label_feed(classified, existing))

    st.write_partitions(refused_rows(labeled), quarantine_path, "batch_id")
    st.append_to_store(accepted_rows(labeled), store_path)
    (batches.write.mode("append").parquet(_ledger_path(store_path)))
    return appended_flights(spark, store_path)


def appended_flights(spark: SparkSession, store_path: str) -> DataFrame:
    """Flights the store holds from feed batches (not from its starting rows)."""
    df = st.read_store(spark, store_path, with_load=True)
    return df.where(F.col(st.LOAD_COLUMN).isNotNull()).drop(*st.LOAD_COLUMNS)


# ---------------------------------------------------------------- upsert
def upsert_batches(spark: SparkSession, feed: DataFrame, store_path: str, airline_ids: DataFrame,
                   quarantine_path: str) -> DataFrame:
    """Merge the feed into the store so the latest valid version of each
    flight wins; stored rows without a valid feed version stay unchanged and
    nothing is deleted.  Invalid rows are quarantined with a reason.

    Every stored row keeps the position, batch and time of receipt, that it
    came from, and gives way only to a later one: applying batches again, or an
    old batch after a new one, changes nothing.  The merged table is written
    beside the old one and takes its place at the end.
    """
    classified = fd.classify(feed, airline_ids)
    invalid = classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    st.write_partitions(invalid, quarantine_path, "batch_id")
    latest = ver.latest_versions(classified.where(F.col("reason").isNull()))
    update = latest.select(F.struct(*fd.as_flight_row("v."), F.col("v.k1").alias(st.LOAD_COLUMN),
                                    F.col("v.k2").alias(st.LOAD_TIME)).alias("new"))
    stored = st.read_store(spark, store_path, with_load=True)
    old = stored.select(F.struct(*stored.columns).alias("old"))
    position = lambda row: F.struct(*[F.coalesce(F.col(f"{row}.{c}"), F.lit(-(1 << 63))) for c in st.LOAD_COLUMNS])
    keep_old = F.col("new").isNull() | (F.col("old").isNotNull() & (position("old") >= position("new")))
    merged = (old.join(update, F.col("old.flight_id") == F.col("new.flight_id"), "full_outer")
              .select(*[F.when(keep_old, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in stored.columns]))
    st.replace_store(merged, store_path)
    return st.read_store(spark, store_path)


# ---------------------------------------------------------------- schedule cleanup
def dedupe_schedules(flights: DataFrame, out_path: str) -> DataFrame:
    """Split flights into the cleaned table (one row per repeated schedule,
    the smallest flight_id) and the removed copies, written in one pass as
    ``copy_status=kept`` and ``copy_status=removed``, each file sorted by
    flight_id (within its task) so key lookups skip row groups.  Returns the
    cleaned table."""
    joined = win.with_first_copy(flights, COPY_KEYS, "flight_id")
    status = F.when(F.col("flight_id") == F.col("_first"), F.lit("kept")).otherwise(F.lit("removed"))
    joined.withColumn("copy_status", status).drop("_first").sortWithinPartitions(
        "copy_status", "flight_id").write.mode("overwrite").partitionBy(
        "copy_status").parquet(out_path)
    return flights.sparkSession.read.parquet(os.path.join(out_path, "copy_status=kept")).select(*flights.columns)


def schedule_dedupe(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store flights without repeated schedules (lowest flight_id kept) and
    the removed copies as a side table; return the cleaned table."""
    out_path = out_path or work_path(spark, "flights_deduped")
    return dedupe_schedules(read_table(spark, tables_dir, "flights"), out_path)


SCHEDULE_DEDUPE_SQL = """
SELECT flight_id, airline_id, source, destination, departure_time, arrival_time, price FROM (
  SELECT *, row_number() OVER (PARTITION BY source, destination, departure_time ORDER BY flight_id) AS rn FROM flights)
WHERE rn = 1
"""
