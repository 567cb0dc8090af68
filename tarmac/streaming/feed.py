"""The insert feed as a stream: append valid new flights exactly once.

The streaming query checks every row as it arrives and keeps it, with the rule
it breaks if any, in the ``received`` table through the file sink, whose commit
log takes each row exactly once over any restart.  It holds no state.

``apply`` decides on all rows received so far, by the same rules as the batch
job (``plans.ingest.label_feed``), so the store and the quarantine table do not
depend on how rows were split over files, epochs or earlier calls.  A flight
that an earlier call stored leaves the store when a row arrives that rules it
out, and only batches with changed rows are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from tarmac.plans import ingest
from tarmac.session import checkpoint_dir
from tarmac.sources import feed as fd
from tarmac.sources import store as st
from tarmac.sources.tables import FLIGHT_INSERTS

RECEIVED = StructType([*FLIGHT_INSERTS.fields]).add("reason", StringType())


def _path(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, name)


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of raw feed rows (declared schema)."""
    return (spark.readStream.schema(FLIGHT_INSERTS).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def start(spark: SparkSession, landing_dir: str, work_dir: str, airline_ids: DataFrame,
          available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the streaming query; it resumes from its checkpoint."""
    checked = fd.classify(read_feed_stream(spark, landing_dir, max_files_per_trigger), airline_ids)
    writer = (checked.select(*RECEIVED.fieldNames()).writeStream.format("parquet").outputMode("append")
              .option("path", _path(work_dir, "received")).option("checkpointLocation", _path(work_dir, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")).start()


def apply(spark: SparkSession, work_dir: str, store_path: str) -> DataFrame:
    """Bring the store in line with all rows received so far and return the stream's flights.

    Every row that is not appended goes, as it was sent and with a reason, to
    the ``quarantine`` table in the work folder.
    """
    checkpoint_dir(spark)
    received = spark.read.schema(RECEIVED).parquet(_path(work_dir, "received"))
    stored = st.read_store(spark, store_path, with_load=True)
    loaded = F.col(st.LOAD_COLUMN).isNotNull()
    existing = (stored.where(~loaded).select("flight_id", F.lit("existing_flight").alias("settled"))
                .join(received.where("reason is null").select("flight_id"), "flight_id", "left_semi"))
    labeled = ingest.label_feed(received, existing).checkpoint()
    ingest.refused_rows(labeled).write.mode("overwrite").parquet(_path(work_dir, "quarantine"))

    flights = ingest.accepted_rows(labeled)
    version = ["flight_id", *st.LOAD_COLUMNS]
    held = stored.where(loaded)
    if held.join(flights, version, "left_anti").isEmpty():
        changed = flights.join(held, version, "left_anti").select(st.LOAD_COLUMN).distinct().checkpoint()
        st.append_to_store(flights.join(changed, st.LOAD_COLUMN, "left_semi"), store_path)
    else:  # a flight stored earlier has been ruled out since, or has an earlier version
        st.replace_store(stored.where(~loaded).unionByName(flights), store_path)
    return flights.drop(*st.LOAD_COLUMNS)
