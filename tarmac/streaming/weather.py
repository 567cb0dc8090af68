"""The daily city temperature summary kept current from the observation feed.

The feed is read as a stream with the declared schema.  Observations may be
received in any order, however late, and re-sent.  Each epoch stores its
observations by day and works out again, from everything stored for them, only
the (city, day) pairs that got rows; re-sent observations repeat their obs_id and
count once.  Nothing is held in streaming state, so nothing has to be forgotten.

Both the observations and the changed summary rows of an epoch lie in a folder of
its own, ``epoch=<id>``, written with overwrite: an epoch repeated after a restart
writes the same rows again.  ``current`` reads the latest row per (city, day).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.weather import observation_keys, summarize_days
from tarmac.sources.tables import AIRPORT_WEATHER

SUMMARY_COLUMNS = ["city_key", "day", "n_obs", "n_temp", "mean_c", "min_c", "max_c"]
STORED = "obs_id long, city_key string, temp_c double, epoch long, day date"


def start(spark: SparkSession, landing_dir: str, work_dir: str, available_now: bool = True,
          max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the streaming query; it resumes from its checkpoint."""
    raw = spark.readStream.schema(AIRPORT_WEATHER).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    observations, results = os.path.join(work_dir, "observations"), os.path.join(work_dir, "results")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        own = os.path.join(observations, f"epoch={epoch_id}")
        batch.write.mode("overwrite").partitionBy("day").parquet(own)
        session = batch.sparkSession
        stored = session.read.schema(STORED).parquet(observations)
        changed = stored.where(F.col("epoch") == epoch_id).select(F.col("city_key").alias("city"), F.col("day").alias("changed_day")).distinct()
        again = stored.join(changed, (F.col("day") == F.col("changed_day")) & F.col("city_key").eqNullSafe(F.col("city")), "left_semi")
        summarize_days(again).write.mode("overwrite").parquet(os.path.join(results, f"epoch={epoch_id}"))

    writer = (observation_keys(raw).writeStream.foreachBatch(write_epoch)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def current(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest summary row of every (city, day) written so far."""
    r = spark.read.parquet(os.path.join(work_dir, "results"))
    latest = r.groupBy("city_key", "day").agg(
        F.max_by(F.struct(*SUMMARY_COLUMNS[2:]), F.col("epoch")).alias("s"))
    return latest.select("city_key", "day", *[F.col(f"s.{c}").alias(c) for c in SUMMARY_COLUMNS[2:]])
