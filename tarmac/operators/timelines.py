"""Questions about order in time: what was known at a moment, how much ran at once, how early a place is reached.

A key may hold a third of all rows.  Where only the moment counts, rows that agree in
key and moment are merged first, with map-side combining.  A key is cut into spans of time:
a window over one row per span carries the state from one span into the next, and
the window over moments stays within a span.  ``least_within`` needs no such state:
its rows go straight to their key and block of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import epoch_micros
from tarmac.operators.relational import join_dimension
from tarmac.session import work_path

DAY_MICROS = 86_400_000_000


def _span(at: str, micros: int) -> Column:
    return F.floor(epoch_micros(at) / F.lit(micros))


def as_of(moments: DataFrame, history: DataFrame, key: str, at: str, value: str, span_micros: int = DAY_MICROS) -> DataFrame:
    """Each distinct (``key``, ``at``) of ``moments`` with the latest ``value`` that ``history`` has for the key up to then.

    Of several values at one moment the largest counts, so ``value`` is best a
    struct that starts with the column that breaks ties.  NULL keys and NULL times
    match nothing and are left out.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = moments.where(known).select(key, at, F.lit(None).cast(history.schema[value].dataType).alias(value), F.lit(True).alias("_asked"))
    marks = (history.where(known).select(key, at, value, F.lit(False).alias("_asked")).unionByName(asked)
             .groupBy(key, at).agg(F.max(value).alias(value), F.max("_asked").alias("_asked")).withColumn("_span", _span(at, span_micros)))
    spans = marks.groupBy(key, "_span").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(key, "_span").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = marks.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("_asked")
    return latest.join(carried, [key, "_span"]).select(key, at, F.coalesce(value, "_carried").alias(value))


def most_at_once(periods: DataFrame, key: str, start: str, end: str, span_micros: int = DAY_MICROS) -> DataFrame:
    """(``key``, n_periods, peak, peak_from): how many periods each key has, the most that run at one moment, and the first such moment.

    A period runs from ``start`` up to, not including, ``end``; those with a NULL
    or without any length are left out.  A NULL key is a group like any other.
    """
    real = periods.where(F.col(start) < F.col(end)).select(F.struct(key).alias("_key"), start, end)
    begin = real.select("_key", F.col(start).alias("_at"), F.lit(1).alias("_change"), F.lit(1).alias("_begins"))
    finish = real.select("_key", F.col(end).alias("_at"), F.lit(-1).alias("_change"), F.lit(0).alias("_begins"))
    changes = (begin.unionByName(finish).groupBy("_key", "_at").agg(F.sum("_change").alias("_change"), F.sum("_begins").alias("_begins"))
               .withColumn("_span", _span("_at", span_micros)))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("_key", "_span").agg(F.sum("_change").alias("_sum")).select(
        "_key", "_span", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    so_far = Window.partitionBy("_key", "_span").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("_sum", F.sum("_change").over(so_far)).join(carried, ["_key", "_span"])
    highest = F.max(F.struct((F.col("_carried") + F.col("_sum")).alias("held"), (-epoch_micros("_at")).alias("first"), "_at"))
    return running.groupBy("_key").agg(F.sum("_begins").alias("n_periods"), highest.alias("_best")).select(
        f"_key.{key}", "n_periods", F.col("_best.held").alias("peak"), F.col("_best._at").alias("peak_from"))


def least_within(moments: DataFrame, offers: DataFrame, key: str, at: str, value: str, span: int, n_spans: int,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Each distinct (``key``, ``at``) of ``moments`` with the smallest ``value`` offered for the key from then until ``n_spans`` spans later.

    ``at`` is a whole number, and ``span`` is in its unit; both ends of the stretch
    count.  NULL keys and moments match nothing and are left out; so are moments
    without an offer.  With ``keep``, columns of ``moments``, every other row of
    ``moments`` is returned with them, however often it occurs, and ``value`` is NULL
    where nothing is offered.

    Time is cut into blocks as long as the stretch, so a stretch covers the rest of
    the block it begins in and the beginning of the next one.  Every offer is dealt
    out to its own block and, moved back by one stretch, to the block before.  Then
    each moment finds both parts beside it: nothing is joined and no pairs are formed.
    """
    stretch = span * n_spans
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = moments.where(known).select(key, at, *keep, F.lit(True).alias("_asked"))
    if not keep:
        asked = asked.distinct()
    nothing = F.lit(None).cast(offers.schema[value].dataType)
    parts = F.array(F.struct(F.col(at).alias("at"), F.col(value).alias("rest"), nothing.alias("next")),
                    F.struct((F.col(at) - stretch).alias("at"), nothing.alias("rest"), F.col(value).alias("next")))
    offered = (offers.where(known & F.col(value).isNotNull()).select(key, F.explode(parts).alias("_part"))
               .select(key, F.col("_part.at").alias(at), F.col("_part.rest").alias("_rest"), F.col("_part.next").alias("_next")))
    marks = offered.unionByName(asked, allowMissingColumns=True).withColumn("_block", F.col(at) - F.pmod(at, F.lit(stretch)))
    block = Window.partitionBy("_block", key)
    found = (marks.withColumn("_rest", F.min("_rest").over(block.orderBy(F.desc(at)))).where("_asked or _next is not null")
             .withColumn("_next", F.min("_next").over(block.orderBy(at))).where("_asked")
             .select(key, at, *keep, F.least("_rest", "_next").alias(value)))
    return found if keep else found.where(F.col(value).isNotNull())


def clashes(periods: DataFrame, key: str, start: str, end: str, span_micros: int = DAY_MICROS) -> DataFrame:
    """``periods`` that share a moment with another period of their key, and with how many (``n_clashes``).

    A period runs from ``start`` up to, not including, ``end``; those with a NULL
    or without any length are left out, and so are NULL keys.  Those that begin
    before a period ends, less those that have ended when it begins, are the period
    itself and what it clashes with: counting needs no pairs.

    Each period is dealt out as its two ends, and each end carries the period along,
    so both counts come together again by grouping; equal periods stay as many as
    they were.
    """
    real = periods.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    ends = F.array(F.struct(F.col(start).alias("_at"), F.lit(1).alias("_begins")), F.struct(F.col(end).alias("_at"), F.lit(0).alias("_begins")))
    events = real.select("*", F.explode(ends).alias("_end")).select(*periods.columns, "_end.*").withColumn("_span", _span("_at", span_micros))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(key, "_span").agg(F.sum("_begins").alias("_b"), F.sum(1 - F.col("_begins")).alias("_e")).select(
        key, "_span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_b", "_e")])
    # Of what happens at one moment, periods end before others begin.
    so_far = Window.partitionBy(key, "_span").orderBy("_at", "_begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = events.withColumn("_begun", F.sum("_begins").over(so_far)).withColumn("_ended", F.sum(1 - F.col("_begins")).over(so_far))
    part = F.when(F.col("_begins") == 0, F.col("_b") + F.col("_begun")).otherwise(-F.col("_e") - F.col("_ended"))
    return (counts.join(carried, [key, "_span"]).groupBy(*periods.columns).agg(F.sum(part).alias("_sum"), F.sum("_begins").alias("_copies"))
            .withColumn("n_clashes", F.expr("_sum div _copies - 1")).where("n_clashes > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*periods.columns, "n_clashes"))


def earliest_arrivals(links: DataFrame, start: str, ready: Column) -> DataFrame:
    """(place, arrives, link_id): the earliest arrival at every place that ``links`` reach from ``start``.

    ``links`` has link_id, origin, target, leaves and arrives.  A link can be taken
    by whoever is at its origin when it leaves, and must arrive later than it
    leaves; links with a NULL are not taken.  ``link_id`` is the smallest of the
    links that can be taken and arrive at that moment.  ``start`` itself gives no row.

    Every round follows only the places whose arrival improved in the one before,
    and stores the new improvements, one row per place at most; the search ends
    when there are none.  Links are stored by origin and time of leaving, so that a
    round skips the files of places that did not improve.
    """
    spark = links.sparkSession
    folder = work_path(spark, "arrivals")
    usable = (links.select("link_id", "origin", "target", "leaves", "arrives")
              .where("link_id is not null and origin is not null and target is not null and leaves < arrives"))
    usable.repartitionByRange("origin", "leaves").sortWithinPartitions("origin", "leaves").write.parquet(f"{folder}/links")
    usable = spark.read.schema(usable.schema).parquet(f"{folder}/links")
    improved = spark.range(1).select(F.lit(start).alias("place"), ready.alias("arrives"))
    rounds = []
    while True:
        path = f"{folder}/round-{len(rounds)}"
        improved.write.parquet(path)
        improved = spark.read.schema(improved.schema).parquet(path)
        if improved.isEmpty():
            break
        rounds.append(path)
        best = spark.read.schema(improved.schema).parquet(*rounds).groupBy("place").agg(F.min("arrives").alias("arrives"))
        found = (join_dimension(usable, improved.select(F.col("place").alias("origin"), F.col("arrives").alias("_ready")), "origin")
                 .where("leaves >= _ready").groupBy(F.col("target").alias("place")).agg(F.min("arrives").alias("_found")))
        improved = (found.join(best, "place", "left").where("arrives is null or _found < arrives")
                    .select("place", F.col("_found").alias("arrives")))
    taken = join_dimension(usable, best.select(F.col("place").alias("origin"), F.col("arrives").alias("_ready")), "origin")
    last = join_dimension(taken.where("leaves >= _ready"), best.select(F.col("place").alias("target"), F.col("arrives").alias("_best")), "target")
    return (last.where((F.col("arrives") == F.col("_best")) & (F.col("target") != start)).groupBy(F.col("target").alias("place"))
            .agg(F.min("arrives").alias("arrives"), F.min("link_id").alias("link_id")))
