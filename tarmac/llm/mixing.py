"""Mixing sources to target weights by repeating documents.

Every source gets a rate: how often its documents appear on average, so that the
sources' shares of all characters meet their target weights.  The number of
copies of one document follows a Poisson distribution with that mean.  It is
found by inverting the distribution at a number in [0, 1) drawn from a hash of
the seed and the document's id: the same document gets the same number of
copies in every run, on any cluster, and a higher rate never gives fewer.

Copies are then put in a random order over the whole output.

A NULL source is a source of its own.  A source without characters keeps a rate
of 1.  Rows that share an id share its number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import read_text_table
from tarmac.session import checkpoint_dir

#: By default a source's target weight is its share of the characters to this power, which lifts small sources.
EVENNESS = 0.7
#: Sources beyond this number are joined without a broadcast (16 bytes and a name each).
BROADCAST_SOURCES = 100_000
SEED = 20


def poisson_steps(mean: Column) -> Column:
    """The distribution function at 0, 1, 2, ... up to where it is 1 in double precision.

    Probabilities are carried as logarithms, so large means do not underflow.
    """
    last = F.ceil(mean + 9 * F.sqrt(mean) + 40).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))
    def add(state: Column, k: Column) -> Column:
        log = state.log + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state.steps, F.array(F.element_at(state.steps, -1) + F.exp(log))).alias("steps"))
    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state.steps)
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(*key: Column) -> Column:
    """A number in [0, 1) with 53 random bits from a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None,
                 epochs: float) -> DataFrame:
    """(source, rate): repetitions per document that bring each source to its weight.

    ``weights`` names target weights by source, of any scale; sources it leaves out get none.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(EVENNESS))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)).checkpoint()
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    return sizes.crossJoin(F.broadcast(total)).select("source", F.when(  # total is a single row
        F.col("size") > 0, F.try_divide(F.col("weight") * F.col("all") * epochs, F.col("weights") * F.col("size")))
        .otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = SEED,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents repeated to the target weights and shuffled, with the columns of ``docs``, whatever they are called.

    The output holds about ``epochs`` times the characters of the input.
    """
    checkpoint_dir(docs.sparkSession)
    rates = source_rates(docs, source_col, text_col, weights, epochs).select(
        F.col("source").alias("_source"), poisson_steps(F.coalesce("rate", F.lit(0.0))).alias("_steps")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_from"),
                        uniform(F.lit(seed), F.col(id_col)).alias("_draw"))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_draw")))
    return (drawn.join(rates, F.col("_from").eqNullSafe(F.col("_source"))).select("_row", "_id", copies.alias("_copies"))
            .where("_copies > 0").select("_row", "_id", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .orderBy(F.xxhash64(F.lit(seed + 1), F.col("_id"), F.col("_copy"))).select("_row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with small sources lifted, as a training run would read them."""
    return mix_sources(read_text_table(spark, tables_dir))
