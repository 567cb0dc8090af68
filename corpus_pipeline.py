"""Preparation of a text collection for training: from stored documents to token ids.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns token ids.  Stages are written to the
shared work folder one by one, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, mixing, ngram_join, quality_rules, secret_scan
from tarmac.llm.texts import read_text_table
from tarmac.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; rules are learned from the labelled ones."""
    return quality_rules.reject_poor(docs, quality_rules.learn_from(docs, read_text_table(spark, sf_dir, "labels")))


def with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc, row_id): the documents as records, repeated ones once, each with its doc_id wherever that is distinct.

    Rows without an id, and all but one of those that share an id, are numbered
    behind the largest id.  Only these are stored again, so that they keep their number.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("unclear"))
    rows = docs.select(F.struct("*").alias("doc"))
    own = rows.withColumn("row_id", F.col("doc.doc_id").cast("long"))
    if unclear.isEmpty():
        return own
    same = F.col("doc.doc_id").eqNullSafe(F.col("unclear"))
    path = work_path(spark, "numbered_rows")
    rows.join(unclear, same, "left_semi").distinct().withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    firsts = (numbered.where("doc.doc_id is not null").groupBy("doc.doc_id").agg(F.min("number").alias("number"))
              .select("number", F.lit(True).alias("first")))
    behind = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    row_id = F.when(F.col("first"), F.col("doc.doc_id")).otherwise(F.col("number") + behind).cast("long")
    return own.join(unclear, same, "left_anti").unionByName(
        numbered.join(firsts, "number", "left").select("doc", row_id.alias("row_id")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near-duplicates."""
    rows = with_row_ids(spark, docs).withColumnRenamed("row_id", "id")
    surplus = ngram_join.ngram_components(rows, "id", "doc.text").where("id != component").select("id").checkpoint()
    return ngram_join.with_ids(rows, surplus, "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, keys and tokens in the texts."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    definition = bpe.read_tokenizer()
    table = bpe.word_table(docs.select("text"), definition)
    return bpe.tokenize(docs.select("doc_id", "source", "text"), definition, table).select(
        "doc_id", "source", "ids", F.size("ids").alias("n_tokens"), "exact")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's rows."""
    docs = read_text_table(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
