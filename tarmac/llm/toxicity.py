"""Toxic texts, told from ordinary ones by how well two dictionaries compress them.

One zstandard dictionary is trained on labelled toxic texts and one on ordinary
texts.  A document is cut into windows of ``WINDOW`` words, each window is
compressed with either dictionary, and the bytes that the toxic dictionary saves
are its evidence.  The document's evidence is the sum over all windows, so it
does not matter where in a long text the toxic words stand.

Insults are short, and a compressor gains nothing from finding five letters in a
dictionary.  Windows are therefore compressed as strings of eight-byte word
codes: a word costs eight bytes if the dictionary lacks it and about three if it
holds it, whatever its length.  Both dictionaries hold the most widespread
ordinary words; the toxic one also holds the words that many toxic texts share
and ordinary ones lack, so that lengths differ by those alone.

The evidence at which a text counts as toxic is calibrated on labelled texts
that the dictionaries were not trained on.  It is mapped to a score of 0.7; no
evidence is a score of 0.  NULL and empty texts have no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import IN_PLAIN_WORD, mix, read_text_table, text_blocks, word_hashes
from tarmac.session import checkpoint_dir

WINDOW = 24
THRESHOLD = 0.7
#: Labelled texts to learn from, at most; chosen by a hash of their ids.
SAMPLE = 20_000
#: Words in the ordinary dictionary, the most widespread first.
ORDINARY_WORDS = 4_000
#: Words in the toxic dictionary besides, the most widespread first.
TOXIC_WORDS = 4_000
#: A word is toxic if it is in at least this share of the toxic texts, and so many times as widespread there as elsewhere.
TOXIC_SHARE, TOXIC_LIFT, TOXIC_TEXTS = 0.01, 10, 4


@dataclass(frozen=True)
class Model:
    """Word codes of both dictionaries, and the evidence that makes a text toxic."""

    toxic: bytes
    ordinary: bytes
    limit: float = 1.0


@lru_cache(maxsize=4)
def compressors(model: Model) -> tuple:
    import zstandard

    settings = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    out = []
    for words in (model.toxic, model.ordinary):
        held = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress)
    return tuple(out)


def word_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The codes of each text's words, case and punctuation aside."""
    for _, data, offsets in text_blocks(texts):
        codes, firsts = word_hashes(data, offsets, fold_case=True, word_bytes=IN_PLAIN_WORD)
        yield from (codes[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True))


def saved_bytes(codes: np.ndarray, model: Model) -> int:
    """Bytes that the toxic dictionary saves over the ordinary one, summed over the windows where it does."""
    toxic, ordinary = compressors(model)
    data, size = codes.tobytes(), 8 * WINDOW
    return sum(max(0, len(ordinary(window)) - len(toxic(window)))
               for window in (data[at:at + size] for at in range(0, len(data), size)))


def evidence(docs: DataFrame, model: Model) -> DataFrame:
    """``docs``, whose last column is the text, with the evidence in its place."""
    names = [*docs.columns[:-1], "evidence"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [saved_bytes(codes, model) for codes in word_codes(batch.column(len(names) - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names)

    types = [f"`{n}` {t}" for n, t in docs.dtypes[:-1]]
    return docs.mapInArrow(weigh, ", ".join([*types, "evidence long"]))


def dictionaries(labelled: DataFrame) -> Model:
    """Train both dictionaries on (toxic, text) rows; every word counts once per text."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(codes) for codes in word_codes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets]), pa.int32()),
                 pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))], ["toxic", "code"])

    labelled = labelled.dropDuplicates(["text"])
    n_toxic, n_ordinary = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    spread = (labelled.mapInArrow(distinct, "toxic int, code long").groupBy("code")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).checkpoint())
    codes = lambda rows: np.array([r.code for r in rows.select("code").collect()], np.int64)
    is_toxic = ((F.col("toxic") >= max(TOXIC_TEXTS, TOXIC_SHARE * n_toxic))
                & (F.col("toxic") * n_ordinary >= TOXIC_LIFT * n_toxic * (F.col("ordinary") + 0.5)))
    ordinary = codes(spread.where(~is_toxic & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "code").limit(ORDINARY_WORDS))
    toxic = codes(spread.where(is_toxic).orderBy(F.desc("toxic"), "code").limit(TOXIC_WORDS))[::-1]
    # Codes that no word has keep the place of the toxic ones, so that references to ordinary words cost the same in both.
    blank = mix(toxic.view(np.uint64)).view(np.int64)
    common = ordinary[::-1].tobytes() or bytes(8)
    return Model(common + toxic.tobytes(), common + blank.tobytes())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Learn from the documents that ``labels`` marks 1 or 0; three quarters train, the rest calibrates."""
    checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "toxic").limit(SAMPLE))
    sample = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
              .select((F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates"), "toxic", F.col(text_col).alias("text"))
              .checkpoint())
    model = dictionaries(sample.where("not calibrates").select("toxic", "text"))
    seen = (evidence(sample.where("calibrates").select("toxic", "text"), model).groupBy("evidence")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("evidence")).collect())
    return Model(model.toxic, model.ordinary, best_limit([(r.evidence, r.toxic, r["all"]) for r in seen]))


def best_limit(seen: list[tuple[int, int, int]]) -> float:
    """The evidence that separates best: the middle of the gap with the highest F1.

    ``seen`` has (evidence, toxic texts, texts), the highest evidence first.
    """
    toxic, best, limit = sum(t for _, t, _ in seen), -1.0, 8.0
    hits = taken = 0
    for i, (value, t, n) in enumerate(seen):
        hits, taken = hits + t, taken + n
        f1 = 2 * hits / (taken + toxic)
        if value > 0 and f1 > best:
            best, limit = f1, (value + (seen[i + 1][0] if i + 1 < len(seen) else 0)) / 2
    return max(limit, 0.5)


def score(found: Column, limit: float) -> Column:
    """Evidence as a number from 0 to 1, with ``THRESHOLD`` at the limit."""
    return found / (found + F.lit(limit * (1 - THRESHOLD) / THRESHOLD))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score.  A third of the documents is held out from learning, to measure it."""
    docs = read_text_table(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, read_text_table(spark, tables_dir, "labels").where(~held_out))
    found = evidence(docs, model).withColumn("score", score(F.col("evidence"), model.limit))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
