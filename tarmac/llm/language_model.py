"""Log probabilities of whole texts, from word counts and from a recurrent network.

Words are runs of anything but ASCII white space, with A-Z in lower case; every
text is closed by one more token, its end.  All training texts are counted, and
all of them train the network of ``recurrent_network``: in each of ``ROUNDS``
rounds every task trains a copy on its share of the texts, and the mean of the
copies, weighted by tokens, starts the next round.  Only that mean and the
dictionary, the ``DICTIONARY`` most frequent words at most, pass through the
driver.  Counts of other words reach the texts that hold them through a join;
none of them is frequent, so no key of it is large.

A word's probability by counts is (c + 1) / (N + V + 1), with c its occurrences
among the N training tokens and V the number of different ones.  The network
predicts frequent words one by one and all others as one class, in which a word
has a share by the same rule.  NULL and empty texts are just an end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.recurrent_network import FREQUENT, Network, log_probabilities, new_network, train
from tarmac.llm.texts import read_text_table
from tarmac.session import work_path

DICTIONARY, WORD_BYTES = 200_000, 64
ROUNDS = 4
#: Texts are split, and tokens trained on or scored, in portions of about this size.
TEXT_BYTES, TOKENS = 1 << 22, 2_000_000
#: Numbers of a network that are averaged together.
PIECE = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Training counts: of all tokens, of different ones, and of each number (0 is the end of a text)."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def unlisted(self) -> int:
        """The number that stands for every word outside the dictionary."""
        return max(len(self.counts), FREQUENT)

    @property
    def others(self) -> int:
        """Training occurrences of words that the network does not predict one by one."""
        return self.tokens - int(self.counts[:FREQUENT].sum())


def words_of(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(index of the first text, words, offsets of the texts in them) for portions of a string column."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(first, last - first)))
        words = split.flatten()
        # White space at either end of a text leaves an empty string there.
        real = pc.not_equal(words, "")
        kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        yield first, words.filter(real), kept[split.offsets.to_numpy() - split.offsets[0].as_py()]
        first = last


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over a table of one text column, stored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in words_of(batch.column(0)):
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    path = work_path(texts.sparkSession, "word_counts")
    texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """The dictionary holds all words down to a frequency that leaves at most ``DICTIONARY`` of them."""
    size = F.floor(F.log2("n") * 8)
    short = counts.where(F.octet_length("word") <= WORD_BYTES)
    levels = {r.size: r["count"] for r in short.groupBy(size.alias("size")).count().collect()}
    least, held = max(levels, default=0) + 1, 0
    for level in sorted(levels, reverse=True):
        held += levels[level]
        if held > DICTIONARY:
            break
        least = level
    listed = short.where(size >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return Vocabulary(listed["word"].combine_chunks().cast(pa.large_string()), np.concatenate([[n_texts], listed["n"].to_numpy()]).astype(np.int64),
                      tokens + n_texts, distinct + (n_texts > 0))


def tokens_of(texts: pa.Array, known: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """(index of the first text, tokens, offsets, unlisted words, their offsets) for portions of a string column."""
    for first, words, offsets in words_of(texts):
        numbers = pc.fill_null(pc.index_in(words, value_set=known.words), known.unlisted - 1).to_numpy(zero_copy_only=False) + 1
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        tokens = np.zeros(len(words) + len(offsets) - 1, np.int32)
        tokens[np.arange(len(words)) + text] = numbers
        unlisted = numbers == known.unlisted
        yield (first, tokens, offsets + np.arange(len(offsets)), words.filter(pa.array(unlisted)),
               np.concatenate([[0], np.cumsum(unlisted)])[offsets])


def flat(network: Network) -> np.ndarray:
    return np.concatenate([v.ravel() for v in network.values()])


def unflat(values: np.ndarray, like: Network) -> Network:
    ends = np.cumsum([v.size for v in like.values()])
    return {k: part.reshape(v.shape).copy() for (k, v), part in zip(like.items(), np.split(values, ends[:-1]), strict=True)}


def mean_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """One piece of several networks, averaged by the tokens that each was trained on."""
    weights = rows["tokens"].to_numpy(np.float64)
    total = sum(w * np.frombuffer(v, np.float32) for w, v in zip(weights, rows["numbers"], strict=True))
    return pd.DataFrame({"piece": rows["piece"][:1], "share": rows["share"][:1], "tokens": [int(weights.sum())],
                         "numbers": [(total / weights.sum()).astype(np.float32).tobytes()]})


def trained_network(texts: DataFrame, known: Vocabulary) -> Network:
    """Train on every text of a one-column table."""
    network = new_network(known.counts[:FREQUENT], known.others)
    shape = "piece int, share int, tokens long, numbers binary"
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], start: Network = network) -> Iterator[pa.RecordBatch]:
            own, waiting, trained = {k: v.copy() for k, v in start.items()}, [], 0
            for batch in batches:
                for _, tokens, *_ in tokens_of(batch.column(0), known):
                    waiting.append(tokens)
                    if sum(map(len, waiting)) >= TOKENS:
                        train(own, np.concatenate(waiting))
                        trained, waiting = trained + sum(map(len, waiting)), []
            if waiting:
                train(own, np.concatenate(waiting))
                trained += sum(map(len, waiting))
            if trained:
                numbers = flat(own)
                pieces = [numbers[at:at + PIECE].tobytes() for at in range(0, len(numbers), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([0] * len(pieces), pa.int32()),
                                                  pa.array([trained] * len(pieces)), pa.array(pieces, pa.binary())], ["piece", "share", "tokens", "numbers"])

        copies = texts.where(F.monotonically_increasing_id() % ROUNDS == turn).mapInArrow(learn, shape)
        # Two steps, so that no task reads a piece of every copy.
        some = copies.withColumn("share", F.spark_partition_id() % 64).groupBy("piece", "share").applyInPandas(mean_pieces, shape)
        means = some.groupBy("piece").applyInPandas(mean_pieces, shape).orderBy("piece").collect()
        if means:
            network = unflat(np.frombuffer(b"".join(r.numbers for r in means), np.float32), network)
    return network


def score_texts(docs: DataFrame, known: Vocabulary, network: Network, counts: DataFrame) -> DataFrame:
    """``docs``, whose last column is the text, with n_tokens, n_known, base_score and score in its place.

    Scores are log10 probabilities, by counts and by the network.
    """
    kept = docs.columns[:-1]
    log_counts = np.append(np.log10(known.counts + 1.0), np.zeros(known.unlisted + 1 - len(known.counts)))
    listed = np.append(known.counts > 0, np.zeros(known.unlisted + 1 - len(known.counts), bool))
    of_all = np.log10(known.tokens + known.distinct + 1.0)
    of_others = np.log10(known.others + max(0, known.distinct - min(len(known.counts), FREQUENT)) + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def scored() -> pa.RecordBatch:
            rows, tokens, lengths, unlisted, n_unlisted = zip(*waiting, strict=True)
            tokens, offsets = np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            sums = lambda values: np.add.reduceat(values, offsets[:-1])
            base = sums(log_counts[tokens])
            rare = tokens >= FREQUENT
            by_network = log_probabilities(network, tokens, offsets) / np.log(10) + sums(np.where(rare, log_counts[tokens] - of_others, 0))
            n, ends = np.diff(offsets), np.concatenate([[0], np.cumsum(np.concatenate(n_unlisted))])
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(unlisted).cast(pa.string()))
            given = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays(
                [*given.columns, pa.array(n), pa.array(sums(listed[tokens].astype(np.int64))), pa.array(base - n * of_all), pa.array(by_network), words],
                [*kept, "n_tokens", "n_known", "base_score", "score", "unlisted"])

        for batch in batches:
            given = batch.select(range(len(kept)))
            for first, tokens, offsets, unlisted, ends in tokens_of(batch.column(len(kept)), known):
                waiting.append((given.slice(first, len(offsets) - 1), tokens, np.diff(offsets), unlisted, np.diff(ends)))
                if sum(len(w[1]) for w in waiting) >= TOKENS:
                    yield scored()
                    waiting = []
        if waiting:
            yield scored()

    types = [f"`{n}` {t}" for n, t in docs.dtypes[:-1]]
    path = work_path(docs.sparkSession, "scored_texts")
    found = docs.mapInArrow(score, ", ".join([*types, "n_tokens long, n_known long, base_score double, score double, unlisted array<string>"]))
    found.select(F.struct(*[F.col(f"`{n}`") for n in found.columns]).alias("text"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    n = F.coalesce("n", F.lit(0))
    more = (rows.select("row", F.explode("text.unlisted").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(n + 1)).alias("seen"), F.count_if(n > 0).alias("more")))
    seen = F.coalesce("seen", F.lit(0.0))
    return rows.join(more, "row", "left").select(
        *[F.col(f"text.`{n}`") for n in kept], "text.n_tokens", (F.col("text.n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("text.base_score") + seen).alias("base_score"), (F.col("text.score") + seen).alias("score"))


def language_scores(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score, train_tokens) of all texts, learning from the rows where ``learn_from`` holds."""
    texts = docs.where(learn_from).select(text_col)
    counts = count_words(texts)
    known = vocabulary(counts, texts.count())
    scored = score_texts(docs.select(F.col(id_col).alias("id"), text_col), known, trained_network(texts, known), counts)
    return scored.withColumn("train_tokens", F.lit(known.tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability.  A seventh of the documents is held out from learning, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_text_table(spark, tables_dir)
    scores = language_scores(docs, ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
