"""Removal of long passages that an earlier document already holds.

Every window of ``window`` words that a document with a smaller id holds as well is
removed.  Windows are found by a join on their hashes; those that overlap or touch
form one span, whichever documents they come from.

1. *Reference blocks.*  Every document is indexed by blocks of ``window`` / 2 + 1
   words.  Of the blocks inside a window the one with the smallest hash stands
   for it, so equal windows name equal blocks wherever they lie, and only about
   one block in ``window`` / 4 words is stored.
2. *Windows.*  Where a document names a block that another one names too, its
   windows are looked up among those of the documents with smaller ids.  Equal
   windows name equal blocks, so nothing is missed.

Windows are judged on the texts as given, not on what is left after removals,
so the result does not depend on the order of work.  A window repeated only
within its own document stays.  A window costs one look-up row per batch of
texts, however many documents hold it and however often it stands in one.

NULL texts have no words.  A row with a NULL id is no reference for others and
loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import mix, owners, read_text_table, text_blocks, window_hashes, word_hashes
from tarmac.session import checkpoint_dir

WINDOW_WORDS = 50


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return values if width == size else np.minimum(values[:width - size], values[size - width:])


def window_blocks(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For every window of a block of texts: its text, its first word there, its hash, and the
    hash of the reference block that stands for it."""
    words, firsts = word_hashes(data, offsets, fold_case=False)
    starts, hashes = window_hashes(words, firsts, window)
    if not len(starts):
        empty = np.zeros(0, np.uint64)
        return empty.astype(np.int64), empty.astype(np.int64), empty, empty
    size = window // 2 + 1
    at, grams = window_hashes(words, firsts, size)
    every = np.zeros(len(words), np.uint64)
    every[at] = grams
    named = sliding_min(every, window - size + 1)[starts]
    text = owners(firsts)[starts]
    return text, starts - firsts[text], hashes, named


def _column_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False)


def reference_blocks(docs: DataFrame, window: int) -> DataFrame:
    """(id, block): the distinct reference blocks of every document."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _column_ids(batch)
            for first, data, offsets in text_blocks(batch.column(1)):
                text, _, _, named = window_blocks(data, offsets, window)
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (named[1:] != named[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text[new]], pa.int64()), pa.array(named[new].view(np.int64))], ["id", "block"])
    return docs.mapInArrow(index, "id long, block long")


def duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, start, length): runs of words whose windows start in a document with a smaller id."""
    blocks = reference_blocks(docs, window)
    shared = (blocks.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("block").checkpoint())
    named = (blocks.join(shared, "block").groupBy("id").agg(F.collect_set("block").alias("blocks")).checkpoint())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _column_ids(batch)
            lists = batch.column(2)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            values = lists.flatten().to_numpy().view(np.uint64)
            found = []
            for first, data, offsets in text_blocks(batch.column(1)):
                text, start, hashes, block = window_blocks(data, offsets, window)
                wanted = np.zeros(len(text), bool)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    mine = slice(bounds[i], bounds[i + 1])
                    wanted[mine] = np.isin(block[mine], values[ends[first + i]:ends[first + i + 1]])
                found.append((ids[first + text[wanted]], start[wanted], hashes[wanted]))
            doc, start, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((start, doc, hashes))
            doc, start, hashes = doc[order], start[order], hashes[order]
            new = np.ones(len(doc), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            lowest = doc[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(doc) else doc
            later = doc > lowest
            asked, again = np.flatnonzero(new), np.flatnonzero(~new & ~later)
            ends = np.searchsorted(again, np.append(asked, len(doc)))
            yield _look_ups(hashes[asked], doc[asked], start[asked], np.zeros(len(asked), np.int64), start[again], ends)
            doc, start, length = runs(doc[later], start[later], window)
            yield _look_ups(mix(doc.astype(np.uint64)), doc, start, length, start[:0], np.zeros(len(doc) + 1, np.int64))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_doc = None, 0
        for batch in batches:
            key, doc, start, length = (batch.column(i).to_numpy() for i in range(4))
            if not len(key):
                continue
            # Runs that are settled already share no key with look-ups but by chance, and are kept as they are.
            ask = length == 0
            done = [(doc[~ask], start[~ask], length[~ask])]
            key, doc, start = key[ask], doc[ask], start[ask]
            if len(key):
                new = np.ones(len(key), bool)
                new[1:] = key[1:] != key[:-1]
                lowest = doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
                if key[0] == last_key:
                    lowest[key == last_key] = last_doc
                last_key, last_doc = key[-1], lowest[-1]
                later = doc > lowest
                again = batch.column(4).filter(pa.array(ask)).filter(pa.array(later))
                of = pc.list_parent_indices(again).to_numpy()
                done.append(runs(np.concatenate([doc[later], doc[later][of]]),
                                 np.concatenate([start[later], again.flatten().to_numpy()]), window))
            doc, start, length = (np.concatenate(x) for x in zip(*done, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, start, length)],
                                             ["id", "start", "length"])

    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.join(named, "id").select("id", "text", "blocks")
            .mapInArrow(look_up, "key long, id long, start long, length long, again array<long>")
            .repartition(n_parts, "key").sortWithinPartitions("key", "id")
            .mapInArrow(settle, "id long, start long, length long"))


def _look_ups(key: np.ndarray, doc: np.ndarray, start: np.ndarray, length: np.ndarray, again: np.ndarray,
              ends: np.ndarray) -> pa.RecordBatch:
    """Rows of the look-up; ``again`` has the further places of a row's window, from ``ends[i]`` to ``ends[i + 1]``."""
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(again, pa.int64()),
                                      mask=pa.array(ends[1:] == ends[:-1]))
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), *(pa.array(x, pa.int64()) for x in (doc, start, length)), places],
        ["key", "id", "start", "length", "again"])


def runs(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching windows of a document into (doc, start, length)."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return doc[first], start[first], start[last] + window - start[first]


def remove_duplicate_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept): the texts, single-spaced, without passages of earlier documents.

    Ids must be distinct integers; see the module's text for the rules.
    """
    checkpoint_dir(docs.sparkSession)
    # A mere alias of the text would be dropped in one of the two joins below, and the texts shuffled for each.
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = docs.where("id is not null")
    spans = duplicate_windows(known, window).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, lengths in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = text.as_buffer().to_pybytes().split()
                n = len(words)
                if starts.is_valid:
                    gone = np.zeros(n + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, begin + lengths.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:n] == 0)]
                out.append((n, n - len(words), b" ".join(words)))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    without_id = docs.where("id is null").select("id", "text", F.lit(None).cast("array<long>").alias("starts"),
                                                 F.lit(None).cast("array<long>").alias("lengths"))
    return (known.join(spans, "id", "left").select("id", "text", "starts", "lengths").unionByName(without_id)
            .mapInArrow(cut, "id long, n_words long, n_removed long, kept string"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those removed as repeats of earlier documents, and a digest of the rest."""
    return remove_duplicate_passages(read_text_table(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
