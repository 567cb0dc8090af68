"""Near-duplicate documents by the overlap of their word n-grams.

Two documents link when their sets of distinct ``size``-word shingles have a
Jaccard similarity of at least ``percent`` / 100.  The join is exact: every
link between different texts takes part in the components it returns.

The search is a T-occurrence search.  A partner of a document with n shingles
must hold at least T = n * percent / 100 of them, so:

1. *Which documents can have a partner at all?*  Of each document only the
   shingles that come first in a fixed random order are looked up.  If it has
   a partner, a known number of those must occur in another document as well;
   documents with fewer are done.  In most collections that leaves few.
2. *Where could the partner be?*  Inverted lists are ordered from rare to
   common.  A partner shares at least one of a document's n - T + 1 rarest
   shingles, so only those lists are opened.  All lists that share their most
   typical document form one cell, and candidates meet in cells.
3. *Who is it?*  Inside a cell, the short inverted lists are merged and their
   documents counted; the longest lists are skipped, and only documents that
   can still reach the required overlap are looked up in them by binary search
   (DivideSkip).

Large groups of copies stay cheap.  Equal sets are searched once.  Documents
already connected through their cell's typical document are not compared with
each other, so a group costs one comparison per member, not per pair.  A cell
beyond ``cell_rows`` documents is split into blocks; only documents that are
still apart from the cell's main component then visit the other blocks.

Documents without words, with NULL text or with a NULL id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import (WORD_BASE, mix, owners, read_text_table, span_hashes, text_blocks, window_hashes,
                              word_hashes)
from tarmac.operators.components import connected_components
from tarmac.operators.similar_sets import CELL_ROWS, least_overlap, similar_links
from tarmac.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
#: Lists of up to so many ids (8 bytes each) are sent to every task; longer ones are joined by a shuffle.
SENT_IDS = 1_000_000
#: Bits in the bitmap of a longer list's hashed ids, which is sent instead (16 MB).
MARKS = 1 << 27


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose id is, or with ``left_anti`` is not, among the checkpointed ``ids``.

    Rows can hold whole texts, so as few as possible are moved.  With a long list,
    only those go through a shuffle whose hashed id is marked in a bitmap of the list.
    """
    if ids.count() <= SENT_IDS:
        return rows.join(F.broadcast(ids), "id", how)
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    bucket, position = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = (ids.select(bucket.alias("bucket"), position.alias("position")).repartition("bucket")
             .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    looked_up = (rows.join(F.broadcast(marks), bucket == F.col("bucket"), "left")
                 .withColumn("marked", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))))
    likely = looked_up.where("marked").select(*rows.columns).join(ids, "id", how)
    if how == "left_semi":
        return likely
    return looked_up.where("not marked").select(*rows.columns).unionByName(likely)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of a block's distinct shingles, by text and hash.

    A text with fewer than ``size`` words is one shingle as a whole.
    """
    words, firsts = word_hashes(data, offsets, fold_case=True)
    starts, hashes = window_hashes(words, firsts, size)
    text = owners(firsts)[starts]
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = span_hashes(words, firsts[short], firsts[short + 1], WORD_BASE)
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of an (id, text) batch: ids, set sizes, and the sets."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for first, data, offsets in text_blocks(batch.column(1)):
        text, hashes = shingle_sets(data, offsets, size)
        n = np.bincount(text, minlength=len(offsets) - 1)
        yield ids[first:first + len(n)], n, text, hashes


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles) of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [n for _, n, _, _ in _blocks(batch, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n) if n else [], pa.int64())], ["id", "n_shingles"])
    return docs.mapInArrow(count, "id long, n_shingles long")


def with_possible_partner(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Ids of the documents that share enough shingles with others to have a partner.

    Sorted by hash, a document's first n - T + n/8 shingles include the first
    n/8 that it shares with a partner, and the same holds for the partner.  So
    at least T/8 of them must occur in another document's first ones.  Every
    document starts with a balance of minus that number and gains one for each.
    A shingle found in several documents of one block counts for all of them at
    once and travels on as one row, so a very common one costs a row per block.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, text, hashes in _blocks(batch, size):
                least = least_overlap(n, percent)
                taken = n - least + np.maximum(1, n // 8)
                place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                early = place < taken[text]
                text, hashes = text[early], hashes[early]
                order = np.argsort(hashes, kind="stable")
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                alone = new.copy()
                alone[:-1] &= new[1:]
                here = np.bincount(text[~alone], minlength=len(n))
                some = n > 0
                keys = [hashes[new].view(np.int64), mix(ids[some].astype(np.uint64)).view(np.int64)]
                docs_of = [pa.array(ids[text[new]], pa.int64(), mask=~alone[new]), pa.array(ids[some], pa.int64())]
                gains = [pa.nulls(int(new.sum()), pa.int32()), pa.array((here - np.maximum(1, least // 8))[some], pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.concat_arrays(docs_of), pa.concat_arrays(gains)], ["key", "id", "gain"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals(keys: np.ndarray, ids: pa.Array, gains: pa.Array) -> pa.RecordBatch:
            shared = np.zeros(len(keys), bool)
            shared[1:] = keys[1:] == keys[:-1]
            shared[:-1] |= shared[1:]
            looked_up = gains.is_null().to_numpy(zero_copy_only=False)
            gain = np.where(looked_up, shared, gains.fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            keep = ids.is_valid().to_numpy(zero_copy_only=False) & (shared | ~looked_up)
            found, at = np.unique(ids.fill_null(0).to_numpy(zero_copy_only=False)[keep], return_inverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(np.bincount(at, gain[keep], len(found)).astype(np.int64))],
                ["id", "gain"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            table = table.combine_chunks()
            keys = table.column(0).to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            rest = table.slice(cut)
            if cut:
                head = table.slice(0, cut).combine_chunks()
                yield totals(keys[:cut], head.column(1).combine_chunks(), head.column(2).combine_chunks())
        if rest is not None:
            rest = rest.combine_chunks()
            yield totals(rest.column(0).to_numpy(), rest.column(1).combine_chunks(), rest.column(2).combine_chunks())

    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(look_up, "key long, id long, gain int")
            .repartition(n_parts, "key").sortWithinPartitions("key").mapInArrow(settle, "id long, gain long")
            .groupBy("id").agg(F.sum("gain").alias("gain")).where("gain >= 0").select("id"))


def stored_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, code_a, code_b, shingles): sorted shingle hashes, and two sums that identify the set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, text, hashes in _blocks(batch, size):
                ends = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
                        for x in (hashes, mix(hashes + np.uint64(1)))]
                code_a, code_b = ((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
                sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(code_a), pa.array(code_b), sets],
                    ["id", "n", "code_a", "code_b", "shingles"])
    return docs.mapInArrow(build, "id long, n long, code_a long, code_b long, shingles array<long>")


def links_to_first(sets: DataFrame) -> DataFrame:
    """(id, first): every document but the first of those with equal sets, and that first one.

    Copies of one text are dealt out to as many parts as the session has shuffle
    partitions; each part meets the first document on its own.
    """
    text = ["n", "code_a", "code_b"]
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sets.select("id", *text, F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    in_part = dealt.groupBy(*text, "part").agg(F.min("id").alias("first"))
    firsts = in_part.groupBy(*text).agg(F.min("first").alias("first"))  # one row per part and text at most
    return (dealt.join(in_part.drop("first").join(firsts, text), [*text, "part"])
            .where("id != first").select("id", "first"))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                     percent: int = PERCENT, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, component) of the documents that link with another one.

    ``component`` is the smallest id that can be reached by links.  Ids must be
    distinct integers; see the module's text for the search and for odd rows.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    able = with_possible_partner(docs, size, percent).checkpoint()
    sets = stored_sets(with_ids(docs, able), size).checkpoint()
    equal = links_to_first(sets).checkpoint()
    single = with_ids(sets, equal.select("id"), "left_anti")
    links = similar_links(single.select("id", "n", "shingles"), percent, cell_rows)
    return connected_components(links.union(equal)).select(
        F.col("node").alias("id"), "component")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its component of near-duplicates."""
    docs = read_text_table(spark, tables_dir)
    sizes = set_sizes(docs.select(F.col("doc_id").cast("long"), "text"), SHINGLE_WORDS)
    return (sizes.join(ngram_components(docs), "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))
