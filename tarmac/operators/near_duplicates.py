"""Near-duplicate grouping of texts with MinHash and locality-sensitive hashing.

Text never leaves the task that reads it: each document is normalised
(whitespace collapsed, lower-cased), digested and cut into hashed word
shingles in its scan task, and only digests, ids, signatures and the shingle
hashes of candidate pairs cross the network.

1. Each document's ``shingle_words``-word shingles (a shorter text is one
   shingle) are hashed below the prime ``2^31 - 1`` (4 bytes each); its
   SHA-256 digest identifies exact copies, and only the smallest id per
   digest takes part in steps 2 to 5.  These per-document rows are
   checkpointed once and reused, instead of re-reading and re-shingling the
   text for each step.
2. A MinHash signature of ``bands * rows`` values: value i is the minimum
   of ``(a_i * h + b_i) mod (2^31 - 1)`` over the text's shingle hashes h.
   Hashes are exploded into rows and the minima are one grouped
   aggregation, so the hashing runs in generated code; rows of one text
   leave ``explode`` together, so the map-side partial aggregate already
   reduces them to one signature row per text before the shuffle.
3. Signatures are cut into bands; texts whose band values agree share a
   bucket.  Each bucket links its members to its two anchors, the smallest
   and the largest member, so a bucket of n texts yields at most 2(n - 1)
   candidate edges, never n^2 pairs, and the anchors are a map-side-combined
   aggregate.
4. Each candidate edge is verified with the exact Jaccard similarity of the
   two shingle-hash sets, taken from the checkpointed rows for the
   candidates' ids only (a broadcast filter when the id list passes the
   measured size check).
5. Where many texts share a template, a bucket holds texts unlike its anchors,
   and two of them may be near copies of each other.  All members of such
   buckets are searched again for every similar pair, exactly and in blocks of
   bounded size (``similar_sets``).
6. Groups are the connected components of verified edges, however long
   their chains.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import text as tx
from tarmac.operators.components import connected_components
from tarmac.operators.relational import join_dimension
from tarmac.operators.similar_sets import CELL_ROWS, similar_links
from tarmac.session import checkpoint_dir


def word_shingles(norm: Column, k: int) -> Column:
    """Distinct k-word shingles of a space-separated text; the whole text when
    it has fewer than k words.

    The k shifted copies of the word array are zipped once, so each shingle
    is built from its zipped record; the lambda never re-splits the text.
    """
    ws = F.split(norm, " ")
    n = F.size(ws)
    shifted = F.arrays_zip(*[F.slice(ws, j + 1, F.greatest(n - j, F.lit(1))).alias(f"w{j}") for j in range(k)])
    windows = F.slice(shifted, 1, F.greatest(n - (k - 1), F.lit(1)))
    grams = F.transform(windows, lambda z: F.concat_ws(" ", *[z[f"w{j}"] for j in range(k)]))
    return F.array_distinct(F.when(n >= k, grams).otherwise(F.array(norm)))


# Modulus of the MinHash permutations: the Mersenne prime 2^31 - 1, so that
# a * h + b (a, b, h below it) never overflows a 64-bit integer.
HASH_PRIME = (1 << 31) - 1


def permutation_coefficients(n_hashes: int, seed: int = 7) -> list[tuple[int, int]]:
    """``n_hashes`` pairs (a, b) with 1 <= a < p and 0 <= b < p, from a seed."""
    rng = random.Random(seed)
    return [(rng.randrange(1, HASH_PRIME), rng.randrange(0, HASH_PRIME)) for _ in range(n_hashes)]


def shingle_hashes(norm: Column, k: int) -> Column:
    """Distinct hashes of a text's k-word shingles, each reduced below
    ``HASH_PRIME`` so it fits a 32-bit int (4 bytes a shingle when stored)."""
    return F.array_distinct(F.transform(word_shingles(norm, k),
                                        lambda s: F.pmod(F.xxhash64(s), F.lit(HASH_PRIME)).cast("int")))


def minhash_signatures(shingled: DataFrame, id_col: str, hashes_col: str, n_hashes: int,
                       seed: int = 7) -> DataFrame:
    """(id, sig): per row, the MinHash signature of its shingle-hash array."""
    flat = shingled.select(id_col, F.explode(hashes_col).alias("_s")).select(
        id_col, F.col("_s").cast("long").alias("_h"))
    mins = [F.min(F.pmod(F.lit(a) * F.col("_h") + F.lit(b), F.lit(HASH_PRIME))).alias(f"_m{i}")
            for i, (a, b) in enumerate(permutation_coefficients(n_hashes, seed))]
    return flat.groupBy(id_col).agg(*mins).select(
        id_col, F.array(*[F.col(f"_m{i}") for i in range(n_hashes)]).alias("sig"))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def anchor_links(members: DataFrame) -> DataFrame:
    """(bucket, n, tid, anchor): each member of a bucket of n with the smallest and the largest other one."""
    anchors = members.groupBy("bucket").agg(F.min("tid").alias("first"), F.max("tid").alias("last"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1")
    return (members.join(anchors, "bucket").select("bucket", "n", "tid", F.explode(F.array("first", "last")).alias("anchor"))
            .where("tid != anchor"))


def compared(links: DataFrame, sets: DataFrame) -> DataFrame:
    """(tid, anchor, alike): the exact similarity of every distinct pair of ``links``."""
    a = sets.select(F.col("id").alias("tid"), F.col("sh").alias("sh_a"))
    b = sets.select(F.col("id").alias("anchor"), F.col("sh").alias("sh_b"))
    return (links.select("tid", "anchor").distinct().join(a, "tid").join(b, "anchor")
            .select("tid", "anchor", jaccard(F.col("sh_a"), F.col("sh_b")).alias("alike")))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                          shingle_words: int = 3, bands: int = 16, rows: int = 4) -> DataFrame:
    """Groups of texts whose shingle sets have Jaccard similarity of at least
    ``threshold`` (transitively), containing at least two distinct texts.

    Returns (id, group_id, n_members, n_texts): group_id is the smallest id of
    the group, n_members counts documents and n_texts distinct normalised texts.
    """
    norm = docs.select(F.col(id_col).alias("id"), tx.normalize_for_match(text_col).alias("norm")).where(
        F.col("norm").isNotNull() & (F.col("norm") != ""))
    keyed = norm.select("id", F.sha2("norm", 256).alias("digest"),
                        shingle_hashes(F.col("norm"), shingle_words).alias("sh"))
    # Four steps read these rows; materialising them once (no shuffle) saves
    # re-running the normalisation and shingling for each.
    checkpoint_dir(keyed.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    heads = keyed.groupBy("digest").agg(F.min("id").alias("tid"))
    sigs = minhash_signatures(keyed.select("id", "sh"), "id", "sh", bands * rows).join(
        heads.select(F.col("tid").alias("id")), "id", "left_semi")

    members = sigs.select(F.col("id").alias("tid"), F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])).alias("bucket"))
    links = anchor_links(members).checkpoint(eager=True)
    # Every member of a bucket is linked to an anchor, the anchors to each other.
    sets = join_dimension(keyed.select("id", "sh"), links.select(F.col("tid").alias("id")).distinct(), "id",
                          how="left_semi").checkpoint(eager=True)
    first = compared(links, sets).checkpoint(eager=True)
    unlike = first.where(F.col("alike") < threshold).select("tid", "anchor")
    # Buckets of up to three texts are compared completely by their anchors.
    open_buckets = links.where("n > 3").join(unlike, ["tid", "anchor"], "left_semi").select("bucket").distinct()
    unsettled = links.join(open_buckets, "bucket", "left_semi").select(F.col("tid").alias("id")).distinct()
    # The search takes integers for ids.
    again = sets.join(unsettled, "id", "left_semi").withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True)
    found = similar_links(again.select(F.col("number").alias("id"), F.size("sh").cast("long").alias("n"),
                                       F.col("sh").cast("array<long>").alias("shingles")), round(100 * threshold, 6), CELL_ROWS)
    named = lambda end: again.select(F.col("number").alias(end), F.col("id").alias(f"{end}_id"))
    second = found.join(named("src"), "src").join(named("dst"), "dst").select("src_id", "dst_id")
    edges = first.where(F.col("alike") >= threshold).select("tid", "anchor").union(second).toDF("src", "dst")
    comps = connected_components(edges)
    members = keyed.select("id", "digest").join(heads, "digest").join(
        comps.select(F.col("node").alias("tid"), F.col("component").alias("label")), "tid")
    groups = members.groupBy("label").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("n_members"),
                                          F.countDistinct("digest").alias("n_texts"))
    return (members.join(groups, "label").where(F.col("n_texts") >= 2)
            .select(F.col("id").alias(id_col), "group_id", "n_members", "n_texts"))
