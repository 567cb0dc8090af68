"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; the root is the empty one.  Turns
become 128-bit digests of role and text, laid out by position in columns, and one
``GROUP BY ... ROLLUP`` over those columns finds all prefixes at once:
``grouping_id`` tells how many turns a group keeps.  A conversation with more
turns than columns goes on in further rows, each keyed by the node that the row
before it ends in, so any length is handled by the same statement.

Sums over whole subtrees need no walk through the trie.  Every node is
represented by its smallest conversation.  The nodes of one representative are
consecutive turns of it, down to its last, so a second ROLLUP sums what the
representatives under a node carry, and what they carry above that node is a
running sum over one conversation.

A conversation's turns are ordered by turn number (NULL first), repeated numbers
by role and then by digest.  NULL roles and texts are empty ones.  Rows without a conversation id are
left out, repeated rows are repeated turns, and without any conversation there is
no node.  A conversation's digests lie in one row, about 40 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import work_path

#: Turns laid out in one row.
WIDTH = 8
#: Conversation ids joined to one piece of text before they are digested.
ID_RUN = 4096


def digest(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(32))


def stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def turn_digests(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, keys, sizes): each conversation's turns as digests, and the bytes of their texts.

    ``turns`` has conv_id, turn, role and text.  ``members`` may name further
    conversations, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("row"))
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    if members is not None:
        convs = members.select("conv_id").where("conv_id is not null").distinct().join(convs, "conv_id", "left")
    none = F.array()
    return convs.select("conv_id", F.coalesce("rows.key", none.cast("array<string>")).alias("keys"),
                        F.coalesce("rows.size", none.cast("array<bigint>")).alias("sizes"))


def laid_out(convs: DataFrame, width: int) -> DataFrame:
    """Conversations in rows of ``width`` turns: the node that each row starts from, and turn digests in columns."""
    part = lambda keys, i: F.slice(keys, i * width + 1, F.lit(width))
    last = F.greatest(F.ceil(F.size("keys") / width).cast("int") - 1, F.lit(0))
    starts = F.aggregate(
        F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>")), F.array(F.lit("")),
        lambda found, i: F.concat(found, F.array(digest(F.concat(F.element_at(found, -1), F.array_join(part(F.col("keys"), i), ""))))))
    rows = convs.select("conv_id", "keys", "sizes", F.size("keys").alias("length"), F.posexplode(starts).alias("row", "start"))
    return rows.select("conv_id", "length", "row", "start", part(F.col("sizes"), F.col("row")).alias("sizes"),
                       *[F.get("keys", F.col("row") * width + i).alias(f"t{i + 1}") for i in range(width)])


def prefixes(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """``measures`` of every prefix, with its node, its parent's node and its depth."""
    turns = [f"t{i + 1}" for i in range(width)]
    groups = rows.sparkSession.sql(
        f"SELECT row, start, {', '.join(turns)}, {width} - bit_count(grouping_id()) AS held, {measures} "
        f"FROM {{rows}} GROUP BY row, start, ROLLUP({', '.join(turns)})", rows=rows)
    kept = F.array(*turns)
    node = lambda n: F.when(n > 0, digest(F.concat("start", F.array_join(F.slice(kept, F.lit(1), n), "")))).otherwise(F.col("start"))
    # A group that keeps a column behind a conversation's end repeats a shorter prefix, and so does a later row's start.
    real = F.when(F.col("held") > 0, F.get(kept, F.col("held") - 1).isNotNull()).otherwise(F.col("row") == 0)
    return groups.where(real).select(
        node(F.col("held")).alias("node"), F.when(F.col("held") > 0, node(F.greatest(F.col("held") - 1, F.lit(0)))).alias("parent"),
        (F.col("row") * width + F.col("held")).cast("long").alias("depth"), *groups.columns[width + 2:])


def conversation_trie(convs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per node of the trie over the conversations of ``turn_digests``.

    node, parent: digests that name nodes; depth; conv_id: the smallest
    conversation starting with the node's turns; parent_conv_id; n_convs: how many
    start so; n_children; n_leaves: nodes without children in its subtree, itself
    included; saved_bytes: text that its subtree's turns would take once more for
    every conversation beyond each node's first.
    """
    rows = laid_out(convs, width)
    found = prefixes(rows, width, "count(*) AS n_convs, min(struct(conv_id, sizes)) AS first, max(length) AS longest")
    nodes = stored(found.select(
        "node", "parent", "depth", "n_convs", "first.conv_id", (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
        F.coalesce((F.col("n_convs") - 1) * F.get("first.sizes", F.col("held") - 1), F.lit(0)).alias("saved")), "trie_nodes")
    carried = nodes.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    below = prefixes(rows.join(carried, "conv_id"), width, "sum(leaf) AS n_leaves, sum(saved) AS all_saved").select(
        "node", "n_leaves", "all_saved")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    sums = nodes.withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))).join(below, "node").join(children, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return sums.join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_bytes"))


def last_nodes(convs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(conv_id, node): the node of each conversation's last turn."""
    turns = F.array(*[f"t{i + 1}" for i in range(width)])
    end = F.when(F.col("length") > 0, digest(F.concat("start", F.array_join(turns, "")))).otherwise(F.col("start"))
    return laid_out(convs, width).where(F.col("length") <= (F.col("row") + 1) * width).select("conv_id", end.alias("node"))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's distinct integer conv_ids, ascending and joined by commas.

    Ids are first joined by ranges, in parallel; a node's pieces then stream through its digest.
    """
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_RUN).alias("run"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple[str, str]] = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or node != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in range(2)], ["node", "ends_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (current, state.hexdigest())], ["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(digests, "node string, ends_sha256 string"))
