"""Links between similar sets, by an exact search in cells of bounded size.

Two sets link when their Jaccard similarity is at least ``percent`` / 100.  Sets
that can link share one of their rarest elements; all sets whose rare elements have
the same most typical set form a cell.  Inside a cell, sets are looked up in inverted
lists, and those already connected through the typical set are not compared with
each other.  A cell beyond ``cell_rows`` sets is split into blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.components import connected_components

CELL_ROWS = 2000


def least_overlap(n: np.ndarray | int, percent: float) -> np.ndarray | int:
    """Shingles that a set of ``n`` must share with any partner."""
    return -(-percent * n // 100)


class Groups:
    """Which members of a cell are connected so far."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> np.ndarray:
        """Connect ``i`` with ``others``; returns one of them per group that was apart."""
        labels, at = np.unique(self.label[others], return_index=True)
        apart = labels != self.label[i]
        if apart.any():
            self.label[np.isin(self.label, labels[apart])] = self.label[i]
        return others[at[apart]]


class InvertedLists:
    """The inverted lists of some shingle sets, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        member = np.repeat(np.arange(len(sets)), self.n)
        order = np.argsort(tokens, kind="stable")
        self.member = member[order]
        self.token, self.first = np.unique(tokens[order], return_index=True)
        self.last = np.append(self.first[1:], len(tokens))

    def partners(self, query: np.ndarray, percent: float) -> np.ndarray:
        """Members whose overlap with ``query`` makes a Jaccard similarity of ``percent`` or more."""
        at = np.minimum(np.searchsorted(self.token, query), len(self.token) - 1)
        at = at[self.token[at] == query]
        need = int(least_overlap(len(query), percent))
        if len(at) < need:
            return np.zeros(0, np.int64)
        at = at[np.argsort(self.last[at] - self.first[at], kind="stable")]
        skipped = max(0, need - 1 - need // 8)  # the longest lists; the short ones must hold the rest
        short, long = at[:len(at) - skipped], at[len(at) - skipped:]
        merged = np.concatenate([self.member[self.first[t]:self.last[t]] for t in short])
        found, overlap = np.unique(merged, return_counts=True)
        likely = overlap >= need - skipped
        found, overlap = found[likely], overlap[likely]
        for left, t in zip(range(len(long), 0, -1), long, strict=True):
            able = overlap + left >= need
            found, overlap = found[able], overlap[able]
            if not len(found):
                break
            members = self.member[self.first[t]:self.last[t]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            overlap = overlap + (members[place] == found)
        return found[100 * overlap >= percent * (len(query) + self.n[found] - overlap)]


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], typical: int, percent: float) -> list[tuple[int, int]]:
    """Links that connect all similar members of one block of a cell.

    The typical document comes first; members that it connects need no search
    of their own, because everything they could add is found from the other side.
    """
    lists, groups, links = InvertedLists(sets), Groups(len(sets)), []
    first = int(np.flatnonzero(ids == typical)[0])
    close = lists.partners(sets[first], percent)
    links += [(typical, int(ids[j])) for j in groups.join(first, close)]
    for i in np.setdiff1d(np.arange(len(sets)), close):
        links += [(int(ids[i]), int(ids[j])) for j in groups.join(i, lists.partners(sets[i], percent))]
    return links


def _pairs(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(links or np.zeros((0, 2), np.int64), columns=["src", "dst"]).astype("int64")


def cells(sets: DataFrame, percent: float) -> DataFrame:
    """(cell, id): every pair of sets that can link shares a cell.

    Shingles held by one set only are of no use to a search; they still count
    among a set's rarest.  The lists left to open for a set are its n - T + 1
    rarest, less those.
    """
    tokens = sets.select("id", F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1").checkpoint()
    least = F.ceil(F.col("n") * percent / 100)
    lists = (tokens.join(common, "token").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("known"))
             .join(sets.select("id", "n"), "id").where(F.size("known") >= least)
             .select("id", ((F.col("n") - F.size("known")) / F.col("n")).alias("own"),
                     F.explode(F.slice("known", 1, (F.size("known") - least + 1).cast("int"))).alias("list"))
             .select("id", "own", F.col("list.token").alias("token")).checkpoint())
    typical = (lists.groupBy("token").agg(F.min_by("id", "own").alias("cell"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("token", "cell").checkpoint())
    return lists.join(typical, "token").select("cell", "id").distinct().checkpoint()


def similar_links(sets: DataFrame, percent: float, cell_rows: int) -> DataFrame:
    """(src, dst): links between different sets that connect all that are similar."""
    found = cells(sets, percent)
    sizes = (found.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("blocks"), F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").select("cell", "blocks").checkpoint())
    held = sets.select("id", "shingles")
    in_block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = found.join(sizes, "cell").select("cell", "id", "blocks", F.explode(
        F.when(F.col("id") == F.col("cell"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .otherwise(F.array(in_block))).alias("block"))

    def inside(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _pairs(links_in_block(rows["id"].to_numpy(), list(rows["shingles"]), key[0], percent))

    near = (placed.join(held, "id").select("cell", "block", "id", "shingles").groupBy("cell", "block")
            .applyInPandas(inside, "src long, dst long").checkpoint())
    split = placed.where("blocks > 1").checkpoint()
    if split.isEmpty():
        return near

    # Across blocks: members that are still apart from the typical document visit every block.
    group = connected_components(near)
    known = (split.join(group.withColumnRenamed("node", "id").withColumnRenamed("component", "mine"), "id", "left")
             .join(group.select(F.col("node").alias("cell"), F.col("component").alias("main")), "cell", "left")
             .withColumn("apart", ~F.coalesce(F.col("mine") == F.col("main"), F.col("id") == F.col("cell"))).checkpoint())
    seekers = (known.where("apart").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("turns")).checkpoint())
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = (known.where("apart").join(seekers, "cell")
             .select("cell", "id", every("blocks").alias("block"),
                     F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).alias("turn"), F.lit(True).alias("asks")))
    listed = (known.where((F.col("id") != F.col("cell")) | (F.col("block") == in_block)).join(seekers, "cell")
              .select("cell", "id", "block", every("turns").alias("turn"), F.lit(False).alias("asks")))

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        there, here = rows[~asks], rows[asks]
        if not len(there) or not len(here):
            return _pairs([])
        lists, ids, links = InvertedLists(list(there["shingles"])), there["id"].to_numpy(), []
        for i, query in zip(here["id"], here["shingles"], strict=True):
            links += [(i, int(j)) for j in ids[lists.partners(query, percent)] if i != j]
        return _pairs(links)

    far = (asked.unionByName(listed).join(held, "id").groupBy("cell", "block", "turn")
           .applyInPandas(across, "src long, dst long"))
    return near.unionByName(far).checkpoint()
