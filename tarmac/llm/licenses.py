"""License notices in texts, found by an exact set-similarity join with templates.

Notices are often wrapped, so a text block is a line together with the words that
follow it: for a template of k words the next k - 1, so that a notice which begins
anywhere in the line is in the block as a whole.  The block matches the template if
``REACH`` times k consecutive words of it hold at least ``CONTAINMENT`` of the template's
distinct words, in any order, among any others.  Words scattered over a long line match
nothing.

Only few blocks are compared.  Words are ordered by how often they occur in all
documents, rare ones first.  A block that matches a template of n words must share
one of its n - need + 1 rarest (prefix filter), must have at least ``need`` words
(length filter), and from the first shared word on, both must have enough words
left (positional filter).  These filters see the block of the longest template, which
holds those of the others.  The rest are checked exactly.

Beside the templates, three phrases are looked for in the text as a whole, word
by word, across lines.  Words are runs of letters and digits, with every
character outside ASCII taken as a letter; case is ignored.

NULL and empty texts have no words and match nothing.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import read_text_table

CONTAINMENT = 0.9
REACH = 2
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "lgpl": "licensed under the gnu lesser general public license",
    "mit": "released under the mit license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IN_WORDS = BETWEEN_WORDS.replace("[", "[^")


def spaced_words(text: Column) -> Column:
    """The words in lower case, each with a space of its own on either side, so that phrases can be searched as strings."""
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def n_words(spaced: Column) -> Column:
    return F.floor((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2)


def phrase_places(docs: DataFrame, text_col: str, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` without the text, with n_words, n_base, first_word, last_word and base_labels."""
    t = F.col("_spaced")
    count, first, last, labels = [], [], [], []
    for phrase, label in phrases.items():
        sought = F.lit(" " + phrase.replace(" ", "  ") + " ")
        found = F.contains(t, sought)
        count.append(F.when(found, (F.length(t) - F.length(F.replace(t, sought, F.lit("")))) / F.length(sought)).otherwise(0))
        first.append(F.when(found, n_words(F.substring(t, F.lit(1), F.position(sought, t) - 1))))
        last.append(F.when(found, F.col("n_words") - n_words(F.substring_index(t, " " + phrase.replace(" ", "  ") + " ", -1))
                           - len(phrase.split())))
        labels.append(F.when(found, label))
    rest = [c for c in docs.columns if c != text_col]
    return (docs.select(*rest, spaced_words(F.col(text_col)).alias("_spaced"))
            .select(*rest, "_spaced", n_words(t).cast("long").alias("n_words"))
            .select(*rest, "n_words", sum(count, F.lit(0)).cast("long").alias("n_base"),
                    F.least(*first).cast("long").alias("first_word"), F.greatest(*last).cast("long").alias("last_word"),
                    F.array_compact(F.array(*labels)).alias("base_labels")))


def word_order(docs: DataFrame, text_col: str, templates: dict[str, str]) -> list[str]:
    """The templates' words, the rarest in all documents first.  As many rows come to the driver as they have words."""
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    counts = {r.word: r["count"] for r in
              docs.select(F.explode(F.split(spaced_words(F.col(text_col)), " ")).alias("word"))
              .where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def template_matches(docs: DataFrame, id_col: str, text_col: str, templates: dict[str, str] = TEMPLATES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """(id, label, containment): the best match of each template in each document that has one."""
    order = word_order(docs, text_col, templates)
    rows, opening = [], set()
    for label, text in templates.items():
        words = sorted(set(text.split()), key=order.index)
        need = ceil(round(containment * len(words), 6))
        prefix = words[:len(words) - need + 1]
        opening |= set(prefix)
        rows.append(F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"),
                             F.lit(need).alias("need"), F.lit(len(text.split()) - 1).alias("more"),
                             F.array(*map(F.lit, prefix)).alias("prefix")))
    spark = docs.sparkSession
    listed = (spark.range(1).select(F.inline(F.array(*rows)))
              .select("label", "words", "need", "more", F.posexplode("prefix").alias("at", "word")))

    known = F.array(*map(F.lit, order))
    rare = "|".join(map(re.escape, sorted(opening)))
    has_rare = rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])(?:{rare})(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])"
    most = max(len(text.split()) for text in templates.values()) - 1
    # From the start of every line: the line, and up to ``most`` words behind it.
    block = rf"(?<![^\n])(?=([^\n]*+(?:{BETWEEN_WORDS}+{IN_WORDS}+){{0,{most}}}))"
    split_words = lambda text: F.split(F.regexp_replace(text, BETWEEN_WORDS, " "), " ")
    blocks = (docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where(F.col("text").rlike(has_rare))
              .select("id", F.explode(F.regexp_extract_all("text", F.lit(block), F.lit(1))).alias("block"))
              .where(F.col("block").rlike(has_rare))
              .select("id", "block", F.array_intersect(known, split_words("block")).alias("held"))
              .select("id", "block", "held", F.posexplode("held").alias("place", "word")))
    left = F.least(F.size("words") - F.col("at"), F.size("held") - F.col("place"))
    line = F.substring_index("block", "\n", 1)
    behind = F.btrim(F.regexp_replace(F.substring("block", F.length(line) + 1, F.length("block")), BETWEEN_WORDS, " "))
    own = F.concat(split_words(line), F.slice(F.split(behind, " "), F.lit(1), F.col("more")))
    def closest(own: Column) -> Column:
        """The most template words in one stretch; the best stretch starts with such a word."""
        starts = F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: F.array_contains("words", F.element_at(own, i)))
        return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect("words", F.slice(own, i, REACH * (F.col("more") + 1))))))

    return (blocks.join(F.broadcast(listed), "word")  # a few rows for each template
            .where((F.size("held") >= F.col("need")) & (left >= F.col("need"))
                   & (F.size(F.array_intersect("held", "words")) >= F.col("need")))
            # As a lambda's argument the words are split once, not for every stretch.
            .select("id", "label", "need", "words", F.get(F.transform(F.array(own), closest), F.lit(0)).alias("overlap"))
            .where("overlap >= need")
            .groupBy("id", "label").agg(F.max(F.col("overlap") / F.size("words")).alias("containment")))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license phrases and notices, and how completely the best notice is there."""
    docs = read_text_table(spark, tables_dir).select("doc_id", "text")
    matches = template_matches(docs, "doc_id", "text").groupBy("id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("score"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = phrase_places(docs, "text")
    return (base.join(matches, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base_labels")).alias("base_labels"),
                    joined(F.concat("base_labels", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
