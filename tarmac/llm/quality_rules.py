"""Quality rules: learned decision lists over plain statistics of a text.

The statistics are counts of words, symbols, capitals, repeated lines and
repeated phrases.  From labelled documents, sequential covering learns rules that
reject: a rule starts empty and takes on the threshold that best tells poor texts
from good ones, until it covers no good one or has ``MAX_CONDITIONS``; then its
last conditions are pruned while that does not make it less precise on labelled
texts kept aside; texts it covers leave, and the next rule starts.  Learning ends
when a new rule would not be precise enough.

All counting is grouped aggregation over the labelled rows; only the counts per
threshold come to the driver.  The result is an ordered list of conditions,
applied as one Spark conditional expression, and can be printed and read.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  A NULL text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import read_text_table
from tarmac.session import checkpoint_dir

SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CONDITIONS = 3
THRESHOLDS = 40
#: Share of poor texts among those a rule covers, kept-aside texts included, for it to be taken.
PRECISION = 0.95
#: Labelled documents to learn from, at most; chosen by a hash of their ids.
SAMPLE = 20_000
#: Places in a text are packed into the low bits of a hash of the words that start there.
PLACE = (1 << 28) - 1


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or below) ``value``."""

    feature: str
    value: float
    at_least: bool

    def column(self) -> Column:
        return F.col(self.feature) >= self.value if self.at_least else F.col(self.feature) < self.value


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule), F.lit(True))


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row, from 1, or 0."""
    out = F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(covers(rule), i).otherwise(out)
    return out


def reject_poor(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the fixed limits and the rules keep, as they are.

    Spark reports how many were judged and kept as the observed metric ``quality``.  The filter stays
    above that metric: pushed into the statistics, it would work them out anew for every word.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = judged(text_statistics(docs.select(whole, F.col(text_col).alias("text"))), rules)
    return (rows.observe("quality", F.count(F.lit(1)).alias("judged"), F.count_if("kept").alias("kept"))
            .where("kept").select("_row.*"))


def left_over(text: Column, pattern: str) -> Column:
    """How many characters stay when all that match are taken out."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_phrase_words(words: Column) -> Column:
    """Words inside a run of three words that is found twice or more in the text.

    Runs are sorted by hash, with their place in the low bits, so equal ones are neighbours; neighbours
    are compared word by word.
    """
    n = F.size(words)
    runs = F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")))
    return F.sort_array(runs)


def count_covered(words: Column, runs: Column) -> Column:
    """How many words the repeated ones of sorted ``runs`` cover."""
    def same(a: Column, b: Column) -> Column:
        at = lambda run, k: F.get(words, run.bitwiseAND(F.lit(PLACE)).cast("int") + k)
        return (F.shiftright(a, 28) == F.shiftright(b, 28)) & reduce(Column.__and__, (at(a, k) == at(b, k) for k in range(3)))

    again = F.filter(runs, lambda r, i: F.coalesce(same(r, F.get(runs, i - 1)), F.lit(False))
                     | F.coalesce(same(r, F.get(runs, i + 1)), F.lit(False)))
    starts = F.sort_array(F.transform(again, lambda r: r.bitwiseAND(F.lit(PLACE))))
    state = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(starts, state, lambda s, at: F.struct(
        (at + 3).alias("end"), (s.covered + at + 3 - F.greatest(s.end, at)).alias("covered")), lambda s: s.covered)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts and with the features that rules test."""
    rest = [c for c in docs.columns if c != text_col]
    text, words = F.col("_text"), F.col("_words")
    plain = F.translate(text, SPACE[1:], " " * (len(SPACE) - 1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = (docs.select(*rest, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
               .select(*rest, "_text", F.array_remove(F.split(plain, " "), "").alias("_words"))
               .select(*rest, "_text", "_words", repeated_phrase_words(words).alias("_runs"), lines.alias("_lines"))
               .select(*rest, F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                       left_over(text, r"[^#*$%&|<>]+").alias("n_symbols"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       count_covered(words, F.col("_runs")).alias("n_repeat_words"),
                       F.size("_lines").alias("n_lines"), left_over(text, r"[^\p{Lu}]+").alias("n_capitals"),
                       left_over(text, r"[^!?]+").alias("n_marks")))
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0)).cast("double")
    return counted.select(*rest, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          *[per(*parts).alias(name) for name, parts in FEATURES.items()])


#: What rules can test: one count over another.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"), "chars_per_word": ("word_chars", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"), "marks_per_word": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines"),
}


def gain(poor: int, good: int, all_poor: int, all_good: int) -> float:
    """How much better a narrower rule tells poor texts, times the poor ones it still covers."""
    if not poor:
        return 0.0
    return poor * (log2(poor / (poor + good)) - log2(all_poor / (all_poor + all_good)))


def learn_rules(rows: DataFrame, poor: str, features: list[str]) -> list[Rule]:
    """An ordered list of rules that cover rows where ``poor`` is 1 and hardly any where it is 0."""
    cuts = rows.agg(*[F.percentile_approx(f, [i / THRESHOLDS for i in range(THRESHOLDS + 1)], 1000).alias(f) for f in features]).first()
    cuts = {f: sorted(set(cuts[f] or [])) for f in features}
    step = lambda f: sum(((F.col(f) >= v).cast("int") for v in cuts[f]), F.lit(0))
    levels = rows.select("*", F.array(*[step(f) for f in features]).alias("_levels")).checkpoint()
    grows = F.pmod(F.xxhash64(*features), F.lit(3)) != 0
    rules: list[Rule] = []

    def counts(rule: Rule, where: Column) -> tuple[int, int]:
        n, bad = (left.where(where & covers(rule)).agg(F.count(F.lit(1)), F.coalesce(F.sum(poor), F.lit(0))).first())
        return bad, n - bad

    while True:
        left = levels.where(first_rule(rules) == 0)
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            found = (left.where(grows & covers(rule)).select(poor, F.posexplode("_levels").alias("feature", "level"))
                     .groupBy("feature", "level").agg(F.sum(poor).alias("poor"), F.count(F.lit(1)).alias("n")).collect())
            all_poor = sum(r.poor for r in found if r.feature == 0)
            all_good = sum(r.n for r in found if r.feature == 0) - all_poor
            if not all_poor or not all_good:
                break
            options = []
            for i, f in enumerate(features):
                for level, value in enumerate(cuts[f], 1):
                    above = [r for r in found if r.feature == i and r.level >= level]
                    bad = sum(r.poor for r in above)
                    good = sum(r.n for r in above) - bad
                    options += [(gain(bad, good, all_poor, all_good), Condition(f, value, True)),
                                (gain(all_poor - bad, all_good - good, all_poor, all_good), Condition(f, value, False))]
            best = max(options, key=lambda o: o[0], default=(0.0, None))
            if best[0] <= 0:
                break
            rule += (best[1],)
        if not rule:
            return rules
        # Prune on the rows kept aside: the shortest form that is as precise as any.
        tried = []
        for length in range(1, len(rule) + 1):
            bad, good = counts(rule[:length], ~grows)
            tried.append(((bad + 1) / (bad + good + 2), -length))
        rule = rule[:-max(tried)[1]]
        bad, good = counts(rule, F.lit(True))
        if bad < 2 or bad < PRECISION * (bad + good):
            return rules
        rules.append(rule)


def judged(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with base_failed, the number of the rule that rejects (0: none) and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def learn_from(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality") -> list[Rule]:
    """Learn rules from the documents that ``labels`` marks good (1) or poor (0)."""
    checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), (1 - F.col(label_col)).alias("_poor"))
              .orderBy(F.xxhash64("_id"), "_poor").limit(SAMPLE))
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select("_poor", F.col(text_col).alias("text"))
    return learn_rules(text_statistics(texts).checkpoint(), "_poor", list(FEATURES))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the fixed limits and the learned rules keep it."""
    docs = read_text_table(spark, tables_dir)
    rules = learn_from(docs, read_text_table(spark, tables_dir, "labels"))
    return judged(text_statistics(docs.select("doc_id", "text")), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
