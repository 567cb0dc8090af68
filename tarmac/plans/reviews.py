"""Jobs over passenger review text.

Every per-review job is a narrow projection: texts are processed whole, in the
task that reads them, with built-in string and higher-order functions, so
there is no shuffle and no Python worker.  Corpus-level jobs (character
histograms, vocabularies) aggregate with map-side combining first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import text as tx
from tarmac.operators import relational as rel
from tarmac.operators.near_duplicates import near_duplicate_groups
from tarmac.session import work_path
from tarmac.sources.tables import read_table

# Regex of one Unicode whitespace character in RE2 syntax, used by the SQL.
_WS = r"[\s\p{Z}\x{0b}\x{85}]"


def _reviews(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The reviews table.  With ``spread``, rows are spread over the cluster's
    cores when the files give fewer scan tasks; the CPU-heavy per-review jobs
    ask for it, the light ones do not pay for the extra exchange."""
    df = read_table(spark, tables_dir, "reviews")
    return rel.spread(df) if spread else df


# ---------------------------------------------------------------- cleaning
def clean_review_columns(reviews: DataFrame) -> DataFrame:
    """Normalised text, its character and word counts, and normalised lang."""
    clean = tx.collapse_ws("text")
    return reviews.select(
        "review_id",
        F.lower(tx.trim_ws("lang")).alias("lang_norm"),
        clean.alias("clean_text"),
        tx.char_count(clean).alias("n_chars"),
        tx.word_count(clean).alias("n_words"))


def review_text_profile(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned reviews table (one row per review) and return it.

    Each file is sorted by review_id (within its task, no shuffle), so the
    Parquet min/max statistics let a lookup by key skip row groups."""
    out_path = out_path or work_path(spark, "reviews_clean")
    (clean_review_columns(_reviews(spark, tables_dir)).sortWithinPartitions("review_id")
     .write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)


REVIEW_TEXT_PROFILE_SQL = rf"""
SELECT review_id,
       lower(regexp_replace(lang, '^{_WS}+|{_WS}+$', '', 'g')) AS lang_norm,
       clean AS clean_text, CAST(length(clean) AS INTEGER) AS n_chars,
       CAST(len(regexp_extract_all(clean, '[^\s\p{{Z}}\x{{0b}}\x{{85}}]+')) AS INTEGER) AS n_words
FROM (SELECT review_id, lang,
             regexp_replace(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS clean
      FROM reviews)
"""


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points and whitespace-delimited words of each raw review."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.char_count("text").alias("n_chars"), tx.word_count("text").alias("n_words"))


LENGTH_STATS_SQL = r"""
SELECT review_id, CAST(length(text) AS INTEGER) AS n_chars,
       CAST(len(regexp_extract_all(text, '[^\s\p{Z}\x{0b}\x{85}]+')) AS INTEGER) AS n_words
FROM reviews
"""


def case_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased text, and title case restarting at every letter run."""
    return _reviews(spark, tables_dir, spread=True).select(
        "review_id", tx.text_case("text", "lower").alias("lower_text"), tx.text_case("text", "title").alias("title_text"))


# DuckDB's upper() uses the simple case mapping; the full Unicode mapping
# turns a leading sharp s into "SS", which the CASE states explicitly.
CASE_FORMS_SQL = r"""
SELECT review_id, lower(text) AS lower_text,
       array_to_string(list_transform(regexp_extract_all(text, '\p{L}+|\P{L}+'),
                       lambda r: CASE WHEN substring(r, 1, 1) = 'ß' THEN 'SS' ELSE upper(substring(r, 1, 1)) END
                                 || lower(substring(r, 2))), '') AS title_text
FROM reviews
"""


def trimmed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text without leading or trailing Unicode whitespace."""
    return _reviews(spark, tables_dir).select("review_id", tx.trim_ws("text").alias("trimmed"))


TRIMMED_TEXT_SQL = rf"""
SELECT review_id, regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS trimmed FROM reviews
"""


def replaced_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space as '_', and separately only the first 'o' as '0'."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.replace_text("text", " ", "_").alias("all_replaced"),
        tx.replace_text("text", "o", "0", first_only=True).alias("first_replaced"))


REPLACED_TEXT_SQL = """
SELECT review_id, replace(text, ' ', '_') AS all_replaced,
       CASE WHEN strpos(text, 'o') = 0 THEN text
            ELSE substring(text, 1, strpos(text, 'o') - 1) || '0' || substring(text, strpos(text, 'o') + 1) END AS first_replaced
FROM reviews
"""


def stripped_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text without lower-case vowels, and separately without , . ! ?"""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.strip_chars("text", "aeiou").alias("no_vowels"),
        tx.strip_chars("text", ",.!?").alias("no_punct"))


STRIPPED_TEXT_SQL = """
SELECT review_id, translate(text, 'aeiou', '') AS no_vowels, translate(text, ',.!?', '') AS no_punct FROM reviews
"""


def match_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive substring, prefix and suffix tests."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.match_text("text", "late", "contains").alias("has_late"),
        tx.match_text("text", "The", "prefix").alias("starts_the"),
        tx.match_text("text", "!", "suffix").alias("ends_bang"))


MATCH_FLAGS_SQL = """
SELECT review_id, contains(text, 'late') AS has_late, starts_with(text, 'The') AS starts_the,
       ends_with(text, '!') AS ends_bang
FROM reviews
"""


def find_substring(spark: SparkSession, tables_dir: str, needle: str = "ar") -> DataFrame:
    """0-based first position (-1 if absent) and non-overlapping count."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.find_first("text", needle).alias("first_pos"),
        tx.count_literal("text", needle).alias("n_found"))


FIND_SUBSTRING_SQL = """
SELECT review_id, CAST(strpos(text, 'ar') - 1 AS INTEGER) AS first_pos,
       CAST((length(text) - length(replace(text, 'ar', ''))) // 2 AS INTEGER) AS n_found
FROM reviews
"""


def question_mark_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per '?' in a review, with its 0-based position."""
    return _reviews(spark, tables_dir).select(
        "review_id", F.explode(tx.char_positions("text", "?")).alias("pos"))


QUESTION_MARK_INDEX_SQL = """
SELECT review_id, CAST(pos AS INTEGER) AS pos FROM (
  SELECT review_id, unnest(list_filter(list_transform(string_split(text, ''), lambda c, i: CASE WHEN c = '?' THEN i - 1 END),
                                       lambda x: x IS NOT NULL)) AS pos
  FROM reviews)
"""


def split_and_join(spark: SparkSession, tables_dir: str, sep: str = "...", out_sep: str = " | ") -> DataFrame:
    """Split on a literal separator (left to right, no overlap) and re-join
    with another; the field count is the separator count plus one."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.field_count("text", sep).alias("n_fields"), tx.split_join("text", sep, out_sep).alias("joined"))


SPLIT_AND_JOIN_SQL = """
SELECT review_id, CAST(len(string_split(text, '...')) AS INTEGER) AS n_fields,
       array_to_string(string_split(text, '...'), ' | ') AS joined
FROM reviews
"""


# ---------------------------------------------------------------- corpus jobs
def token_classes_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored lang: all-digit, all-letter and other tokens.  Counted per
    review in the scan task, then summed per lang with map-side combining."""
    r = _reviews(spark, tables_dir)
    per_review = r.select(
        "lang", tx.word_count("text").alias("_w"),
        tx.count_tokens_matching("text", tx.DIGITS_ONLY_RE).alias("_d"),
        tx.count_tokens_matching("text", tx.LETTERS_ONLY_RE).alias("_a"))
    zero = F.lit(0).cast("bigint")
    return per_review.groupBy("lang").agg(
        F.coalesce(F.sum("_d"), zero).alias("n_digit"), F.coalesce(F.sum("_a"), zero).alias("n_alpha"),
        F.coalesce(F.sum(F.col("_w") - F.col("_d") - F.col("_a")), zero).alias("n_other"))


TOKEN_CLASSES_SQL = r"""
WITH w AS (SELECT lang, regexp_extract_all(text, '[^\s\p{Z}\x{0b}\x{85}]+') AS ws FROM reviews),
c AS (SELECT lang, len(ws) AS n, len(list_filter(ws, lambda x: regexp_full_match(x, '\p{Nd}+'))) AS d,
             len(list_filter(ws, lambda x: regexp_full_match(x, '\p{L}+'))) AS a FROM w)
SELECT lang, CAST(coalesce(sum(d), 0) AS BIGINT) AS n_digit, CAST(coalesce(sum(a), 0) AS BIGINT) AS n_alpha,
       CAST(coalesce(sum(n - d - a), 0) AS BIGINT) AS n_other
FROM c GROUP BY lang
"""


def char_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every code point per stored lang."""
    r = _reviews(spark, tables_dir).select("lang", F.explode(F.split("text", "")).alias("ch"))
    return r.where(F.col("ch") != "").groupBy("lang", "ch").agg(F.count(F.lit(1)).alias("n"))


CHAR_HISTOGRAM_SQL = """
SELECT lang, ch, count(*) AS n FROM (SELECT lang, unnest(string_split(text, '')) AS ch FROM reviews)
WHERE ch <> '' GROUP BY lang, ch
"""


def commonest_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty review, its commonest code point; the earliest first
    occurrence wins a tie.  Computed inside each row, no shuffle."""
    r = _reviews(spark, tables_dir, spread=True).where(F.length("text") > 0)
    return r.select("review_id", tx.most_frequent_char("text").alias("best")).select("review_id", "best.ch", "best.n")


COMMONEST_CHAR_SQL = """
WITH c AS (SELECT review_id, unnest(string_split(text, '')) AS ch, generate_subscripts(string_split(text, ''), 1) AS pos
           FROM reviews WHERE length(text) > 0),
g AS (SELECT review_id, ch, count(*) AS n, min(pos) AS first_pos FROM c GROUP BY review_id, ch)
SELECT review_id, ch, CAST(n AS INTEGER) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY n DESC, first_pos) AS rn FROM g)
WHERE rn = 1
"""


def letter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consonant count (letters other than a, e, i, o, u) and vowels present."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.consonant_count("text").alias("n_consonants"),
        tx.vowels_present("text").alias("vowels"))


LETTER_PROFILE_SQL = r"""
SELECT review_id, CAST(length(regexp_replace(text, '[^\p{L}]|[aeiou]', '', 'g')) AS INTEGER) AS n_consonants,
       CASE WHEN text IS NULL THEN NULL ELSE list_filter(['a', 'e', 'i', 'o', 'u'], lambda v: contains(text, v)) END AS vowels
FROM reviews
"""


def extreme_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and shortest word, the first in text order on a tie."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.extreme_word("text", True).alias("longest"),
        tx.extreme_word("text", False).alias("shortest"))


EXTREME_WORDS_SQL = r"""
SELECT review_id,
       CASE WHEN len(ws) > 0 THEN list_reduce(ws, lambda a, b: CASE WHEN length(b) > length(a) THEN b ELSE a END) END AS longest,
       CASE WHEN len(ws) > 0 THEN list_reduce(ws, lambda a, b: CASE WHEN length(b) < length(a) THEN b ELSE a END) END AS shortest
FROM (SELECT review_id, regexp_extract_all(text, '[^\s\p{Z}\x{0b}\x{85}]+') AS ws FROM reviews)
"""


def prefix_word_counts(spark: SparkSession, tables_dir: str, prefix: str = "P") -> DataFrame:
    """Words starting with ``prefix`` exactly, and ignoring case."""
    return _reviews(spark, tables_dir).select(
        "review_id", tx.prefix_word_count("text", prefix).alias("n_exact"),
        tx.prefix_word_count("text", prefix, ignore_case=True).alias("n_any_case"))


PREFIX_WORD_COUNTS_SQL = r"""
SELECT review_id, CAST(len(list_filter(ws, lambda w: starts_with(w, 'P'))) AS INTEGER) AS n_exact,
       CAST(len(list_filter(ws, lambda w: starts_with(lower(w), 'p'))) AS INTEGER) AS n_any_case
FROM (SELECT review_id, regexp_extract_all(text, '[^\s\p{Z}\x{0b}\x{85}]+') AS ws FROM reviews)
"""


def vocabulary(reviews: DataFrame) -> DataFrame:
    """One row per term occurrence: letter runs, lower-cased."""
    return reviews.select(F.explode(F.regexp_extract_all("text", F.lit(tx.LETTER_RUN_RE), 0)).alias("t")).select(
        F.lower("t").alias("term"))


def palindromes(spark: SparkSession, tables_dir: str, min_len: int = 3) -> DataFrame:
    """Vocabulary terms of at least ``min_len`` characters that read the same
    backwards, with corpus counts.  Filtering before the count keeps the
    shuffle to palindromic occurrences only."""
    terms = vocabulary(_reviews(spark, tables_dir))
    pal = terms.where((F.length("term") >= min_len) & (F.col("term") == F.reverse("term")))
    return pal.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


PALINDROMES_SQL = r"""
SELECT term, count(*) AS n FROM (
  SELECT lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS term FROM reviews)
WHERE length(term) >= 3 AND term = array_to_string(list_reverse(string_split(term, '')), '')
GROUP BY term
"""


def anagram_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of at least two distinct terms with the same multiset of code
    points, keyed by the sorted-character signature.  Grouping by the
    signature replaces a pairwise comparison of terms."""
    distinct_terms = vocabulary(_reviews(spark, tables_dir)).distinct()
    keyed = distinct_terms.select(tx.anagram_signature("term").alias("sig"), "term")
    grouped = keyed.groupBy("sig").agg(F.count(F.lit(1)).alias("n_terms"),
                                      F.sort_array(F.collect_list("term")).alias("terms"))
    return grouped.where(F.col("n_terms") >= 2)


ANAGRAM_SETS_SQL = r"""
WITH t AS (SELECT DISTINCT lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS term FROM reviews),
s AS (SELECT array_to_string(list_sort(string_split(term, '')), '') AS sig, term FROM t)
SELECT sig, count(*) AS n_terms, list_sort(list(term)) AS terms FROM s GROUP BY sig HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- joined
def review_scores_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean rating per airline name (reviews to flights to
    airlines; NULL or unmatched ids drop out)."""
    r = _reviews(spark, tables_dir).select("flight_id", "rating").where(F.col("flight_id").isNotNull())
    f = read_table(spark, tables_dir, "flights").select("flight_id", "airline_id")
    # Reviewed flights only.  Adaptive execution broadcasts their ids if they
    # turn out to be few.
    f = f.join(r.select("flight_id").distinct(), "flight_id", "left_semi")
    a = read_table(spark, tables_dir, "airlines").select("airline_id", "airline_name")
    j = rel.join_dimension(r.join(f, "flight_id"), a, "airline_id")
    return j.groupBy("airline_name").agg(F.count(F.lit(1)).alias("n_reviews"),
                                         F.avg(F.col("rating").cast("double")).alias("avg_rating"))


REVIEW_SCORES_BY_AIRLINE_SQL = """
SELECT a.airline_name, count(*) AS n_reviews, avg(r.rating::DOUBLE) AS avg_rating
FROM reviews r JOIN flights f ON r.flight_id = f.flight_id JOIN airlines a ON f.airline_id = a.airline_id
GROUP BY a.airline_name
"""


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose normalised text (trimmed, whitespace collapsed,
    lower-cased) equals another review's: the group's smallest review_id and
    size.  Groups are keyed by a SHA-256 digest of the normalised text, so the
    shuffle carries 32-byte keys instead of whole texts."""
    r = _reviews(spark, tables_dir).where(F.col("text").isNotNull())
    keyed = r.select("review_id", tx.normalize_for_match("text").alias("_norm")).where(F.col("_norm") != "")
    keyed = keyed.select("review_id", F.sha2(F.col("_norm"), 256).alias("_digest"))
    groups = keyed.groupBy("_digest").agg(F.min("review_id").alias("first_id"),
                                          F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    return keyed.join(groups, "_digest").select("review_id", "first_id", "n_copies")


COPY_GROUPS_SQL = rf"""
WITH n AS (SELECT review_id,
                  lower(regexp_replace(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS norm
           FROM reviews WHERE text IS NOT NULL),
k AS (SELECT review_id, min(review_id) OVER (PARTITION BY norm) AS first_id, count(*) OVER (PARTITION BY norm) AS n_copies
      FROM n WHERE norm <> '')
SELECT review_id, first_id, n_copies FROM k WHERE n_copies > 1
"""


def near_copy_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Reviews grouped with their near copies: normalised texts whose 3-word
    shingle sets have Jaccard similarity of at least ``threshold``,
    transitively, in groups of at least two distinct texts (exact copies of a
    member join its group).  Columns: review_id, group_id (smallest review_id
    of the group), n_members, n_texts."""
    return near_duplicate_groups(_reviews(spark, tables_dir, spread=True), "review_id", "text", threshold)
