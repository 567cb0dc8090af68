"""Text expressions with Unicode-aware semantics.

Whitespace means the Unicode White_Space property (spaces, tabs, line breaks
and the other space separators), which Java regular expressions expose under
the ``(?U)`` flag.  Characters are code points: Spark's ``length``,
``substring``, ``reverse``, ``translate`` and ``split(s, '')`` all count code
points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions (Java syntax) used across the text jobs.
WORD_RE = r"(?U)\S+"                      # a maximal run of non-whitespace
LETTER_RUN_RE = r"\p{L}+"                 # a maximal run of Unicode letters
RUN_SPLIT_RE = r"\p{L}+|\P{L}+"           # alternating letter / non-letter runs
EDGE_SPACE_RE = r"(?U)^\s+|\s+\z"         # leading or trailing whitespace
INNER_SPACE_RE = r"(?U)\s+"               # any whitespace run
DIGITS_ONLY_RE = r"^\p{Nd}+\z"            # a token made only of decimal digits
LETTERS_ONLY_RE = r"^\p{L}+\z"            # a token made only of letters


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(col: str | Column) -> Column:
    """Array of maximal non-whitespace runs, in text order."""
    return F.regexp_extract_all(_c(col), F.lit(WORD_RE), 0)


def char_count(col: str | Column) -> Column:
    """Number of code points."""
    return F.length(_c(col))


def word_count(col: str | Column) -> Column:
    return F.regexp_count(_c(col), F.lit(WORD_RE))


def trim_ws(col: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs and newlines too)."""
    return F.regexp_replace(_c(col), EDGE_SPACE_RE, "")


def collapse_ws(col: str | Column) -> Column:
    """Trim, then turn every inner whitespace run into one space."""
    return F.regexp_replace(trim_ws(col), INNER_SPACE_RE, " ")


def normalize_for_match(col: str | Column) -> Column:
    """Whitespace-collapsed, lower-cased text used to compare documents."""
    return F.lower(collapse_ws(col))


def title_case(col: str | Column) -> Column:
    """Upper-case the first letter of every letter run and lower-case the rest.

    ``initcap`` only restarts after a space; splitting into alternating letter
    and non-letter runs restarts after hyphens, digits, apostrophes and line
    breaks as well.
    """
    runs = F.regexp_extract_all(_c(col), F.lit(RUN_SPLIT_RE), 0)
    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(
        F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r))
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def replace_first(col: str | Column, old: str, new: str) -> Column:
    """Replace only the first literal occurrence of ``old``."""
    c = _c(col)
    pos = F.instr(c, old)
    return F.when(pos == 0, c).otherwise(F.overlay(c, F.lit(new), pos, F.lit(len(old))))


def find_first(col: str | Column, needle: str) -> Column:
    """0-based code-point position of the first ``needle``, -1 when absent."""
    return F.instr(_c(col), needle) - 1


def count_literal(col: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``, scanning left to right."""
    c = _c(col)
    removed = F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def mask_span(col: str | Column, start: int, stop: int, fill: str = "*") -> Column:
    """Replace characters ``start``..``stop`` (1-based, inclusive) by ``fill``,
    one per character; positions past the end are left alone."""
    c = _c(col)
    n = F.greatest(F.least(F.length(c), F.lit(stop)) - F.lit(start - 1), F.lit(0))
    return F.when(n == 0, c).otherwise(F.overlay(c, F.repeat(F.lit(fill), n), F.lit(start), n))


def char_positions(col: str | Column, ch: str) -> Column:
    """0-based positions of every occurrence of the single character ``ch``."""
    chars = F.split(_c(col), "")
    return F.array_compact(F.transform(chars, lambda x, i: F.when(x == F.lit(ch), i)))


def reverse_words(col: str | Column) -> Column:
    """Whitespace-separated runs in reverse order, joined by single spaces."""
    return F.array_join(F.reverse(words(col)), " ")


def count_tokens_matching(col: str | Column, token_re: str) -> Column:
    """How many whitespace-delimited tokens match ``token_re`` entirely."""
    return F.size(F.filter(words(col), lambda w: w.rlike(token_re)))


def most_frequent_char(col: str | Column) -> Column:
    """struct(n, place, ch): the commonest code point ``ch`` and its count ``n``; the
    earliest first occurrence, told by ``place``, wins a tie.  NULL for NULL or empty text.

    Once the characters are sorted, equal ones stand side by side, so each run of
    them is one character with its count and the text need not be searched for each.
    """
    c = _c(col)
    in_order = F.array_join(F.sort_array(F.split(c, "")), "")
    runs = F.regexp_extract_all(in_order, F.lit(r"(?s)(.)\1*"), F.lit(0))
    first = lambda run: F.substring(run, 1, 1)
    return F.array_max(F.transform(runs, lambda run: F.struct(
        F.length(run).alias("n"), (-F.instr(c, first(run))).alias("place"), first(run).alias("ch"))))


def extreme_word(col: str | Column, longest: bool) -> Column:
    """Longest (or shortest) word; the first in text order wins a tie."""
    ws = words(col)

    def pick(best, w):
        wins = F.length(w) > F.length(best) if longest else F.length(w) < F.length(best)
        return F.when(wins, w).otherwise(best)

    return F.when(F.size(ws) > 0, F.aggregate(ws, F.get(ws, 0), pick))


def vowels_present(col: str | Column, vowels: str = "aeiou") -> Column:
    """The vowels occurring in the text, each once, in ``vowels`` order."""
    c = _c(col)
    arr = F.array(*[F.lit(v) for v in vowels])
    return F.when(c.isNotNull(), F.filter(arr, lambda v: c.contains(v)))


def consonant_count(col: str | Column, vowels: str = "aeiou") -> Column:
    """Letters that are not one of ``vowels`` (so upper-case and accented
    vowels count as consonants)."""
    return F.regexp_count(_c(col), F.lit(r"[\p{L}&&[^" + vowels + r"]]"))


def anagram_signature(col: str | Column) -> Column:
    """Characters sorted by code point and concatenated."""
    return F.array_join(F.array_sort(F.split(_c(col), "")), "")


# ---------------------------------------------------------------- general forms
def text_case(col: str | Column, mode: str = "lower") -> Column:
    """``'lower'``, ``'upper'`` or ``'title'`` case (title restarts after
    every non-letter)."""
    c = _c(col)
    if mode == "lower":
        return F.lower(c)
    if mode == "upper":
        return F.upper(c)
    if mode == "title":
        return title_case(c)
    raise ValueError(f"unknown case mode {mode!r}")


def replace_text(col: str | Column, old: str, new: str, first_only: bool = False) -> Column:
    """Replace every literal occurrence of ``old`` (or only the first)."""
    return replace_first(col, old, new) if first_only else F.replace(_c(col), F.lit(old), F.lit(new))


def strip_chars(col: str | Column, chars: str) -> Column:
    """Delete every character of ``chars``."""
    return F.translate(_c(col), chars, "")


def match_text(col: str | Column, needle: str, mode: str = "contains") -> Column:
    """Case-sensitive ``'contains'``, ``'prefix'`` or ``'suffix'`` test."""
    c = _c(col)
    tests = {"contains": c.contains, "prefix": c.startswith, "suffix": c.endswith}
    if mode not in tests:
        raise ValueError(f"unknown match mode {mode!r}")
    return tests[mode](needle)


def slice_text(col: str | Column, start: int, stop: int | None = None) -> Column:
    """Characters at 0-based positions ``start`` up to, not including,
    ``stop`` (to the end when None), cut to the text's bounds."""
    c = _c(col)
    if stop is None:
        return F.substring(c, start + 1, 1 << 30)
    return F.substring(c, start + 1, max(stop - start, 0))


def field_count(col: str | Column, sep: str) -> Column:
    """Fields after splitting on the literal ``sep`` (left to right, no
    overlap): one more than the separators found."""
    return count_literal(col, sep) + 1


def split_join(col: str | Column, sep: str, out_sep: str) -> Column:
    """Split on the literal ``sep`` and re-join the fields with ``out_sep``."""
    return F.replace(_c(col), F.lit(sep), F.lit(out_sep))


def reverse_text(col: str | Column, unit: str = "chars") -> Column:
    """Reverse by ``'chars'`` (code points) or by ``'words'``."""
    if unit == "chars":
        return F.reverse(_c(col))
    if unit == "words":
        return reverse_words(col)
    raise ValueError(f"unknown unit {unit!r}")


def prefix_word_count(col: str | Column, prefix: str, ignore_case: bool = False) -> Column:
    """Words starting with ``prefix``; NULL text gives NULL."""
    c = _c(col)
    if ignore_case:
        low = prefix.lower()
        hits = F.filter(words(c), lambda w: F.lower(w).startswith(low))
    else:
        hits = F.filter(words(c), lambda w: w.startswith(prefix))
    return F.when(c.isNotNull(), F.size(hits))
