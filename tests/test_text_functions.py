"""Text expressions against plain-Python statements of the same rules, on
small texts with tabs, line breaks, accents, emoji, NULL and empty values."""

import re

import pytest

from tarmac.functions import text as tx

# Review-like texts made up for the test.
SAMPLES = [
    None,
    "",
    "   ",
    "The plane was late!",
    "  padded\ttext\nwith  lines \r\n",
    "well-known o'clock 3rd-party flight",
    "Ärger über straße, ÉCOLE... naïve",
    "emoji ✈️ and 🙂🙂 twice?",
    "seat 23C, code AB1234, €45 — fine?",
    "aaa bbb aaa?? ab ab ab",
    "level radar kayak noon Anna",
    "....dots....and...more",
    "ALL UPPER CASE REVIEW",
    "o",
    " em space nbsp　ideographic",
]


def words(s):
    return s.split() if s is not None else None


def py_title(s):
    if s is None:
        return None
    return "".join(run[0].upper() + run[1:].lower() if run[0].isalpha() else run
                   for run in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def py_most_frequent(s):
    if not s:
        return None
    counts = {}
    for ch in s:
        counts[ch] = counts.get(ch, 0) + 1
    best = None
    for ch in s:
        if best is None or counts[ch] > counts[best]:
            best = ch
    return best, counts[best]


def py_extreme(s, longest):
    ws = words(s)
    if not ws:
        return None
    best = ws[0]
    for w in ws[1:]:
        if (len(w) > len(best)) if longest else (len(w) < len(best)):
            best = w
    return best


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "id int, t string")


def column(texts, expr):
    return [r[0] for r in texts.orderBy("id").select(expr).collect()]


def test_word_and_char_counts(texts):
    assert column(texts, tx.word_count("t")) == [None if s is None else len(s.split()) for s in SAMPLES]
    assert column(texts, tx.char_count("t")) == [None if s is None else len(s) for s in SAMPLES]
    assert column(texts, tx.words("t")) == [words(s) for s in SAMPLES]


def test_trim_and_collapse(texts):
    assert column(texts, tx.trim_ws("t")) == [None if s is None else s.strip() for s in SAMPLES]
    assert column(texts, tx.collapse_ws("t")) == [None if s is None else " ".join(s.split()) for s in SAMPLES]


def test_title_case_restarts_after_non_letters(texts):
    got = column(texts, tx.title_case("t"))
    assert got[SAMPLES.index("well-known o'clock 3rd-party flight")] == "Well-Known O'Clock 3Rd-Party Flight"
    for s, g in zip(SAMPLES, got):
        if s is not None and "ß" not in s:
            assert g == py_title(s)


def test_replace_first_and_find(texts):
    assert column(texts, tx.replace_first("t", "o", "0")) == [
        None if s is None else s.replace("o", "0", 1) for s in SAMPLES]
    assert column(texts, tx.find_first("t", "ar")) == [None if s is None else s.find("ar") for s in SAMPLES]
    assert column(texts, tx.count_literal("t", "...")) == [None if s is None else s.count("...") for s in SAMPLES]


def test_mask_span_keeps_length(texts):
    def py_mask(s):
        if s is None:
            return None
        return "".join("*" if 1 <= i <= 3 else c for i, c in enumerate(s))
    assert column(texts, tx.mask_span("t", 2, 4)) == [py_mask(s) for s in SAMPLES]


def test_char_positions(texts):
    assert column(texts, tx.char_positions("t", "?")) == [
        None if s is None else [i for i, c in enumerate(s) if c == "?"] for s in SAMPLES]


def test_reverse_words(texts):
    assert column(texts, tx.reverse_words("t")) == [
        None if s is None else " ".join(reversed(s.split())) for s in SAMPLES]


def test_most_frequent_char_earliest_wins(texts):
    got = column(texts, tx.most_frequent_char("t"))
    assert [None if g is None else (g["ch"], g["n"]) for g in got] == [py_most_frequent(s) for s in SAMPLES]


def test_extreme_words(texts):
    assert column(texts, tx.extreme_word("t", True)) == [py_extreme(s, True) for s in SAMPLES]
    assert column(texts, tx.extreme_word("t", False)) == [py_extreme(s, False) for s in SAMPLES]


def test_letter_profile(texts):
    assert column(texts, tx.consonant_count("t")) == [
        None if s is None else sum(1 for c in s if c.isalpha() and c not in "aeiou") for s in SAMPLES]
    assert column(texts, tx.vowels_present("t")) == [
        None if s is None else [v for v in "aeiou" if v in s] for s in SAMPLES]


def test_token_classes(texts):
    digits = column(texts, tx.count_tokens_matching("t", tx.DIGITS_ONLY_RE))
    letters = column(texts, tx.count_tokens_matching("t", tx.LETTERS_ONLY_RE))
    for s, d, a in zip(SAMPLES, digits, letters):
        if s is None:
            continue
        ws = s.split()
        assert d == sum(1 for w in ws if all(c.isdecimal() for c in w))
        assert a == sum(1 for w in ws if w.isalpha())


def test_anagram_signature(texts):
    assert column(texts, tx.anagram_signature("t")) == [
        None if s is None else "".join(sorted(s)) for s in SAMPLES]
