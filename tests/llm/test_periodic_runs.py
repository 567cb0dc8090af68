"""Runs of repeated words against a search through every period."""

import random

import pytest

from tarmac.llm.periodic_runs import periodic_runs, runs


def plain_runs(words, min_exponent=4, min_words=6):
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            smaller = any(words[start + p:end] == words[start:end - p] for p in range(1, period))
            if length >= max(min_words, min_exponent * period) and not smaller:
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [None, "", " \n", "one", "a " * 5, "a " * 6, "a b " * 3 + "a", "\t a b\x0ba  b a\nb a b ", "x " * 5000 + "y", "É\xa0x " * 7]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(0, 90):
            words += rng.choices("abcd", k=rng.randint(1, 6)) * rng.choice([1, 1, 2, 4, 5, 9])
        out.append(" ".join(words))
    return out + out[-3:]


def test_runs_equal_a_search_through_every_period(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string, id string")
    found = {r.id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = plain_runs(words)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


@pytest.mark.parametrize(("min_exponent", "min_words"), [(2, 2), (3, 5)])
def test_other_limits(texts, min_exponent, min_words):
    for text in texts[10:60]:
        assert runs([ord(w) for w in text.split()], min_exponent, min_words) == plain_runs(text.split(), min_exponent, min_words)


def test_no_documents(spark):
    found = periodic_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert found.collect() == [] and dict(found.dtypes)["runs"] == "array<struct<start:bigint,length:bigint,period:bigint>>"
