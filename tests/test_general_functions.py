"""The parameterised column functions against Python, every mode of each."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions import arrays as arr
from tarmac.functions import maps as mp
from tarmac.functions import numeric as num
from tarmac.functions import text as tx
from tests.test_array_map_functions import LISTS, MAPS
from tests.test_text_functions import SAMPLES, py_title


def column(df, expr):
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "id int, t string")


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LISTS)], "id int, a array<string>")


def nn(f):
    return lambda s: None if s is None else f(s)


def test_text_modes(texts):
    assert column(texts, tx.text_case("t", "lower")) == [nn(str.lower)(s) for s in SAMPLES]
    assert column(texts, tx.text_case("t", "upper")) == [nn(str.upper)(s) for s in SAMPLES]
    assert column(texts, tx.text_case("t", "title"))[5] == py_title(SAMPLES[5])
    assert column(texts, tx.replace_text("t", " ", "_")) == [nn(lambda s: s.replace(" ", "_"))(s) for s in SAMPLES]
    assert column(texts, tx.replace_text("t", "a", "4", first_only=True)) == [
        nn(lambda s: s.replace("a", "4", 1))(s) for s in SAMPLES]
    assert column(texts, tx.strip_chars("t", ",.!?")) == [
        nn(lambda s: "".join(c for c in s if c not in ",.!?"))(s) for s in SAMPLES]
    for mode, f in (("contains", lambda s: "a" in s), ("prefix", lambda s: s.startswith("a")),
                    ("suffix", lambda s: s.endswith("e"))):
        needle = "e" if mode == "suffix" else "a"
        assert column(texts, tx.match_text("t", needle, mode)) == [nn(f)(s) for s in SAMPLES]
    assert column(texts, tx.slice_text("t", 2, 6)) == [nn(lambda s: s[2:6])(s) for s in SAMPLES]
    assert column(texts, tx.slice_text("t", 3)) == [nn(lambda s: s[3:])(s) for s in SAMPLES]
    assert column(texts, tx.field_count("t", "...")) == [nn(lambda s: len(s.split("...")))(s) for s in SAMPLES]
    assert column(texts, tx.split_join("t", "...", " | ")) == [
        nn(lambda s: " | ".join(s.split("...")))(s) for s in SAMPLES]
    assert column(texts, tx.reverse_text("t", "chars")) == [nn(lambda s: s[::-1])(s) for s in SAMPLES]
    assert column(texts, tx.reverse_text("t", "words")) == [
        nn(lambda s: " ".join(reversed(s.split())))(s) for s in SAMPLES]
    assert column(texts, tx.prefix_word_count("t", "a")) == [
        nn(lambda s: sum(w.startswith("a") for w in s.split()))(s) for s in SAMPLES]
    assert column(texts, tx.prefix_word_count("t", "A", ignore_case=True)) == [
        nn(lambda s: sum(w.lower().startswith("a") for w in s.split()))(s) for s in SAMPLES]
    with pytest.raises(ValueError):
        tx.text_case("t", "shout")


@pytest.mark.parametrize("start,stop", [(0, None), (-1, None), (9, None), (1, 3), (-3, -1), (-10, 2), (2, 99),
                                        (3, 1)])
def test_get_slice_matches_python(lists, start, stop):
    def py(a):
        if a is None:
            return None
        if stop is None:
            try:
                return a[start]
            except IndexError:
                return None
        return a[start:stop]
    assert column(lists, arr.get_slice("a", start, stop)) == [py(a) for a in LISTS]


@pytest.mark.parametrize("index", [0, 1, 3, -1, -2, 10, -10])
def test_insert_set_and_pop_at_any_index(lists, index):
    def py_insert(a):
        if a is None:
            return None
        b = list(a)
        b.insert(index, "hub")
        return b

    def py_set(a):
        if a is None:
            return None
        b = list(a)
        if -len(b) <= index < len(b):
            b[index] = "hub"
        return b

    def py_pop(a):
        if a is None:
            return (None, None)
        b = list(a)
        if -len(b) <= index < len(b):
            return (b.pop(index), b)
        return (None, b)
    assert column(lists, arr.insert_at("a", index, F.lit("hub"))) == [py_insert(a) for a in LISTS]
    assert column(lists, arr.insert_at("a", index, F.lit("hub"), replace=True)) == [py_set(a) for a in LISTS]
    popped, rest = arr.pop_at("a", index)
    got = [tuple(r) for r in lists.orderBy("id").select(popped, rest).collect()]
    assert got == [py_pop(a) for a in LISTS]


@pytest.mark.parametrize("key", ["value", "upper", "length"])
@pytest.mark.parametrize("descending", [False, True])
def test_sort_values_is_stable(lists, key, descending):
    def k(x):
        return {"value": x, "upper": x.upper() if x is not None else None, "length": len(x) if x else 0}[key]

    def py(a):
        if a is None:
            return None
        present = [x for x in a if x is not None]
        # Python's sort is stable in both directions, as the column's must be.
        ordered = sorted(present, key=k, reverse=descending)
        return ordered + [None] * (len(a) - len(present))
    assert column(lists, arr.sort_values("a", key, descending)) == [py(a) for a in LISTS]


def test_search_and_set_edit(lists):
    got = column(lists, arr.search("a", F.lit("bag"), 1))
    for a, g in zip(LISTS, got):
        if a is None:
            assert g is None
            continue
        first = next((i for i in range(1, len(a)) if a[i] == "bag"), -1)
        assert (g["n"], g["has"], g["matches"], g["first_pos"]) == (len(a), "bag" in a, a.count("bag"), first)

    def py_edit(a):
        if a is None:
            return None
        seen = []
        for x in a:
            if x not in seen:
                seen.append(x)
        if "upgrade" not in seen:
            seen.append("upgrade")
        return [x for x in seen if x != "bag"]
    assert column(lists, arr.set_edit("a", add=["upgrade"], remove=["bag"])) == [py_edit(a) for a in LISTS]


def test_map_inspect(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MAPS)], "id int, m map<string,bigint>")
    got = column(df, mp.inspect("m", "bag"))
    for m, g in zip(MAPS, got):
        if m is None:
            assert g is None
        else:
            assert (g["keys"], g["values"], g["has_key"]) == (sorted(m), [m[k] for k in sorted(m)], "bag" in m)


def test_units_and_interest(spark):
    df = spark.createDataFrame([(1, 100.0), (2, -40.0), (3, None), (4, 36.6)], "id int, x double")
    cases = {"c_to_f": lambda x: x * 9 / 5 + 32, "f_to_c": lambda x: (x - 32) * 5 / 9,
             "deg_to_rad": math.radians, "rad_to_deg": math.degrees}
    xs = [100.0, -40.0, None, 36.6]
    for name, f in cases.items():
        got = column(df, num.convert_units("x", name))
        for x, g in zip(xs, got):
            assert (g is None) if x is None else g == pytest.approx(f(x), rel=1e-12)
    simple = column(df, num.accrue_interest("x", 0.065, 2.5))
    compound = column(df, num.accrue_interest("x", 0.055, 3, 4))
    for x, s, c in zip(xs, simple, compound):
        if x is None:
            assert s is None and c is None
        else:
            assert s == pytest.approx(x * 0.065 * 2.5)
            assert c == pytest.approx(x * (1 + 0.055 / 4) ** 12 - x)


def test_durations_ignore_the_session_time_zone(spark):
    import datetime as dt
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30)),
            (dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 9, 50, 0)),
            (dt.datetime(2026, 11, 1, 0, 30), dt.datetime(2026, 11, 1, 2, 30)),
            (dt.datetime(2026, 3, 7, 23, 45), dt.datetime(2026, 3, 8, 2, 40))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(num.minutes_between("a", "b"), num.epoch_micros("a")).collect()]
            assert [g[0] for g in got] == [120, -10, 120, 175]
            assert got[0][1] == int((rows[0][0] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
