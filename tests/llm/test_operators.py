"""The training-data operators on small tables, against plain Python.

All texts, credentials, labels and chat turns are made up for the tests.
"""

import base64
import collections
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import (bpe, chat, fingerprints, licenses, mixing, ngram_join, quality_rules, secret_scan,
                        substring_dedup, toxicity)

WORDS = [f"w{i}" for i in range(400)]
ODD = [None, "", "  \n", "one", "one", "a b c d e", "É x  \t y", "word " * 3000]


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{k} string" for k in more)]))


@pytest.fixture(scope="module")
def texts():
    """Texts with exact copies, near copies, and a template that many of them share."""
    rng = random.Random(4)
    out = [*ODD]
    base = rng.choices(WORDS, k=120)
    for _ in range(25):
        edited = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 4, 8])):
            edited[at] = f"x{rng.random()}"
        out.append(" ".join(edited))
    for _ in range(20):
        out.append(" ".join(rng.choices(WORDS, k=rng.randint(1, 90)) + base[:rng.randint(0, 70)]))
    return out + out[-5:]


@pytest.mark.parametrize("cell_rows", [2000, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, cell_rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.id: r.component for r in ngram_join.ngram_components(table(spark, texts), cell_rows=cell_rows).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == group


def test_passages_of_earlier_documents_are_removed(spark, texts):
    texts = [*texts, "a b " * 60, "word " * 90, "x " + "b a " * 40, "word " * 3000]
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = substring_dedup.remove_duplicate_passages(table(spark, texts)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found} == want


def test_tokens_equal_the_library_and_decode_exactly(spark):
    from tokenizers import Tokenizer
    definition = bpe.read_tokenizer()
    texts = [*ODD, "don't  stop\n\n <|endoftext|> now<|endoftext|>", "naïve 🙂 日本語 １２", "a \uFFFF b", "\uFFFF"]
    docs = table(spark, texts)
    frequent = bpe.word_table(docs.where("doc_id % 2 = 0").select("text"), definition)
    found = bpe.tokenize(docs, definition, frequent).withColumn("back", bpe.decode(F.col("ids"), definition)).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_str(definition)
    for r, text in zip(found, texts, strict=True):
        assert r.ids == tokenizer.encode(text or "", add_special_tokens=False).ids and r.back == r.decoded == (text or "") and r.exact
    assert found == bpe.tokenize(docs, definition).withColumn("back", bpe.decode(F.col("ids"), definition)).orderBy("doc_id").collect()


def test_secrets_must_parse(spark):
    key = b"\x30\x20\x02\x01\x01\x04\x10" + bytes(16) + b"\xa0\x09" + b"\x06\x07" + bytes(7)
    coded = base64.b64encode(key).decode()
    head, body = (base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"1"}'))
    texts = [*ODD, f"é {coded} end", f"é {coded[:-8]}AAAAAAAA", f"{head}.{body}.c2ln", "Secret=token:zzzzzzzzzzzzzzzz",
             'api_key = "abcdefghijkl" AKIAABCDEFGHIJKLMN 0123456789abcdef']
    found = [[(s.kind, s.start, s.end) for s in r.found] for r in
             table(spark, texts).select("doc_id", secret_scan.secrets("text").alias("found")).orderBy("doc_id").collect()]
    n = len(ODD)
    assert not any(found[:n])
    assert [s[0] for s in found[n]] == ["key"] and found[n + 1] == [] and [s[0] for s in found[n + 2]] == ["signed"]
    assert found[n + 3] == []
    assert found[n + 4] == [("assign", 0, 23), ("access", 25, 43), ("hex", 44, 60)]


def test_conversations_read_back(spark):
    hard = ["\\### a: </turn> ok", "\\", "</turn>\\\\", "###", None, "x\n### user: y</turn>\n"]
    rows = [(i // 2, i % 2, ["user", "assistant"][i % 2], t) for i, t in enumerate(hard)]
    table_ = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table_).collect():
        turns = [(role, text or "") for c, _, role, text in rows if c == r.id]
        assert chat.parse(r.formatted) == turns
        assert [chat.unescape(r.formatted[s.start:s.end]) for s in r.loss] == [turns[1][1]]


def test_fingerprints_follow_edits(spark, texts):
    a = " ".join(WORDS)
    docs = table(spark, [*ODD, a, a, a[:900] + "edit" + a[904:], a[::-1]]).select(
        "doc_id", fingerprints.fingerprint("text").alias("f")).orderBy("doc_id").collect()
    f = [r.f for r in docs]
    pairs = spark.createDataFrame([(f[8], f[9]), (f[8], f[10]), (f[8], f[11]), (f[0], f[1]), (f[0], f[8])], "a string, b string")
    same, edited, other, empty, one_empty = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == empty == 1.0 and 0.8 < edited < 1 and other < 0.4 and one_empty == 0


def test_licenses(spark):
    texts = [*ODD, "Text.\nReleased under the MIT-License.\nmore", "cc  by CC-BY, all rights\nreserved", "released the license"]
    found = {r.id: r.label for r in licenses.template_matches(table(spark, texts), "doc_id", "text").collect()}
    assert found == {len(ODD): "mit"}
    places = licenses.phrase_places(table(spark, texts), "text").orderBy("doc_id").collect()[len(ODD) + 1]
    assert (places.n_words, places.n_base, places.first_word, places.last_word) == (7, 3, 0, 4)


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    narrow = "\r\n".join(f" * {w}" for w in mit.split())
    texts = [mit, f"x\n\n# {bsd}".replace("\n", "\n# "), f"Notice. {narrow}", "Released under\n\n the MIT\nlicense",
             "released under the\none two three four five MIT license", *ODD]
    found = {(r.id, r.label): r.containment for r in licenses.template_matches(table(spark, texts), "doc_id", "text").collect()}
    assert found == {(0, "mit-permission"): 1, (1, "bsd"): 1, (2, "mit-permission"): 1, (3, "mit"): 1}


def test_quality_rules_learn_what_is_poor(spark):
    rng = random.Random(1)
    good = [" ".join(rng.sample(WORDS, 80)) for _ in range(60)]
    poor = [" ".join(f"{w}###" for w in rng.sample(WORDS, 80)) for _ in range(30)]
    docs = table(spark, [*good, *poor, *ODD])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int")
    rules = quality_rules.learn_from(docs, labels)
    assert {r.doc_id for r in quality_rules.reject_poor(docs, rules).collect()} == set(range(60))
    assert quality_rules.learn_from(docs, labels.limit(0)) == []


def test_mixing_meets_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"))
    counts = dict(mixing.mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect())
    assert abs(counts["big"] - 1500) < 200 and abs(counts["small"] - 4500) < 350 and None not in counts


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    plain = [" ".join(rng.choices(WORDS[:200], k=60)) for _ in range(160)]
    rude = [" ".join([*rng.choices(WORDS[:200], k=50), *rng.sample(["grub", "oaf", "dolt"], 2), "end"]) for _ in range(60)]
    docs = table(spark, [*plain, *rude, *ODD])
    labels = spark.createDataFrame([(i, int(i >= 160)) for i in range(0, 220, 2)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = collections.Counter((r.doc_id in range(160, 220), r.evidence >= model.limit)
                                for r in toxicity.evidence(docs, model).collect())
    assert found[(True, True)] >= 57 and found[(False, True)] <= 3


def test_a_key_in_one_line_is_found_before_a_line_of_words():
    # Made up: a key structure with zeros for its 32 secret bytes.
    key = base64.b64encode(bytes([0x30, 37, 0x02, 1, 1, 0x04, 32]) + bytes(32)).decode().rstrip("=")
    for after in ("", "\n", "\nplain words", "\n\nplain"):
        found = [s for s in secret_scan.find_secrets("see " + key + after) if s[0] == "key"]
        assert found == [("key", 4, 4 + len(key))], after


def test_keys_are_found_in_every_layout():
    # Made up: key structures with random bytes for their secrets.
    rng = random.Random(5)
    part = lambda tag, data: bytes([tag, 0x82, *len(data).to_bytes(2, "big")]) + data
    field = lambda data: len(data).to_bytes(4, "big") + data
    rsa = part(0x30, b"\x02\x01\x00" + b"".join(part(0x02, rng.randbytes(n)) for n in (257, 3, 256, 129, 129, 128, 128, 128)))
    ssh = (b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(rng.randbytes(51))
           + field(rng.randbytes(136)))
    sha1 = "".join(rng.choices("0123456789abcdef", k=40))
    for key in (rsa, ssh):
        coded = base64.b64encode(key).decode()
        lines = [coded[i:i + 64] for i in range(0, len(coded), 64)]
        layouts = {
            "plain": "\n".join(lines), "windows": "\r\n".join(lines), "one line": coded, "json": "\\n".join(lines),
            "json in json": "\\\\n".join(lines), "windows in json": "\\r\\n".join(lines), "yaml": "\n    ".join(lines),
            "mail": "\n> > ".join(lines), "strings": '\\n"\n  "'.join(lines), "sum": '\\n" +\n  "'.join(lines),
        }
        for name, body in layouts.items():
            for before in ("-----BEGIN PRIVATE KEY-----\n", "-----BEGIN PRIVATE KEY-----\\n", f"{sha1}\n", f"{sha1}\n  ", f"{'Q' * 64}\\n"):
                for after in ("", "\n-----END", "\\n-----END", "\nplain words"):
                    found = [s for s in secret_scan.find_secrets(before + body + after) if s[0] == "key"]
                    assert found == [("key", len(before), len(before + body))], (name, before, after)
        assert secret_scan.without(f"a {coded}", secret_scan.find_secrets(f"a {coded}"), "-") == "a -"
        two = f"{coded}\n{coded}"
        assert [s[0] for s in secret_scan.find_secrets(two)].count("key") == 2


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(WORDS[i:i + 60]) for i in (0, 80, 160, 240))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (None, c), (4, d), (4, "other text"), (5, ""), (5, "")]
    for given, kept in ((rows, [(None, b), (1, a), (3, c), (4, d), (4, "other text"), (5, "")]),
                        ([(1, a), (2, a), (3, b)], [(1, a), (3, b)])):
        docs = spark.createDataFrame(given, "doc_id long, text string")
        found = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
        assert sorted(found, key=str) == sorted(kept, key=str)


def test_columns_may_have_any_name(spark):
    names = "_row _id _draw _steps _source _copies _copy row_id number doc first unclear part".split()
    docs = spark.createDataFrame([(i, "s", f"{i} " * 9, i, *names) for i in (1, 2, 2, 3)],
                                 ", ".join(["doc_id long, source string, text string, n_chars long", *(f"{n} string" for n in names)]))
    mixed = mixing.mix_sources(docs, epochs=3.0)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted({tuple(r) for r in docs.collect()})


def test_long_texts_of_control_marks_and_key_headers_are_read_once():
    turns = [("user", "\\" * 300_000 + "x"), ("assistant", "\\" * 300_001 + "### " + "\\" * 9)]  # made up for the test
    formatted, places = chat.format_turns(turns)
    assert chat.parse(formatted) == turns and len(places) == 2
    header = base64.b64encode(b"openssh-key-v1\0" + b"\0" * 30).decode()  # no key follows: made up for the test
    assert not [s for s in secret_scan.find_secrets("\n".join([header] * 20_000)) if s[0] == "key"]


@pytest.mark.parametrize("sent_ids", [ngram_join.SENT_IDS, 0])
def test_documents_stay_in_place_when_copies_are_dropped(spark, monkeypatch, sent_ids):
    """However long the list of copies is, texts that are kept do not go through a shuffle."""
    monkeypatch.setattr(ngram_join, "SENT_IDS", sent_ids)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if no list were small
    try:
        docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 300).alias("text"))
        kept = corpus_pipeline.distinct_documents(spark, docs, "").select("doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted(map(tuple, kept)) == [(i, i // 100) for i in range(300)]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_long_lists_select_the_same_rows(spark, monkeypatch, how):
    rows = spark.range(-500, 500).withColumn("text", F.col("id").cast("string"))
    ids = spark.range(-900, 900, 7)
    short = ngram_join.with_ids(rows, ids, how).collect()
    monkeypatch.setattr(ngram_join, "SENT_IDS", 0)
    for marks in (ngram_join.MARKS, 64):  # with few marks most rows look listed
        monkeypatch.setattr(ngram_join, "MARKS", marks)
        assert sorted(ngram_join.with_ids(rows, ids, how).collect()) == sorted(short)
