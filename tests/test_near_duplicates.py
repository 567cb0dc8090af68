"""Near-copy grouping against an exhaustive pairwise comparison.

The texts are made up for the test: random word sequences, near copies with
a word or two changed, exact copies differing only in case and spacing, and
unrelated texts.
"""

import random

from pyspark.sql import functions as F

from tarmac.operators.components import connected_components
from tarmac.operators.near_duplicates import near_duplicate_groups

VOCAB = [f"w{i}" for i in range(400)]


def made_up_texts(seed=3):
    rng = random.Random(seed)
    docs = []
    next_id = 1
    for _ in range(25):
        base = [rng.choice(VOCAB) for _ in range(rng.randint(40, 70))]
        docs.append((next_id, " ".join(base)))
        next_id += 1
        for _ in range(rng.randint(0, 3)):
            near = list(base)
            for _ in range(rng.randint(1, 2)):
                near[rng.randrange(len(near))] = rng.choice(VOCAB)
            docs.append((next_id, " ".join(near)))
            next_id += 1
        if rng.random() < 0.4:
            docs.append((next_id, "  " + " ".join(base).upper().replace(" ", " \t ") + "\n"))
            next_id += 1
    docs += [(next_id, None), (next_id + 1, ""), (next_id + 2, "two words"), (next_id + 3, "two words")]
    return docs


def shingles(text, k=3):
    ws = text.split(" ")
    if len(ws) < k:
        return {text}
    return {" ".join(ws[i:i + k]) for i in range(len(ws) - k + 1)}


def brute_force_groups(docs, threshold=0.8):
    norm = {i: " ".join(t.split()).lower() for i, t in docs if t is not None and t.split()}
    texts = sorted(set(norm.values()))
    parent = {t: t for t in texts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sets = {t: shingles(t) for t in texts}
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            sa, sb = sets[texts[a]], sets[texts[b]]
            if len(sa & sb) / len(sa | sb) >= threshold:
                parent[find(texts[a])] = find(texts[b])
    members = {}
    for i, t in norm.items():
        members.setdefault(find(t), []).append(i)
    out = {}
    for root, ids in members.items():
        n_texts = len({norm[i] for i in ids})
        if n_texts >= 2:
            for i in ids:
                out[i] = (min(ids), len(ids), n_texts)
    return out


def test_groups_match_exhaustive_comparison(spark):
    docs = made_up_texts()
    df = spark.createDataFrame(docs, "id long, text string")
    got = {r["id"]: (r["group_id"], r["n_members"], r["n_texts"])
           for r in near_duplicate_groups(df, "id", "text").collect()}
    want = brute_force_groups(docs)
    assert want, "the made-up corpus should contain near copies"
    assert got == want


def test_near_copies_among_texts_of_one_template_match_exhaustive_comparison(spark):
    rng = random.Random(11)
    template = [f"t{i}" for i in range(45)]
    docs = []
    for _ in range(330):
        text = template + [f"v{rng.randrange(5000)}" for _ in range(22)]
        docs.append(text)
        if rng.random() < 0.3:
            near = list(text)
            near[rng.randrange(45, len(near))] = "changed"
            docs.append(near)
    rng.shuffle(docs)
    docs = [(i, " ".join(words)) for i, words in enumerate(docs)]
    got = {r["id"]: (r["group_id"], r["n_members"], r["n_texts"])
           for r in near_duplicate_groups(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()}
    want = brute_force_groups(docs)
    assert len(want) > 150
    assert got == want


def test_near_copies_whose_rare_shingles_are_common_match_exhaustive_comparison(spark):
    # Made-up forms: every field holds one of a few phrases, so that many texts share each of them.
    rng = random.Random(12)

    def filled(field):
        choice = rng.randrange(25)
        return [f"a{field}", f"b{field}", *(f"p{field}-{choice}-{i}" for i in range(5))]

    forms = []
    for _ in range(260):
        form = [filled(field) for field in range(5)]
        forms.append(form)
        if rng.random() < 0.3:
            at = rng.randrange(5)
            forms.append([*form[:at], filled(at), *form[at + 1:]])
    rng.shuffle(forms)
    template = [f"t{i}" for i in range(67)]
    docs = [(i, " ".join([*template, *(w for field in form for w in field)])) for i, form in enumerate(forms)]
    got = {r["id"]: (r["group_id"], r["n_members"], r["n_texts"])
           for r in near_duplicate_groups(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()}
    want = brute_force_groups(docs)
    assert len(want) > 100
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(1000, 1001), (1002, 1001), (2000, 2500)]
    df = spark.createDataFrame(edges, "src long, dst long")
    labels = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert {n: labels[n] for n in range(1, 201)} == {n: 1 for n in range(1, 201)}
    assert labels[1000] == labels[1001] == labels[1002] == 1000
    assert labels[2000] == labels[2500] == 2000


def test_exact_copies_alone_are_not_near_copies(spark):
    # Made-up texts: two exact copies (after normalising) and one unrelated text.
    df = spark.createDataFrame([(1, "same words here again"), (2, "Same  words here AGAIN"),
                                (3, "something else entirely different")], "id long, text string")
    assert near_duplicate_groups(df, "id", "text").where(F.col("id") > 0).count() == 0
