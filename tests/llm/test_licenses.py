"""License notices against a plain search through all stretches of words.  All texts are made up for the tests."""

import random
import re
from math import ceil

from tarmac.llm import licenses


def plain_matches(text):
    """{label: containment} over every line with the words that follow it."""
    found = {}
    lines = (text or "").lower().split("\n")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)
    for label, template in licenses.TEMPLATES.items():
        words, length = set(template.split()), len(template.split())
        need = ceil(round(licenses.CONTAINMENT * len(words), 6))
        for i, line in enumerate(lines):
            own = split(line) + split("\n".join(lines[i + 1:]))[:length - 1]
            best = max((len(words & set(own[at:at + licenses.REACH * length])) for at in range(len(own))), default=0)
            if best >= need:
                found[label] = max(found.get(label, 0), best / len(words))
    return found


def test_notices_equal_a_search_through_all_stretches(spark):
    rng = random.Random(5)
    filler = lambda n: [rng.choice(["w", "the", "software", "x", "in", "é"]) for _ in range(n)]
    scattered = ["released in May", *filler(200), "under", *filler(200), "the professor at MIT", *filler(200), "driving license"]
    texts = [None, "", " \n", " ".join(scattered), "the\n" * 3000]
    for _ in range(150):
        words = rng.choice(list(licenses.TEMPLATES.values())).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words.pop(rng.randrange(len(words)))
        for _ in range(rng.choice([0, 3, 12, 40])):
            words.insert(rng.randrange(len(words) + 1), rng.choice(filler(1)))
        words = [*filler(rng.randint(0, 9)), *words, *filler(rng.randint(0, 9))]
        texts.append("".join(w.title() + rng.choice([" ", " ", " ", ", ", "\n"]) for w in words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {}
    for r in licenses.template_matches(docs, "doc_id", "text").collect():
        found.setdefault(r.id, {})[r.label] = r.containment
    assert found == {i: m for i, t in enumerate(texts) if (m := plain_matches(t))}
    assert 3 not in found and len(found) > 30
