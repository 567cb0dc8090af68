"""Text probabilities: counts against plain Python, the network against its own definition and on held-out texts."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_model as lm
from tarmac.llm import recurrent_network as net

ODD = [None, "", " \n ", "One", "one", "\x0bÉ\xa0x  y\t", "the end " * 2000]


@pytest.fixture(scope="module")
def texts():
    """Every text keeps to the words of one of two made-up languages, in a fixed order."""
    rng = random.Random(6)
    out = [*ODD]
    for _ in range(400):
        language, at = rng.choice("ab"), rng.randrange(40)
        out.append(" ".join(f"{language}{(at + i) % 40}" for i in range(rng.randint(5, 60))))
    return out + [f"only here {i}" for i in range(20)]


@pytest.mark.parametrize("dictionary", [200_000, 30])
def test_counts_equal_plain_python_and_the_network_learns(spark, texts, dictionary, monkeypatch):
    monkeypatch.setattr(lm, "DICTIONARY", dictionary)
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, word string")
    found = {r.id: r for r in lm.language_scores(docs, F.col("doc_id") % 4 != 1).collect()}
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = collections.Counter(w for i, words in enumerate(split) if i % 4 != 1 for w in words)
    tokens = counts.total()
    for i, words in enumerate(split):
        want = sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), tokens)
        assert found[i].base_score == pytest.approx(want)
    held_out = [r for i, r in found.items() if i % 4 == 1]
    assert len(found) == len(texts) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_of_all_next_words_sum_to_one():
    network = net.new_network(np.arange(50), 7)
    net.train(network, np.tile(np.array([3, 8, 1, 0, 2000]), 300))
    out, _ = net.states(network, np.array([[0], [3], [8]]), np.zeros((net.STATE, 1), np.float32))
    each = np.append(np.arange(net.FREQUENT), 5000)
    following = net.predict(network, np.repeat(out[-1], len(each), 1), each)
    assert np.exp(following).sum() == pytest.approx(1, abs=1e-4)


def test_a_text_scores_the_same_in_any_company():
    rng = np.random.default_rng(2)
    network = net.new_network(np.arange(900), 100)
    parts = [np.append(rng.integers(1, 3000, n), 0) for n in (0, 3, 700, 15, 16, 17)]
    together = net.log_probabilities(network, np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
    alone = [net.log_probabilities(network, p, np.array([0, len(p)]))[0] for p in parts]
    assert together == pytest.approx(np.array(alone), rel=1e-4)


@pytest.mark.parametrize("name", ["embedding", "input", "inner", "class", "word"])
def test_gradients_equal_differences(name):
    rng = np.random.default_rng(4)
    network = {k: v.astype(np.float64) for k, v in net.new_network(np.arange(1, 1000), 900).items()}
    for key in ("class", "word"):
        network[key] += rng.normal(0, 0.3, network[key].shape)
    inputs, target = rng.integers(0, 5, (4, 3)), rng.integers(0, 70, 12)

    def loss():
        out, _ = net.states(network, inputs, np.full((net.STATE, 3), 0.5))
        return -net.predict(network, out.transpose(1, 0, 2).reshape(net.STATE, -1), target).mean()

    learn: dict = {}
    out, kept = net.states(network, inputs, np.full((net.STATE, 3), 0.5))
    net.predict(network, out.transpose(1, 0, 2).reshape(net.STATE, -1), target, learn)
    from_output = learn.pop("state").reshape(net.STATE, 4, 3).transpose(1, 0, 2)
    rows = net.go_back(network, from_output, kept, learn).reshape(net.EMBEDDING, -1)
    learn["embedding"] = np.stack([np.bincount(inputs.ravel(), row, network["embedding"].shape[1]) for row in rows])
    for place in np.argsort(-np.abs(learn[name]), axis=None)[[0, 3, 9]]:
        at, step = np.unravel_index(place, learn[name].shape), 0.01
        network[name][at] += step
        up = loss()
        network[name][at] -= 2 * step
        down = loss()
        network[name][at] += step
        assert (up - down) / (2 * step) == pytest.approx(learn[name][at], rel=0.02, abs=1e-5)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.language_scores(empty, F.lit(True)).collect() == []
    nothing_learnt = lm.language_scores(spark.createDataFrame([(1, "a b")], empty.schema), F.lit(False)).first()
    assert (nothing_learnt.n_tokens, nothing_learnt.n_known, nothing_learnt.base_score) == (3, 0, 0)
