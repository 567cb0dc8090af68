"""The trie of conversation beginnings against plain Python.  All chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from tarmac.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(convs):
    """{sequence: (conv_id, parent's conv_id, n_convs, n_children, n_leaves, saved_bytes, ids that end there)}"""
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = {}
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = lambda n: [m for m in members if m and m[:-1] == n]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        out[node] = (ids[0], members[node[:-1]][0] if node else None, len(ids), len(children(node)),
                     sum(not children(n) for n in under), saved, [c for c in ids if len(convs[c]) == len(node)])
    return out


@pytest.mark.parametrize("width", [2, 8])
def test_trie_equals_plain_python(spark, width):
    rng = random.Random(1)
    convs = {5: [], 7: [("user", "é")] * 9, 8: [("user", "é")] * 6}
    for conv_id in range(10, 70):
        convs[conv_id] = [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "hello there"])) for _ in range(rng.randint(1, 7))]
    rows = [(c, i or None, role, text or None, "clash") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "no conversation", "clash")]
    members = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    digests = trie.turn_digests(spark.createDataFrame(rows, TURNS), members)
    nodes = trie.conversation_trie(digests, width).join(trie.id_list_digests(trie.last_nodes(digests, width)), "node", "left").collect()
    none = hashlib.sha256().hexdigest()
    found = sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                    r.saved_bytes, r.ends_sha256 or none) for r in nodes)
    assert found == sorted((len(n), c, -1 if p is None else p, *more, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
                           for n, (c, p, *more, ends) in plain_trie(convs).items())


def test_repeated_rows_are_repeated_turns(spark):
    digests = trie.turn_digests(spark.createDataFrame([(1, 0, "user", "a", "")] * 2 + [(2, 0, "user", "a", "")], TURNS))
    assert sorted((r.depth, r.n_convs) for r in trie.conversation_trie(digests).collect()) == [(0, 2), (1, 2), (2, 1)]


def test_many_ids_stream_through_one_digest(spark):
    ids = spark.range(3, 20_003).selectExpr("id AS conv_id", "'n' AS node")
    want = hashlib.sha256(",".join(map(str, range(3, 20_003))).encode()).hexdigest()
    assert [tuple(r) for r in trie.id_list_digests(ids).collect()] == [("n", want)]


def test_no_conversations_give_no_nodes(spark):
    digests = trie.turn_digests(spark.createDataFrame([], TURNS))
    assert trie.conversation_trie(digests).collect() == [] == trie.id_list_digests(trie.last_nodes(digests)).collect()
