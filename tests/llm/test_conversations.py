"""The prefix trie of conversations against a brute-force trie, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

from fieldops.llm.conversations import end_digests, gather_turns, prefix_trie

TURNS = [("user", "hi"), ("user", "what now  \n then"), ("bot", "é x"), (None, "hi"), ("bot", None), ("", ""), ("bot", "a b c")]


def _expected(conversations):
    members, kids, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        path = [tuple((r or "", t or "") for r, t in (turns or [])[:d]) for d in range(len(turns or []) + 1)]
        for p in path:
            members[p].add(c)
        for p, q in zip(path, path[1:]):
            kids[p].add(q)
        ends[path[-1]].append(c)

    def below(p):
        return [p] + [x for q in kids[p] for x in below(q)]

    rows = set()
    for p, m in members.items():
        tree = below(p)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode().split()) for q in tree if q)
        end = hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if ends[p] else None
        rows.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(kids[p]),
                  sum(not kids[q] for q in tree), saved, end))
    return rows


def _found(conversations):
    trie = prefix_trie(conversations)
    rows = trie.nodes.join(end_digests(trie.ends), "node", "left").drop("node").collect()
    return [tuple(r) for r in rows]


def test_trie_matches_brute_force(spark):
    rng = random.Random(3)
    made = {i: [rng.choice(TURNS) for _ in range(rng.randint(0, 4))] for i in range(200)}
    made |= {i: made[7] for i in range(200, 2500)}  # one conversation that most others repeat
    made |= {-5: None, 5000: [("user", "x " * 50_000)] + [("bot", "y")] * 300}
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in made.items()],
                               "conv_id long, turns array<struct<role: string, text: string>>, node string, depth int")
    got = _found(df.repartition(5))
    want = _expected(made)
    assert len(got) == len(want) and set(got) == want


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, "a", "first"), (1, 2, "a", None), (1, 2, "a", None), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(df).collect()}
    assert got == {1: [("a", "first"), ("a", ""), ("a", ""), ("b", "late")], 2: [("", "")]}


def test_no_conversations_give_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert _found(gather_turns(df)) == []
