"""The trie of conversations, against a plain count of every beginning. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from claimbench.llm import prefix_trie


def plain_trie(conversations):
    members, ends, nodes = defaultdict(set), defaultdict(set), {}
    for c, turns in conversations.items():
        ends[tuple(turns)].add(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    for beginning in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[beginning]]
        # Only characters 9 to 13 and 32 part words.
        words = len(beginning[-1][1].encode().split()) if beginning else 0
        n = len(members[beginning])
        digest = hashlib.sha256(",".join(map(str, sorted(ends[beginning]))).encode()).hexdigest()
        parent = min(members[beginning[:-1]]) if beginning else None
        nodes[beginning] = (min(members[beginning]), len(beginning), parent, n, len(below), sum(b[5] for b in below) or 1, (n - 1) * words + sum(b[6] for b in below), digest)
    return list(nodes.values())


def made_up_chats(seed, n):
    rng = random.Random(seed)
    says = ["hi there", "", "what  is\x0bit", "a b c", "ok"]
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(says[: rng.randint(1, 5)])) for _ in range(rng.choice([0, 1, 2, 3, 8]))] for c in range(-3, n)}
    return chats | {n + i: chats[0] + [("user", "ok")] * i for i in range(5)} | {n + 9: [("user", "long")] * 300, n + 10: [("user", "long")] * 299}


@pytest.mark.parametrize("part_bytes", [64, 4 << 20])
def test_every_beginning(spark, tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(prefix_trie, "PART_BYTES", part_bytes)
    chats = made_up_chats(part_bytes, 120)
    rows = [(c, turn, role or None, text or None, "x", 1) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    # A null number comes first, and a turn of no conversation doesn't count.
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "lost", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string, part int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, str(tmp_path / "out"), ids).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_trie(chats)))


def test_no_conversations(spark, tmp_path):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), str(tmp_path / "out")).collect() == []


def test_one_silent_conversation(spark, tmp_path):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(turns, str(tmp_path / "out"), spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
