"""The tree of shared starts against a plain one. All conversations are made up for the tests."""

import hashlib
import random

import pytest

from paddock.llm import burst_trie


def plain_tree(conversations):
    """Nodes by a walk over all starts; ``conversations`` maps ids to lists of (role, text)."""
    members, ends = {}, {}
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(key)
        ends.setdefault(turns, []).append(key)
    out = set()
    for start, ids in members.items():
        below = [x for x in members if x[:len(start)] == start]
        out.add((ids[0], len(start), members[start[:-1]][0] if start else None, len(ids),
                 sum(len(x) == len(start) + 1 for x in below),
                 sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below),
                 sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                 hashlib.sha256(",".join(map(str, ends.get(start, []))).encode()).hexdigest()))
    return out


def rows_of(conversations):
    rows = [(key, i, role, text) for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("room", [1, 300, 1 << 20])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, room):
    """With little room all containers burst, down to single paths."""
    monkeypatch.setattr(burst_trie, "CONTAINER_BYTES", room)
    pick = random.Random(room)
    conversations = {i: [("user", "hallo é"), ("bot", "a long shared start")] * 3 + [(pick.choice("ab"), pick.choice(["", "x", "yy"])) for _ in range(i % 5)]
                     for i in range(1, 60)}
    conversations |= {i: [("user", "ba"), ("", "c")] for i in range(100, 130)} | {200: [("use", "rba")], 201: [("user", "ba")]}
    turns = spark.createDataFrame(rows_of(conversations), "conv_id long, turn long, role string, text string")
    got = [tuple(x) for x in burst_trie.prefix_tree(burst_trie.turn_paths(turns)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_tree(conversations)


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, None, None, "first"), (1, 0, "a", None), (2, 5, "", "first"), (2, 6, "a", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = {x.conv_id: bytes(x.path) for x in burst_trie.turn_paths(turns).collect()}
    assert paths[1] == paths[2] and len(paths[1]) == 2 * burst_trie.TURN


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, b""), (10, b"")], "conv_id long, path binary")
    root = burst_trie.prefix_tree(paths).collect()
    assert [tuple(x) for x in root] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]


def test_many_copies_are_joined_in_numeric_order(spark, monkeypatch):
    monkeypatch.setattr(burst_trie, "IDS", 7)
    paths = spark.range(995, 1100).selectExpr("id as conv_id", "cast(repeat('x', 16) as binary) as path")
    leaf = burst_trie.prefix_tree(paths).where("depth = 1").first()
    assert leaf.n_convs == 105
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, range(995, 1100))).encode()).hexdigest()


def test_no_conversations_and_other_columns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, path string, box int, n int")
    assert burst_trie.prefix_tree(burst_trie.turn_paths(empty)).count() == 0
