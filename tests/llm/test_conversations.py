import hashlib
import random

import pytest

from outlay.llm import conversation_trie

SCHEMA = "id long, n long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, more=()):
    """The trie by listing every opening of every conversation."""
    paths = {key: [] for key in more}
    for key, place, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        paths.setdefault(key, []).append((role or "", text or ""))
    members = {}
    for key, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(key)
    rows = set()
    for node, keys in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(key) for key in sorted(keys) if len(paths[key]) == len(node))
        rows.add((
            min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(len(o) == len(other) + 1 and o[: len(other)] == other for o in below) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def found(spark, turns, more=(), block=100_000):
    # Made-up chat turns; the column named like a result must not disturb it.
    table = spark.createDataFrame([(*turn, "x") for turn in turns], SCHEMA)
    ids = spark.createDataFrame([(key,) for key in more], "id long") if more else None
    rows = conversation_trie.prefix_trie(table, "id", "n", "role", "text", ids, block).select(COLUMNS).collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("block", [1, 7, 100_000])
def test_every_opening_equals_a_plain_listing(spark, block):
    draw = random.Random(block)
    texts = ["", None, "é", "yes", "no", "a longer answer"]
    turns = [(key, place, draw.choice(["user", None]), draw.choice(texts[: 2 + key % 5])) for key in range(120) for place in range(draw.randrange(5))]
    turns += [(key, place, "user", "the same") for key in range(200, 260) for place in (1, 2)] + [(9000, None, "user", "first"), (9000, 0, "user", "yes")]
    assert found(spark, turns, range(130), block) == plain_trie(turns, range(130))


def test_odd_conversations(spark):
    long = [(5, place, "user", "word " * 50_000 if place == 3 else "x") for place in range(400)]
    assert found(spark, long) == plain_trie(long)
    assert found(spark, []) == set()
    assert found(spark, [], [4, 3]) == plain_trie([], [3, 4])
    assert {row[:5] for row in found(spark, [(None, 1, "user", "a"), (2, 1, "user", "a")])} == {(2, 0, None, 2, 1), (2, 1, 2, 2, 0)}
    repeated = found(spark, [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a")])
    assert repeated == found(spark, [(1, 1, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "a")]) and len(repeated) == 4
