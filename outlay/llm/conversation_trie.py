"""Prefix trie of conversations: which openings they share, and what storing each once would save.

Turns become numbers through a dictionary, so a conversation is a path of
numbers.  Sorted by path, conversations are dealt into ranges, and every block
of a range builds its part of the trie as ternary search trees.  Only the
nodes on a block's first and last path can also occur in other blocks; these are
merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.session import stored

#: Conversation ids that travel in one row towards the hash of a node's ids.
TOGETHER = 500


def prefix_trie(
    turns: DataFrame, key: str, order: str, role: str, text: str, conversations: DataFrame | None = None, block: int = 100_000
) -> DataFrame:
    """One row per distinct opening (``role`` and ``text`` of the first ``depth`` turns), from the empty one on.

    ``conv_id`` is the smallest key among the ``n_convs`` conversations that start so, and ``parent_conv_id``
    that of the opening one turn shorter.  ``n_children`` counts the openings one turn longer, ``n_leaves``
    the longest ones below (or this one).  ``saved_tokens`` is what storing this opening's
    last turn and all turns below once instead of per conversation saves, in UTF-8 bytes.
    ``ends_sha256`` is the hash of the ascending comma-joined keys of conversations that end here.

    Turns are ordered by ``order`` (null first), those with the same place by a hash of their content; null roles and
    texts are empty.  ``conversations`` may list further keys, whose conversations
    have no turns.  Rows without a key form one conversation, counted last.  No conversations give no rows.
    A conversation's numbers must fit in one row, its texts need not.  A task builds the trie of about
    ``block`` turns and conversations at once, which bounds its memory.
    """
    paths = encoded_paths(turns, key, order, role, text, conversations)
    ranged = paths.repartitionByRange("path", F.asc_nulls_last("key")).sortWithinPartitions("path", F.asc_nulls_last("key"))
    kind = dict(paths.dtypes)["key"]
    found = stored(ranged.mapInArrow(partial(shard_trees, block=block), shard_schema(kind)), "conversation-trie")
    shared = stored(merged(found), "conversation-trie")
    inside = found.filter("what = 'node'")
    above = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv"))
    results = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = inside.filter("parent is not null").select("parent", *results).union(shared.filter("depth > 0").select("parent", *results))
    adopted = below.join(above, F.col("parent") == F.col("above")).withColumn("parent_conv_id", F.col("above_conv"))
    return reduce(DataFrame.union, (part.select(results) for part in (inside.filter("parent is null"), adopted, shared.filter("depth = 0"))))


def encoded_paths(turns: DataFrame, key: str, order: str, role: str, text: str, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's ``path`` of turn numbers and the ``sizes`` of these turns' texts.

    The dictionary knows a turn by the SHA-256 of its content, so texts are never shuffled.
    """
    who, said = (F.coalesce(turns[f"`{name}`"].cast("string"), F.lit("")) for name in (role, text))
    content = F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said)
    hashed = turns.select(
        turns[f"`{key}`"].alias("key"), turns[f"`{order}`"].alias("place"), F.unhex(F.sha2(content, 256)).alias("content"), F.octet_length(said).cast("long").alias("size")
    )
    hashed = stored(hashed, "turns")
    dictionary = stored(hashed.groupBy("content").agg(F.max("size").alias("size")).withColumn("number", F.monotonically_increasing_id()), "turns")
    turn = F.struct("place", "content", "number", "size")
    numbered = hashed.drop("size").join(dictionary, "content").select("key", turn.alias("turn"))
    if conversations is not None:
        numbered = numbered.union(conversations.select(conversations[f"`{key}`"], F.lit(None).cast(numbered.schema["turn"].dataType)))
    lists = numbered.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("key", F.col("turns.number").alias("path"), F.col("turns.size").alias("sizes"))


def shard_schema(kind: str) -> str:
    """Rows of :func:`shard_trees`: finished nodes, parts of shared ones, ids that end at those, and each block's edges."""
    return (
        f"what string, node binary, parent binary, conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, ids string, first array<long>, last array<long>, last_sizes array<long>"
    )


def shard_trees(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Build the trie of each block of conversations, which arrive sorted by path and key."""
    members: list[tuple] = []
    held, schema = 0, None
    for batch in batches:
        schema = schema or arrow_schema(batch.schema.field("key").type)
        for key, path, sizes in zip(*(batch.column(name).to_pylist() for name in ("key", "path", "sizes")), strict=True):
            members.append((path, sizes, key))
            held += len(path) + 1
            if held >= block:
                yield pa.RecordBatch.from_pylist(block_rows(members), schema)
                members, held = [], 0
    if members:
        yield pa.RecordBatch.from_pylist(block_rows(members), schema)


def arrow_schema(key: pa.DataType) -> pa.Schema:
    texts, numbers = pa.string(), pa.int64()
    kinds = {"what": texts, "node": pa.binary(), "parent": pa.binary(), "conv_id": key, "depth": numbers, "parent_conv_id": key}
    kinds |= dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), numbers) | {"ends_sha256": texts, "ids": texts}
    return pa.schema(kinds | dict.fromkeys(("first", "last", "last_sizes"), pa.list_(numbers)))


class Trees:
    """A trie whose children of each node form a binary search tree by turn number: a ternary search tree.

    Nodes are places in parallel lists; node 0 is the empty opening.  A parent always
    stands before its children, so going through the lists backwards sees children first.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.members: list[int] = [0]
        self.ends: dict[int, list] = {}

    def insert(self, path: list[int], sizes: list[int], keys: list) -> None:
        """Add the conversations ``keys``, which all follow ``path``."""
        at = 0
        self.members[0] += len(keys)
        for turn, size in zip(path, sizes, strict=True):
            at = self.child(at, turn, size)
            self.members[at] += len(keys)
        self.ends[at] = keys

    def child(self, parent: int, turn: int, size: int) -> int:
        """The child for ``turn``, which is added where it is missing."""
        link, place, at = self.below, parent, self.below[parent]
        while at and self.turn[at] != turn:
            link = self.low if turn < self.turn[at] else self.high
            place, at = at, link[at]
        if not at:
            at = link[place] = len(self.turn)
            for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.below, 0), (self.parent, parent), (self.size, size), (self.members, 0)):
                column.append(value)
            self.depth.append(self.depth[parent] + 1)
        return at


def medians_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of every stretch before its halves; search trees filled so are balanced."""
    stretches = [(0, count)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


def smaller(one: object, other: object) -> object:
    """The smaller key; a missing one counts as the largest."""
    return other if one is None else one if other is None else min(one, other)


def block_rows(members: list[tuple]) -> list[dict]:
    """The nodes of one block of sorted conversations, and what merging blocks needs."""
    paths: list[tuple] = []
    for path, sizes, key in members:
        if not paths or paths[-1][0] != path:
            paths.append((path, sizes, []))
        paths[-1][2].append(key)
    trees = Trees()
    for at in medians_first(len(paths)):
        trees.insert(*paths[at])

    count = len(trees.turn)
    children, leaves, saved, least = [0] * count, [0] * count, [0] * count, [None] * count
    for at in range(count - 1, -1, -1):
        if at in trees.ends:
            least[at] = smaller(least[at], trees.ends[at][0])
        leaves[at] = leaves[at] or 1
        saved[at] += (trees.members[at] - 1) * trees.size[at]
        if at:
            up = trees.parent[at]
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
            least[up] = smaller(least[up], least[at])

    shared = {}
    for path, sizes, _ in (paths[0], paths[-1]):
        at = 0
        for depth, name in enumerate(names(path)):
            at = trees.child(at, path[depth - 1], sizes[depth - 1]) if depth else 0
            shared[at] = name
    rows = []
    for at in range(count):
        up, ends = trees.parent[at], trees.ends.get(at, [])
        row = {"what": "node", "conv_id": least[at], "depth": trees.depth[at], "n_convs": trees.members[at], "n_children": children[at], "n_leaves": leaves[at], "saved_tokens": saved[at]}
        row |= {"parent": shared[up]} if up in shared else {"parent_conv_id": least[up]} if up >= 0 else {}
        if at in shared:
            row |= {"what": "part", "node": shared[at]}
            pieces = (ends[i : i + TOGETHER] for i in range(0, len(ends), TOGETHER))
            rows += ({"what": "ids", "node": shared[at], "conv_id": piece[0], "ids": joined(piece)} for piece in pieces)
        else:
            row["ends_sha256"] = hashlib.sha256(joined(ends).encode()).hexdigest()
        rows.append(row)
    return [*rows, {"what": "edge", "conv_id": members[0][2], "first": paths[0][0], "last": paths[-1][0], "last_sizes": paths[-1][1]}]


def joined(keys: list) -> str:
    return ",".join("" if key is None else str(key) for key in keys)


def names(path: list[int]) -> list[bytes]:
    """A name for every opening of a path, from the empty one on, that is the same in all blocks."""
    return list(accumulate(path, lambda name, turn: hashlib.sha256(name + turn.to_bytes(8, "big")).digest(), initial=b""))


def merged(found: DataFrame) -> DataFrame:
    """Whole nodes from the parts that several blocks hold, each with its ``node`` name and that of its ``parent``.

    Members add up.  What two neighbouring blocks both counted, the nodes on the path
    they share, is taken off again.
    """
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # One row per block.
    following = F.lead("first").over(Window.orderBy("first", F.asc_nulls_last("conv_id")))
    borders = found.filter("what = 'edge'").select("last", "last_sizes", following.alias("next")).filter("next is not null")
    twice = borders.mapInArrow(counted_twice, "node binary, n_children long, n_leaves long, saved_tokens long")
    no: Column = F.lit(None)
    own = found.filter("what = 'part'").select("node", "parent", "conv_id", "depth", *counts)
    less = twice.select("node", no.cast("binary"), no.cast(found.schema["conv_id"].dataType), no.cast("long"), F.lit(0).cast("long"), *counts[1:])
    whole = own.union(less).groupBy("node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(n).alias(n) for n in counts))
    ids = found.filter("what = 'ids'").select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", F.asc_nulls_last("conv_id"))
    hashes = ids.mapInArrow(hashed_ids, "ended binary, ends_sha256 string")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return whole.join(hashes, F.col("node") == F.col("ended"), "left").select(
        "node", "parent", "conv_id", "depth", no.cast(found.schema["conv_id"].dataType).alias("parent_conv_id"), *counts, F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the openings that a block's last path shares with the next block's first path."""
    schema = pa.schema({"node": pa.binary(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()})
    for batch in batches:
        for last, sizes, following in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            common = next((i for i, (a, b) in enumerate(zip(last, following, strict=False)) if a != b), min(len(last), len(following)))
            saved = list(accumulate(reversed(sizes[:common]), initial=0))[::-1]
            # A node's own last turn counts as well as those below it.
            saved = [saved[0], *saved[:-1]]
            ended = -int(common == len(last))
            rows = [
                {"node": name, "n_children": -int(depth < common), "n_leaves": ended, "saved_tokens": saved[depth]}
                for depth, name in enumerate(names(last[:common]))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose pieces arrive in order; only one piece is held at a time."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            state.update(ids.encode())
        yield hash_batch(done)
    if node is not None:
        yield hash_batch([(node, state.hexdigest())])


def hash_batch(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name for name, _ in done], pa.binary()), pa.array([text for _, text in done], pa.string())], ["ended", "ends_sha256"])
