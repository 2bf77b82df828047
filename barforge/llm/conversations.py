"""Shared beginnings of conversations, as a prefix trie.

A conversation becomes a path: one fixed-width key for each turn, in order.
Paths are sorted into ranges, and every range is built into a ternary search
tree over the numbers of its turns. Sorted paths go in by their median first,
which keeps the tree balanced. One pass from the newest node to the oldest then
adds up members, leaves and savings. Only nodes on the first and last path of a
range can go on in another one; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.tables import staged, text_or_empty

#: Bytes of a turn's key: half a SHA-256 of role and text, and the text's length.
TURN = 20
#: About so many turns make one range, which one task holds as a tree.
RANGE_TURNS = 200_000
_NODE = (
    "shard int, key binary, parent_key binary, depth long, first long, parent_first long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first_path binary, last_path binary"
)
_NO_MEMBER = hashlib.sha256().hexdigest()


def turn_key(role: str, text: str) -> Column:
    """Key of a turn in hexadecimal: equal for equal role and text; null counts as empty."""
    role, text = text_or_empty(role), text_or_empty(text)
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(content, 1, 32), F.lpad(F.hex(F.char_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its number and its ``path``, the keys of its turns.

    Turns go by ``turn``, those without one first and equal ones by their
    content. Rows without a conversation belong to none and are left out. A
    conversation's keys, 20 bytes a turn, stand in one row; its texts don't.
    """
    step = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), turn_key(role, text).alias("key"))
    steps = turns.where(F.col(conversation).isNotNull()).select(conversation, step.alias("_step"))
    in_order = F.array_sort(F.collect_list("_step"))["key"]
    return steps.groupBy(conversation).agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _members(paths: DataFrame, conversation: str) -> DataFrame:
    """Conversations of each path, listed in blocks of 4,096 numbers, so that no row holds all of many copies."""
    ids = F.array_sort(F.collect_set(conversation))
    blocks = paths.groupBy("path", F.shiftright(conversation, 12).alias("block")).agg(ids.alias("ids"))
    return blocks.select(
        "path", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
        F.size("ids").cast("long").alias("n"), F.array_min("ids").alias("first"),
    )


def _prefix_keys(path: bytes) -> Iterator[bytes]:
    """A key for each beginning of a path, from the empty one on."""
    digest = hashlib.blake2b(digest_size=16)
    yield digest.digest()
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN])
        yield digest.digest()


class SearchTree:
    """A ternary search tree of paths. Node 0 is the empty beginning; links to it mean "none"."""

    def __init__(self, paths: list[bytes]):
        self.paths = paths
        turns = sorted({path[at : at + TURN] for path in paths for at in range(0, len(path), TURN)})
        self.numbers = {turn: number for number, turn in enumerate(turns)}
        self.chars = [int.from_bytes(turn[16:]) for turn in turns]
        self.turn, self.before, self.after, self.next, self.parent = [-1], [0], [0], [0], [0]
        self.ends = [0] * len(paths)
        waiting = [(0, len(paths))]
        while waiting:
            low, high = waiting.pop()
            if low < high:
                median = (low + high) // 2
                self.ends[median] = self._insert(paths[median])
                waiting += [(low, median), (median + 1, high)]

    def _insert(self, path: bytes) -> int:
        """Add a path; returns the node that it ends at."""
        at = 0
        for start in range(0, len(path), TURN):
            number = self.numbers[path[start : start + TURN]]
            links, holder, node = self.next, at, self.next[at]
            while node and self.turn[node] != number:
                links = self.before if number < self.turn[node] else self.after
                holder, node = node, links[node]
            if not node:
                node = links[holder] = len(self.turn)
                for column, value in ((self.turn, number), (self.before, 0), (self.after, 0), (self.next, 0), (self.parent, at)):
                    column.append(value)
            at = node
        return at

    def totals(self, counts: list[int], firsts: list[int]) -> tuple[list, ...]:
        """Members, least member, children, leaves and savings below each node, and its depth."""
        size = len(self.turn)
        members, least, children, leaves, saved, depth = ([0] * size for _ in range(6))
        least = [None] * size
        for node, count, first in zip(self.ends, counts, firsts):
            members[node], least[node] = count, first
        for node in range(size - 1, 0, -1):  # every node is newer than the one it continues
            up = self.parent[node]
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * self.chars[self.turn[node]]
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        leaves[0] = leaves[0] or 1
        for node in range(1, size):
            depth[node] = depth[self.parent[node]] + 1
        return members, least, children, leaves, saved, depth


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted paths; those on its first or last path have a key."""
    paths, counts, firsts, hashes = [], [], [], []
    for batch in batches:
        for path, ids, n, first in zip(*(column.to_pylist() for column in batch.columns)):
            if paths and paths[-1] == path:
                hashes[-1].update(b"," + ids.encode())
                counts[-1] += n
            else:
                paths.append(path)
                counts.append(n)
                firsts.append(first)
                hashes.append(hashlib.sha256(ids.encode()))
    if not paths:
        return
    tree = SearchTree(paths)
    members, least, children, leaves, saved, depth = tree.totals(counts, firsts)
    ends = dict(zip(tree.ends, (h.hexdigest() for h in hashes)))
    keys = {}
    for path, node in ((paths[0], tree.ends[0]), (paths[-1], tree.ends[-1])):
        for key in reversed(list(_prefix_keys(path))):
            keys[node] = key
            node = tree.parent[node]
    size, shard = len(members), TaskContext.get().partitionId()
    for start in range(0, size, 20_000):
        nodes = range(start, min(start + 20_000, size))
        columns = [
            [shard] * len(nodes),
            [keys.get(i) for i in nodes],
            [keys.get(tree.parent[i]) if i else None for i in nodes],
            *([depth[i] for i in nodes], [least[i] for i in nodes]),
            [least[tree.parent[i]] if i else None for i in nodes],
            *([column[i] for i in nodes] for column in (members, children, leaves, saved)),
            [ends.get(i) for i in nodes],
            [None if i else paths[0] for i in nodes],
            [None if i else paths[-1] for i in nodes],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[f.split()[1]] for f in _NODE.split(", ")]


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to nodes that two neighbouring ranges both count, from the paths where they meet."""
    for batch in batches:
        rows = []
        for last, first in zip(*(column.to_pylist() for column in batch.columns)):
            shared = 0
            while shared < min(len(last), len(first)) and last[shared : shared + TURN] == first[shared : shared + TURN]:
                shared += TURN
            keys, saved = list(_prefix_keys(last[:shared])), 0
            for depth in range(len(keys) - 1, -1, -1):
                # Members less one were counted on both sides: one text too few is saved.
                saved += int.from_bytes(last[depth * TURN - 4 : depth * TURN]) if depth else 0
                rows.append((keys[depth], -int(depth * TURN < shared), -int(len(last) == shared), saved))
        names = ["key", "n_children", "n_leaves", "saved_tokens"]
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def prefix_trie(paths: DataFrame, conversation: str) -> DataFrame:
    """One row per distinct beginning of the paths, the empty one included.

    A node is named by the smallest number of its members, the conversations
    that begin with it, and by its ``depth`` in turns. ``n_children`` and
    ``n_leaves`` count nodes right below it and childless ones in its subtree.
    ``saved_tokens`` is the text, in characters, that storing each turn of the
    subtree once would save. ``ends_sha256`` hashes the numbers, ascending and
    joined by commas, of members that end there. Repeated rows count once; no
    rows give no nodes.
    """
    parent = f"parent_{conversation}"
    members = staged(_members(paths, conversation), "trie_paths")
    turns = members.agg(F.sum(F.length("path") / TURN + 1)).first()[0] or 0
    ranges = members.repartitionByRange(int(turns // RANGE_TURNS) + 1, "path").sortWithinPartitions("path", "block")
    nodes = staged(ranges.select("path", "ids", "n", "first").mapInArrow(_range_nodes, _NODE), "trie_nodes")

    on_border = nodes.where("key is not null")
    by_range = Window.orderBy("shard")  # one row for each range
    meeting = nodes.where("depth = 0").select(F.lag("last_path").over(by_range).alias("last"), F.col("first_path").alias("first"))
    twice = meeting.where("last is not null").mapInArrow(
        _counted_twice, "key binary, n_children long, n_leaves long, saved_tokens long"
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = on_border.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.min("first").alias("first"), F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = staged(merged, "trie_border")
    first_of = merged.select(F.col("key").alias("parent_key"), F.col("first").alias("_first"))
    # Each range gets the merged nodes that it touches: no node's children meet in one task.
    in_range = on_border.select("shard", F.col("key").alias("parent_key")).join(first_of, "parent_key")
    inner = nodes.where("key is null").join(in_range, ["shard", "parent_key"], "left").withColumn(
        "_first", F.coalesce("_first", "parent_first")
    )
    columns = [
        F.col("first").alias(conversation), "depth", F.col("_first").alias(parent), *sums,
        F.coalesce("ends_sha256", F.lit(_NO_MEMBER)).alias("ends_sha256"),
    ]
    return inner.select(columns).union(merged.join(first_of, "parent_key", "left").select(columns))
