"""The tree of all conversation beginnings, and what sharing them would save.

Conversations are sorted by their turns and divided into ranges, so one popular
beginning is spread over as many tasks as it needs. Each range is packed into a
double-array trie over dense turn numbers: the child of node s by turn c lies at
BASE[s] + c, where CHECK names s. Walking the conversations through it gives the
nodes of the range. Ranges that are neighbours share only nodes on the paths of
their first and last conversations; those are merged afterwards, and what they
count twice is taken off again along the paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.session import new_run_dir

# Turns that one trie holds.
SHARD_TURNS = 200_000
# Ids of equal conversations are listed by spans of this many ids.
ID_SPAN = 4096

_DIGITS = 32
_FREE, _ROOT = -1, -2
_NODE = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("key", pa.string()), ("parent_key", pa.string()), ("length", pa.int64())]
    + [("branch", pa.string()), ("shards", pa.int64())]
)
_NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key string, parent_key string, length long, branch string, shards long"
)
_NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie in two arrays, over sorted sequences of small numbers without repeats."""

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [_ROOT]
        # Slots in the order they were filled: parents come before their children.
        self.slots, self.parents, self.depths = [0], [0], [0]
        self._free = 1
        open_nodes = [(0, 0, len(sequences), 0)]
        while open_nodes:
            node, low, high, depth = open_nodes.pop()
            low += low < high and len(sequences[low]) == depth
            codes, edges = [], [low]
            for i in range(low, high):
                if not codes or sequences[i][depth] != codes[-1]:
                    codes.append(sequences[i][depth])
                    edges.append(i)
            edges = [*edges[1:], high]
            if not codes:
                continue
            slot = self.slots[node]
            self.base[slot] = self._place(codes)
            for code, a, b in zip(codes, edges, edges[1:]):
                child = self.base[slot] + code
                self.check[child] = slot
                self.slots.append(child)
                self.parents.append(node)
                self.depths.append(depth + 1)
                open_nodes.append((len(self.slots) - 1, a, b, depth + 1))

    def _place(self, codes: list[int]) -> int:
        """The first offset at which every code falls on a free slot."""
        while self._free < len(self.check) and self.check[self._free] != _FREE:
            self._free += 1
        at = self._free
        while any(at - codes[0] + c < len(self.check) and self.check[at - codes[0] + c] != _FREE for c in codes):
            at += 1
        missing = at + codes[-1] - codes[0] + 1 - len(self.check)
        self.check += [_FREE] * missing
        self.base += [0] * missing
        return at - codes[0]

    def walk(self, sequence: list[int]) -> Iterator[int]:
        """Slots from the root along a sequence, as far as the trie knows it."""
        slot = 0
        yield slot
        for code in sequence:
            child = self.base[slot] + code
            if not 0 <= child < len(self.check) or self.check[child] != slot:
                return
            slot = child
            yield slot


def _prefix_keys(path: str) -> list[str]:
    """A hash for every beginning of a path, the empty one included."""
    rolling = hashlib.md5()
    keys = [rolling.hexdigest()]
    for i in range(0, len(path), _DIGITS):
        rolling.update(path[i : i + _DIGITS].encode())
        keys.append(rolling.hexdigest())
    return keys


def _shard_nodes(paths: list[str], lengths: list[list[int]], counts: list[int], firsts: list[int], ends: list[str]) -> pa.Table:
    """Nodes of one range of different conversations. Those on the outer paths have a key and a branch, for merging."""
    turns = [np.frombuffer(p.encode(), f"S{_DIGITS}") for p in paths]
    codes = np.unique(np.concatenate(turns), return_inverse=True)[1] + 1
    sequences = [s.tolist() for s in np.split(codes, np.cumsum([len(t) for t in turns])[:-1])]
    trie = DoubleArray(sequences)
    number = np.zeros(len(trie.check), np.int64)
    number[trie.slots] = np.arange(len(trie.slots))
    size = len(trie.slots)
    members, smallest, length, digest = [0] * size, [None] * size, [0] * size, [_NO_ENDS] * size
    outer: dict[int, tuple[str, str | None, str]] = {}
    again = []
    for i, sequence in enumerate(sequences):
        nodes = [number[slot] for slot in trie.walk(sequence)]
        for depth, node in enumerate(nodes):
            members[node] += counts[i]
            if smallest[node] is None or firsts[i] < smallest[node]:
                smallest[node] = firsts[i]
            length[node] = lengths[i][depth - 1] if depth else 0
        digest[nodes[-1]] = ends[i]
        if i in (0, len(sequences) - 1):
            keys = _prefix_keys(paths[i])
            for depth, node in enumerate(nodes):
                place = (keys[depth], keys[depth - 1] if depth else None, keys[-1])
                if node not in outer:
                    outer[node] = place
                elif outer[node][2] != keys[-1]:
                    again.append((depth, *place, length[node]))
    children, leaves, saved = [0] * size, [0] * size, [(n - 1) * c for n, c in zip(members, length)]
    for node in range(size - 1, 0, -1):
        leaves[node] += not children[node]
        up = trie.parents[node]
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]
    leaves[0] += not children[0]
    rows = []
    for node, up in enumerate(trie.parents):
        key, parent_key, branch = outer.get(node, (None, outer[up][0] if up in outer else None, None))
        parent = smallest[up] if node and parent_key is None else None
        values = (members[node], children[node], leaves[node], saved[node], digest[node])
        rows.append((smallest[node], trie.depths[node], parent, *values, key, parent_key, length[node], branch, 1))
    # Nodes on both outer paths stand in each of them, but count once.
    rows += [(None, depth, None, 0, 0, 0, 0, _NO_ENDS, key, parent_key, chars, branch, 0) for depth, key, parent_key, branch, chars in again]
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), _NODE)], schema=_NODE)


def _nodes_of_ranges(shard_turns: int):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        turns, current = 0, None

        def finish() -> None:
            path, lengths, count, first, ends = current
            held.append((path, lengths, count, first, ends.hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if current and current[0] == row["path"]:
                    # Ids of equal conversations come in ascending order.
                    current[2] += row["n"]
                    current[4].update(b"," + row["ids"].encode())
                    continue
                if current:
                    finish()
                if turns > shard_turns:
                    yield from _shard_nodes(*map(list, zip(*held))).to_batches()
                    held, turns = [], 0
                current = [row["path"], row["lengths"], row["n"], row["first"], hashlib.sha256(row["ids"].encode())]
                turns += len(row["lengths"]) + 1
        if current:
            finish()
            yield from _shard_nodes(*map(list, zip(*held))).to_batches()

    return nodes


def _merge_outer(outer: DataFrame) -> DataFrame:
    """Nodes that several ranges may hold, each once, with what was counted more than once taken off."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens", "shards")]
    # Only the one range where conversations end at a node can take it for a leaf while others go on from it.
    is_leaf = F.max(F.expr("shards = 1 and n_children = 0")).alias("is_leaf")
    merged = outer.groupBy("key", "parent_key", "depth", "length").agg(
        F.min("conv_id").alias("conv_id"),
        *sums,
        is_leaf,
        F.min("branch").alias("own_branch"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
    twice = merged.select(
        "key",
        "own_branch",
        ((F.col("shards") - 1) * F.col("length")).alias("more_saved"),
        F.when(F.expr("is_leaf and shards > 1"), 1).otherwise(0).alias("fewer_leaves"),
    )
    # A node's share counts for every node above it: once, along one of the branches that pass it.
    upwards = Window.partitionBy("branch").orderBy(F.desc("depth"))
    along = lambda c: F.sum(F.when(F.col("branch") == F.col("own_branch"), F.col(c)).otherwise(0)).over(upwards)
    branches = outer.select("key", "branch", "depth").distinct().join(twice, "key")
    changes = branches.select("key", along("more_saved").alias("more"), along("fewer_leaves").alias("fewer"))
    changes = changes.groupBy("key").agg(F.sum("more").alias("more"), F.sum("fewer").alias("fewer"))
    repeated = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.sum(F.col("shards") - 1).alias("repeated"))
    return (
        merged.join(changes, "key")
        .join(repeated, "key", "left")
        .withColumn("n_children", F.col("n_children") - F.coalesce("repeated", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") - F.col("fewer"))
        .withColumn("saved_tokens", F.col("saved_tokens") + F.col("more"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning of conversations, from the empty one down.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` may name ids
    (conv_id) that have no turns. A beginning is a node, its members are the
    conversations that start with it. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    below it, itself included, where nothing follows), ``saved_tokens`` (characters
    below it, itself included, that need no second reading) and ``ends_sha256``
    (digest of the ids of conversations that end there, ascending, joined by commas).

    Turns without a number come first; equal numbers go by role, then in a fixed
    order of texts, and rows repeated word for word are turns of their own. A missing role or text
    is empty. Rows without a conv_id are left out, other columns ignored. An
    empty table has no node. A conversation is one row of 36 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), said.alias("said"), F.length(text).alias("length")).alias("step"),
    )
    whole = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "full")
    steps_or_none = F.coalesce("steps", F.array().cast(whole.schema["steps"].dataType))
    paths = whole.select(
        "conv_id",
        F.array_join(F.transform(steps_or_none, lambda s: s["said"]), "").alias("path"),
        F.transform(steps_or_none, lambda s: s["length"]).alias("lengths"),
    )
    listed = paths.groupBy("path", F.expr(f"conv_id div {ID_SPAN}")).agg(
        F.min("lengths").alias("lengths"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("first"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
    )
    ranges = listed.select("path", "lengths", "n", "first", "ids").repartitionByRange("path").sortWithinPartitions("path", "first")
    folder = new_run_dir(turns.sparkSession, "trie")
    ranges.mapInArrow(_nodes_of_ranges(shard_turns), _NODE_COLUMNS).write.parquet(folder)
    nodes = turns.sparkSession.read.parquet(folder)

    outer = _merge_outer(nodes.where("key is not null"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("outer_parent"))
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(outer, allowMissingColumns=True)
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("outer_parent"))
    return inner.where("parent_key is null").select(columns).unionByName(below.select(columns))
