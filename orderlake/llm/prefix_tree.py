"""A tree of the beginnings that conversations share.

The first d turns of a conversation are a node of the tree, so equal beginnings are one node. Every
beginning has a key of 16 bytes, chained from turn to turn. Each task inserts its conversations into a
z-fast trie: an edge stands for a run of turns without branches, and is found under the beginning that ends
at its two-fattest depth, so finding where a conversation leaves the trie takes about log2(turns) look-ups.
What a trie gathered is then expanded to one row per beginning, and rows of equal beginnings are added up
across tasks. A beginning that very many conversations share thus sends one row per task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.store import stored

START = bytes(16)
STRETCH = 1024
TRIE_TURNS = 200_000
STRETCHES = "conv_id long, depth long, before binary, keys array<binary>, bytes array<long>, last boolean"
NODES = "key binary, parent binary, depth long, bytes long, conv_id long, n_convs long"
LISTS = "key binary, first long, ids string"
DIGESTS = "key binary, ends_sha256 string"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """Depths above ``top`` and up to ``end`` of ``keys``, between two branches or ends.

    ``ends`` conversations end at its lower end; ``conv_id`` is the smallest of them."""

    __slots__ = ("children", "conv_id", "end", "ends", "keys", "parent", "source", "top")

    def __init__(self, parent: Edge | None, keys: list[bytes], top: int, end: int, source: dict | None) -> None:
        self.parent, self.keys, self.top, self.end, self.source = parent, keys, top, end, source
        self.children: dict[bytes, Edge] = {}
        self.ends, self.conv_id = 0, None


class ZFastTrie:
    """Lists of keys, each key standing for all of the list up to it."""

    def __init__(self) -> None:
        self.root = Edge(None, [], 0, 0, None)
        self.handles: dict[bytes, Edge] = {}

    def _handle(self, edge: Edge) -> bytes:
        return edge.keys[fattest(edge.top, edge.end) - 1]

    def exit_edge(self, keys: list[bytes]) -> Edge:
        """The edge within or right below which ``keys`` leaves the trie, by fat binary search."""
        found, low, high = self.root, 0, len(keys)
        while low < high:
            middle = fattest(low, high)
            edge = self.handles.get(keys[middle - 1])
            if edge is None:
                high = middle - 1
            else:
                found, low = edge, edge.end
        if found.end < len(keys) and (found is self.root or found.keys[found.end - 1] == keys[found.end - 1]):
            return found.children.get(keys[found.end], found)
        return found

    def _cut(self, edge: Edge, depth: int) -> Edge:
        """Divide an edge below ``depth``, and give back its upper part."""
        del self.handles[self._handle(edge)]
        upper = Edge(edge.parent, edge.keys, edge.top, depth, edge.source)
        edge.parent.children[edge.keys[edge.top]] = upper
        upper.children[edge.keys[depth]] = edge
        edge.parent, edge.top = upper, depth
        self.handles[self._handle(upper)], self.handles[self._handle(edge)] = upper, edge
        return upper

    def insert(self, conv_id: int, keys: list[bytes], source: dict) -> None:
        """Add a conversation; ``source`` is kept with the edges made for it."""
        edge = self.exit_edge(keys)
        shared = range(edge.top, min(edge.end, len(keys)))
        depth = edge.top + bisect_left(shared, True, key=lambda i: edge.keys[i] != keys[i])
        if depth < edge.end:
            edge = self._cut(edge, depth)
        if depth < len(keys):
            edge.children[keys[depth]] = edge = Edge(edge, keys, depth, len(keys), source)
            self.handles[self._handle(edge)] = edge
        edge.ends += 1
        edge.conv_id = conv_id if edge.conv_id is None else min(edge.conv_id, conv_id)

    def expanded(self) -> Iterator[tuple]:
        """One row per beginning: key, parent, depth, bytes, smallest member and number of members."""
        order = [self.root]
        for edge in order:
            order.extend(edge.children.values())
        for edge in reversed(order[1:]):
            source = edge.source
            for i in range(edge.top, edge.end):
                parent = edge.keys[i - 1] if i else source["before"]
                yield edge.keys[i], parent, source["depth"] + i, source["bytes"][i], edge.conv_id, edge.ends
            above = edge.parent  # all that pass through an edge have passed through the one above
            above.ends += edge.ends
            above.conv_id = edge.conv_id if above.conv_id is None else min(above.conv_id, edge.conv_id)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _stretches(turns: DataFrame) -> DataFrame:
    """Keys of all beginnings, in one row per conversation and ``STRETCH`` turns.

    ``turns`` is sorted by conversation. A row without digest only names its conversation."""
    integers, keys = pa.int64(), pa.binary()
    fields = {"conv_id": integers, "depth": integers, "before": keys, "keys": pa.list_(keys), "bytes": pa.list_(integers)}
    schema = pa.schema(fields | {"last": pa.bool_()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, conv_id, depth, before, keys, sizes = [], None, 0, None, [], []
        for batch in batches:
            for conversation, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "bytes"))):
                if conversation != conv_id:
                    if keys:
                        made.append((conv_id, depth, before, keys, sizes, True))
                    conv_id, depth, before, keys, sizes = conversation, 0, None, [START], [0]
                if digest is None:
                    continue
                if len(keys) == STRETCH:
                    made.append((conv_id, depth, before, keys, sizes, False))
                    depth, before, keys, sizes = depth + STRETCH, keys[-1], [], []
                keys.append(hashlib.blake2b((keys[-1] if keys else before) + digest, digest_size=16).digest())
                sizes.append(size)
            if made:
                yield _batch(made, schema)
                made = []
        if keys:
            yield _batch([(conv_id, depth, before, keys, sizes, True)], schema)

    return turns.mapInArrow(run, STRETCHES)


def _nodes(stretches: DataFrame) -> DataFrame:
    """The beginnings found by each task's tries. A full trie is expanded and a new one begun."""
    binary, integers = pa.binary(), pa.int64()
    kinds = {"key": binary, "parent": binary, "depth": integers, "bytes": integers, "conv_id": integers, "n_convs": integers}
    schema = pa.schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, turns = ZFastTrie(), 0
        for batch in batches:
            for row in batch.to_pylist():
                trie.insert(row["conv_id"], row["keys"], row)
                turns += len(row["keys"])
                if turns >= TRIE_TURNS:
                    yield _batch(list(trie.expanded()), schema)
                    trie, turns = ZFastTrie(), 0
        if turns:
            yield _batch(list(trie.expanded()), schema)

    return stretches.mapInArrow(run, NODES)


def _id_lists(ended: DataFrame) -> DataFrame:
    """Ids of the conversations that end at each beginning, joined by commas, in one row per batch of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: dict[bytes, list[int]] = {}
            for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                lists.setdefault(key, []).append(conv_id)
            texts = [",".join(map(str, ids)) for ids in lists.values()]
            yield pa.RecordBatch.from_pydict({"key": list(lists), "first": [ids[0] for ids in lists.values()], "ids": texts})

    return ended.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(run, LISTS)


def _digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each beginning's ids in ascending order. The lists stream through, so none is held whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            made = {}
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key == current:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    made[current] = digest.hexdigest()
                current, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array(made, pa.binary()), "ends_sha256": pa.array(made.values(), pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [digest.hexdigest()]})

    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(run, DIGESTS)


def _subtree_sums(stretches: DataFrame, nodes: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens summed over each node's subtree.

    Every node is counted once, at its own depth of its smallest member. Along a conversation, what is
    counted at a depth or below belongs to the subtree of its beginning there."""
    beginnings = stretches.select("conv_id", F.col("depth").alias("from"), F.posexplode("keys").alias("place", "key"))
    beginnings = beginnings.select("conv_id", (F.col("from") + F.col("place")).alias("depth"), "key")
    nothing = F.lit(0).cast("long")
    own = nodes.select(
        "conv_id", "depth", F.lit(None).cast("binary").alias("key"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    rows = beginnings.withColumns({"leaves": nothing, "saved": nothing}).union(own)
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = rows.select("key", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"))
    sums = sums.where("key is not null and (leaves > 0 or saved > 0)")
    return sums.groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_tree(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, one row per node.

    ``turns`` has conv_id, turn, role and text; ``turnless`` may name conversations without turns by conv_id.
    Turns are ordered by turn, null first, and equal ones by a digest of role and text. Null roles and texts
    count as empty; rows without conv_id are left out; repeated rows are turns of their own; other columns are ignored.
    No conversations give no rows.

    A node is named by conv_id, its smallest member, and depth. parent_conv_id names its parent; n_convs is the
    number of conversations that begin with it, n_children that of its children, n_leaves that of
    childless nodes in its subtree, itself included. saved_tokens sums over the subtree what keeping each last turn
    once saves, in UTF-8 bytes. ends_sha256 is the SHA-256 of the ids that end there, ascending and joined by commas."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if turnless is not None:
        rows = rows.unionByName(turnless.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    stretches = stored(_stretches(rows), "conversations")

    nodes = _nodes(stretches).groupBy("key").agg(
        *(F.any_value(c).alias(c) for c in ("parent", "depth", "bytes")),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
    )
    nodes = stored(nodes, "beginnings")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "beginnings")
    ended = stretches.where("last").select(F.element_at("keys", -1).alias("key"), "conv_id")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_subtree_sums(stretches, nodes), "key").join(_digests(_id_lists(ended)), "key", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
