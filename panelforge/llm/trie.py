"""The prefix tree of a set of conversations: what it would save to store, or read, every shared opening once.

Conversations are dealt out by the order of their turns, so that those with equal openings meet. Each task peels its
part from the deepest turn up: conversations that end at a depth join the nodes that survive from below, equal ones
become one node, and all lose their last turn. A node's figures are complete when it is peeled, so one pass finds and sums up
all nodes. Nodes that may go on in a neighbouring part lie on the paths of a part's first and last
conversation; they are few, and are peeled the same way once more, all parts together.

Conversations are compared by 16 bytes a turn. Their texts are not moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.turns import DIGEST_BYTES, in_turn_order, plain_turns
from panelforge.session import ensure_checkpoint_dir

TURNS_PER_TASK = 200_000
ROOT = b""


@dataclass(slots=True)
class Node:
    """An opening of conversations, and what is known of it so far."""

    key: bytes
    parent: bytes | None
    depth: int
    chars: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ended: list[int] = field(default_factory=list)
    above: Node | None = None

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        known = [c for c in (self.conv_id, conv_id) if c is not None]
        self.conv_id = min(known) if known else None
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


def peel(nodes: dict[bytes, Node], unfinished: set[bytes]) -> None:
    """Sum up nodes from the deepest up. The ``unfinished`` keep only what ended there or came from finished nodes."""
    levels: dict[int, list[Node]] = {}
    for node in nodes.values():
        levels.setdefault(node.depth, []).append(node)
    for depth in sorted(levels, reverse=True):
        for node in levels[depth]:
            node.above = nodes.get(node.parent)
            if node.key in unfinished:
                continue
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.chars
            if node.above:
                node.above.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)


def openings(path: bytes) -> Iterator[bytes]:
    """A key for every opening of a conversation, from the first turn on; ``path`` holds the digests of its turns."""
    state = hashlib.blake2b(digest_size=DIGEST_BYTES)
    for at in range(0, len(path), DIGEST_BYTES):
        state.update(path[at : at + DIGEST_BYTES])
        yield state.digest()


def listed(ids: Iterable[int]) -> str:
    return ",".join(map(str, sorted(ids)))


OUT = pa.schema(
    [("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()), ("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")]
    + [("ends", pa.string()), ("finished", pa.bool_()), ("first_end", pa.int64())]
)
OUT_SCHEMA = (
    "key binary, parent binary, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ends string, finished boolean, first_end long"
)


def written(nodes: Iterable[Node], unfinished: set[bytes], ends: dict[bytes, str]) -> Iterator[pa.RecordBatch]:
    """Nodes as rows: a finished one with the digest of the ids that end there, an unfinished one with the ids."""
    rows = []
    for n in nodes:
        done = n.key not in unfinished
        text = listed(n.ended) if n.ended else ""
        end = ends.get(n.key) or (hashlib.sha256(text.encode()).hexdigest() if done else text)
        above = n.above.conv_id if done and n.above and n.parent not in unfinished else None
        rows.append((n.key, n.parent, n.depth, n.chars, n.conv_id, above, n.n_convs, n.n_children, n.n_leaves, n.saved, end, done, min(n.ended, default=None)))
        if len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), OUT)], schema=OUT)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), OUT)], schema=OUT)


def peel_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one part of the conversations."""
    nodes = {ROOT: Node(ROOT, None, 0, 0)}
    first = last = None
    for batch in batches:
        for conv_id, path, chars in zip(*(batch.column(c) for c in ("conv_id", "path", "chars"))):
            conv_id, path = conv_id.as_py(), path.as_py()
            first, last = path if first is None else min(first, path), path if last is None else max(last, path)
            node = nodes[ROOT]
            for depth, (key, size) in enumerate(zip(openings(path), chars.as_py()), 1):
                node = nodes.get(key) or nodes.setdefault(key, Node(key, node.key, depth, size))
            node.add(conv_id, 1, 0, 0, 0)
            if conv_id is not None:
                node.ended.append(conv_id)
    if first is None:
        return
    unfinished = {ROOT, *openings(first), *openings(last)}
    peel(nodes, unfinished)
    yield from written(nodes.values(), unfinished, {})


def peel_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that parts have left unfinished. Ids that end at a node arrive in order and are not kept."""
    nodes: dict[bytes, Node] = {}
    ends = {}
    for batch in batches:
        for r in batch.to_pylist():
            node = nodes.setdefault(r["key"], Node(r["key"], r["parent"], r["depth"], r["chars"]))
            node.add(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"])
            if r["ends"]:
                if node.key in ends:
                    ends[node.key].update(b",")
                ends.setdefault(node.key, hashlib.sha256()).update(r["ends"].encode())
    peel(nodes, set())
    yield from written(nodes.values(), set(), {key: state.hexdigest() for key, state in ends.items()})


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per different opening of the conversations (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    NULL roles and texts count as empty; turns go as ``plain_turns`` puts them; further columns are not read. ``ids``
    (``conv_id``) adds conversations that have no turns. Rows without an id form one conversation, which counts
    but is never named. No conversations give no rows. One task holds the 16 bytes a turn of a whole conversation.

    Returns ``conv_id`` (the smallest that begins so; its first ``depth`` turns are the opening), ``depth``,
    ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens``
    (code points that storing each opening once saves, there and below), ``ends_sha256`` (of the ids that end there).
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turns = plain_turns(conversations).withColumn("chars", F.length("text")).drop("text")
    paths = turns.groupBy("conv_id").agg(in_turn_order("chars").alias("turns"))
    if ids is not None:
        known = paths.select(F.col("conv_id").alias("known"))
        none = F.array().cast(paths.schema["turns"].dataType)
        silent = ids.select("conv_id").distinct().join(known, F.expr("conv_id <=> known"), "left_anti")
        paths = paths.unionByName(silent.withColumn("turns", none))
    hexed = F.transform("turns.digest", lambda d: F.hex(d))
    paths = paths.select("conv_id", F.unhex(F.array_join(hexed, "")).alias("path"), F.col("turns.chars").alias("chars")).checkpoint()
    parts = (paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // TURNS_PER_TASK + 1
    peeled = paths.repartitionByRange(parts, "path", "conv_id").mapInArrow(peel_part, OUT_SCHEMA).checkpoint()
    borders = peeled.where("NOT finished").coalesce(1).sortWithinPartitions("first_end").mapInArrow(peel_borders, OUT_SCHEMA).checkpoint()
    above = borders.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id"))
    # Only the children of border nodes have yet to learn whose opening their parent is.
    inside = peeled.where("finished AND parent_conv_id IS NOT NULL")
    below = peeled.where("finished AND parent_conv_id IS NULL").join(above, F.expr("parent = above"), "left")
    below = below.withColumn("parent_conv_id", F.col("above_conv_id")).select(inside.columns)
    return inside.unionByName(below).unionByName(borders).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
