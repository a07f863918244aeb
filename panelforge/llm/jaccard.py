"""Join documents whose sets of word n-grams overlap by a given Jaccard similarity, with a prefix tree.

All n-grams have one global order, by how many documents hold them. Two sets that are similar enough
share one of their rarest n-grams, which brings candidates together in families. A family's sets go
into a prefix tree, most frequent n-grams first, so that similar sets share long paths. A set is
compared with a whole branch at once: the overlap so far is counted once for all sets below, and the branch is
left as soon as what remains is too short, or all its sets are linked to this one already.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.meeting import bucket_edges, from_slices, in_buckets, into_slices, pack, packed, unpack, with_answers
from panelforge.llm.rolling import LOWER, mix, spans, words
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
TREE_BYTES = 8_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's different n-grams, as sorted hashes. A text with fewer words has one n-gram, all its words."""
    found = words(texts, LOWER)
    hashes = spans(found.hashes, np.arange(len(found.hashes)), np.minimum(np.arange(len(found.hashes)) + size, np.repeat(found.first[1:], found.counts)))
    ends = np.where(found.counts > 0, np.maximum(found.first[1:] - size + 1, found.first[:-1] + 1), found.first[:-1])
    return [np.unique(hashes[a:b]) for a, b in zip(found.first, ends)]


class Node:
    """A stretch of n-grams shared by all sets below it."""

    __slots__ = ("grams", "children", "ends", "smallest", "deepest", "one", "mixed")

    def __init__(self, grams: list[int]):
        self.grams, self.children, self.ends = grams, {}, []
        self.smallest, self.deepest, self.one, self.mixed = 1 << 60, 0, -1, False


class PrefixTree:
    """Links sets as they come: ``add`` finds the sets that a new one is similar to, then stores it."""

    def __init__(self, percent: int):
        self.percent, self.root = percent, Node([])
        self.sizes: list[int] = []
        self.parent: list[int] = []

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def add(self, grams: list[int], size: int) -> int:
        """``grams``: those that other sets hold too, in order; ``size``: of the whole set. Returns the set's number."""
        k = len(self.sizes)
        self.sizes.append(size)
        self.parent.append(k)
        self._search(k, grams, frozenset(grams), size)
        self._insert(k, grams, size)
        return k

    def _enough(self, overlap: int, a: int, b: int) -> bool:
        return (100 + self.percent) * overlap >= self.percent * (a + b)

    def _search(self, k: int, grams: list[int], held: frozenset, size: int) -> None:
        todo = [(self.root, 0)]
        while todo:
            node, overlap = todo.pop()
            if node.one < 0 or (not node.mixed and self.find(node.one) == self.find(k)):
                continue
            overlap += len(held.intersection(node.grams))
            for other in node.ends:
                if self._enough(overlap, size, self.sizes[other]):
                    a, b = self.find(k), self.find(other)
                    self.parent[max(a, b)] = min(a, b)
            for first, child in node.children.items():
                left = min(len(grams) - bisect_left(grams, first), child.deepest)
                if self._enough(overlap + left, size, child.smallest):
                    todo.append((child, overlap))

    def _insert(self, k: int, grams: list[int], size: int) -> None:
        node, at = self.root, 0
        while True:
            node.smallest = min(node.smallest, size)
            node.deepest = max(node.deepest, len(grams) - at + len(node.grams))
            if node.one < 0:
                node.one = k
            elif self.find(node.one) != self.find(k):
                node.mixed = True
            if at == len(grams):
                node.ends.append(k)
                return
            child = node.children.get(grams[at])
            if child is None:
                child = node.children[grams[at]] = Node(grams[at:])
                at = len(grams)
                node = child
                node.smallest, node.deepest, node.one = size, len(node.grams), k
                node.ends.append(k)
                return
            same = 0
            for a, b in zip(child.grams, grams[at:]):
                if a != b:
                    break
                same += 1
            if same < len(child.grams):
                upper = node.children[grams[at]] = Node(child.grams[:same])
                upper.smallest, upper.deepest, upper.one, upper.mixed = child.smallest, child.deepest, child.one, child.mixed
                child.deepest -= same
                child.grams = child.grams[same:]
                upper.children[child.grams[0]] = child
                child = upper
            node, at = child, at + same


def _ordered_sets(docs: DataFrame, size: int, percent: int, doc: str, text: str) -> DataFrame:
    """``(row, doc_id, n, print, rare, grams, bytes)`` of every document.

    ``print`` is equal for equal sets. ``rare``: those of its rarest n-grams, of which any similar set holds
    one, that occur elsewhere. ``grams``: all its n-grams that occur elsewhere, most frequent first; empty
    if there is nothing in ``rare``. ``bytes``: the length of ``grams``.
    """
    slices, buckets = into_slices(docs, doc, text)

    def offer(slice_id: int, rows: pa.Table) -> pa.Table:
        keys, n = np.unique(np.concatenate(shingle_sets(rows["text"], size)), return_counts=True)
        return pack(slice_id, bucket_edges(keys, buckets), keys.astype(np.uint32), np.minimum(n, 65535).astype(np.uint16))

    def count(rows: pa.Table) -> pa.Table:
        sent = unpack(rows["values0"], np.uint32)
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        n = np.bincount(place, np.concatenate(unpack(rows["values1"], np.uint16)), minlength=len(keys))
        levels = np.floor(np.log2(n)).astype(np.uint8)[place]  # 0: in one document only
        parts = np.split(levels, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table([rows["slice"], rows["bucket"], pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "bucket", "levels"])

    counted = in_buckets(from_slices(slices, offer, packed(2)), count, "slice int, bucket int, levels binary")

    def order(slice_id: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(rows["text"], size)
        keys = np.unique(np.concatenate(sets))
        edges, levels = bucket_edges(keys, buckets), np.zeros(len(keys), np.uint64)
        for b, found in zip(answers["bucket"].to_pylist(), unpack(answers["levels"], np.uint8)):
            levels[edges[b] : edges[b + 1]] = found
        prints, rare, grams = [], [], []
        for one in sets:
            n = len(one)
            # Rarest first; the level takes the top bits, so the order is the same everywhere.
            ranked = np.sort(levels[np.searchsorted(keys, one)] << np.uint64(57) | one >> np.uint64(7))
            shared = ranked >> np.uint64(57) > 0
            prefix = n - -(-percent * n // 100) + 1
            first = ranked[:prefix][shared[:prefix]]
            prints.append(int(mix(one).sum().view(np.int64)) if n else 0)
            rare.append(first.view(np.int64))
            grams.append(ranked[shared][::-1].tobytes() if len(first) else b"")
        ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
        columns = [
            rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.int64()),
            pa.ListArray.from_arrays(ends, np.concatenate(rare)), pa.array(grams, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "n", "print", "rare", "grams"])

    kind = slices.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, print long, rare array<bigint>, grams binary"
    sets = with_answers(slices, counted, order, schema)
    return sets.withColumns({"row": F.monotonically_increasing_id(), "bytes": F.octet_length("grams")})


def _link(rows: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of each family of a table: every set with the first of its group."""
    rows = rows.sort_by([("family", "ascending"), ("n", "ascending"), ("row", "ascending")])
    family, n, row = (rows[c].to_numpy() for c in ("family", "n", "row"))
    edges = np.flatnonzero(np.diff(family, prepend=family[:1] - 1, append=family[-1:] + 1))
    a, b = [], []
    for start, end in zip(edges, edges[1:]):
        tree = PrefixTree(percent)
        for k in range(start, end):
            # Negated, the most frequent n-grams come first in rising order.
            tree.add((-np.frombuffer(rows["grams"][k].as_buffer(), np.int64)).tolist(), int(n[k]))
        a += row[start:end].tolist()
        b += [row[start + tree.find(k)] for k in range(end - start)]
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by chains of similar ones: ``(doc_id, n_shingles, component_id)``.

    Two documents are linked when the n-grams they share are at least ``percent`` percent of those that either
    has. Words are compared with A-Z in lower case. ``component_id`` is the smallest document id that
    links lead to. NULL and empty texts have no n-grams and are linked with nothing, not even each other. Repeated rows each
    give a row; other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = _ordered_sets(docs, size, percent, doc, text).checkpoint()
    candidates = sets.where(F.size("rare") > 0)
    # Equal sets are one from here on.
    copies = candidates.groupBy("print", "n").agg(F.min("row").alias("first"), F.min("doc_id").alias("least"))
    firsts = candidates.join(copies.select(F.col("first").alias("row")), "row", "left_semi")
    rare = firsts.select("row", F.explode("rare").alias("gram"))
    hubs = rare.groupBy("gram").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    families = connected_components(rare.join(hubs, "gram").select(F.col("row").alias("a"), F.col("hub").alias("b")))
    members = families.withColumnsRenamed({"node": "row", "root": "family"}).join(candidates.select("row", "bytes"), "row")

    # A tree takes many small families, or two parts of a large one; all pairs of its parts meet. Places
    # are worked out on row numbers alone, so that the sets themselves move as little as possible.
    width = members.groupBy("family").agg(F.sum("bytes").alias("bytes"))
    total = width.agg(F.sum("bytes")).first()[0] or 0
    parts = F.ceil(F.col("bytes") / TREE_BYTES)
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(part, k).alias("x"), F.greatest(part, k).alias("y")))
    alone = F.struct(F.pmod(F.xxhash64("family"), F.lit(total // TREE_BYTES + 1)).alias("x"), F.lit(-1).cast("long").alias("y"))
    places = members.join(width.select("family", parts.alias("parts")), "family").select(
        "row", "family", F.when(F.col("parts") > 1, F.col("family")).alias("large"),
        F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(alone))).alias("pair"),
    )
    trees = candidates.select("row", "n", "grams").join(places, "row")
    links = trees.groupBy("large", "pair").applyInArrow(lambda rows: _link(rows, percent), "a long, b long")
    groups = connected_components(links).withColumnsRenamed({"node": "first", "root": "group"})
    # Both tables are written down, so that the joins can split a group or a text that holds much of the corpus.
    named = copies.join(groups, "first", "left").select("print", "n", "least", F.coalesce("group", "first").alias("group")).checkpoint()
    ids = named.groupBy("group").agg(F.min("least").alias("component_id")).checkpoint()
    component = named.join(ids, "group").select("print", "n", "component_id").checkpoint()
    return sets.select("doc_id", "print", "n").join(component, ["print", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts; the rows and columns that stay are unchanged.

    Which document of a group stays depends on the rows alone, not on their order; of repeated rows, one
    stays. Texts without words are similar to nothing and all stay.
    """
    keyed = docs.withColumn("__key", F.concat_ws(":", F.col(doc).cast("string"), F.xxhash64(text).cast("string")))
    groups = similar_groups(keyed.select("__key", text), size, percent, "__key", text)
    kept = groups.where((F.col("doc_id") == F.col("component_id")) | (F.col("n_shingles") == 0)).select(
        F.col("doc_id").alias("__key"), (F.col("n_shingles") == 0).alias("__all")
    ).distinct()
    copy = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(kept, "__key").withColumn("__copy", copy).where((F.col("__copy") == 1) | F.col("__all")).select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 90 percent of their three-word n-grams."""
    return similar_groups(read_table(spark, folder, "documents"), size=3, percent=90)
