"""Remove byte strings that occur earlier in the corpus, with a growing family of suffix indexes.

The index holds suffixes at sampled places: of every 100 bytes, the place where the next 32 bytes have the
lowest hash. Equal strings are sampled at equal places, so two copies of 100 bytes always share an indexed suffix. A
level keeps its suffixes sorted by the hash of their first 32 bytes. A new batch of documents becomes a
level of its own; two levels of equal rank merge into one of the next, so n batches leave about log(n)
levels. All levels are scanned side by side for suffixes that occur again, and the text around those is
compared window by window.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.meeting import bucket_edges, from_slices, in_buckets, into_slices, pack, packed, unpack, with_answers
from panelforge.llm.rolling import covered, member, mix, repeated, runs, spans, text_bytes, windows
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

LENGTH = 100
SEED = 32
BATCHES = 4
PLACE = np.uint64((1 << 28) - 1)


class Samples:
    """The sampled places of a slice's texts, and for each the windows of ``LENGTH`` bytes that chose it.

    ``first`` and ``last``: the starts of the first and last such window; together they cover ``data[first : last +
    LENGTH]``. ``seeds``: the hash of the 32 bytes at the place; ``whole``: the hash of all that the windows cover.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        hashes = windows(self.data, SEED)
        # The place in the low bits makes every value different: of equal hashes the leftmost counts.
        lowest, reach = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), 1
        span = LENGTH - SEED + 1
        while reach < span and len(lowest) > 0:
            step = min(reach, span - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        ends = np.repeat(self.offsets[1:] - 1, np.diff(self.offsets))[: len(lowest)]
        starts = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= ends)
        places = (lowest[starts] & PLACE).astype(np.int64)
        new = np.flatnonzero(np.diff(places, prepend=-1))
        self.first, self.last = starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1]
        self.seeds = mix(hashes[places[new]])  # chosen hashes are low ones; scrambled, they spread over all buckets
        self.whole = mix(spans(self.data.astype(np.uint64), self.first, self.last + LENGTH) + (places[new] - self.first).astype(np.uint64))


def _merge(rows: pa.Table) -> pa.Table:
    """One sorted array of a bucket's different suffixes; the lowest bit marks those that occur again."""
    ordered = np.sort(np.concatenate(unpack(rows["values0"], np.uint32)))
    keys = ordered >> 1
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    again = np.diff(first, append=len(keys)) > 1
    merged = keys[first] << 1 | np.bitwise_or.reduceat(ordered & 1, first) | again
    return pa.table([rows["bucket"][:1], pa.array([merged.astype(np.uint32).tobytes()], pa.binary())], ["bucket", "values0"])


class SuffixIndex:
    """The levels of the index. ``add`` takes a batch's sampled suffixes, ``repeated`` scans all levels."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> None:
        rank, level = 0, in_buckets(suffixes.select("bucket", "values0"), _merge, "bucket int, values0 binary").checkpoint()
        while self.levels and self.levels[-1][0] == rank:
            _, other = self.levels.pop()
            level = in_buckets(other.unionByName(level), _merge, "bucket int, values0 binary").checkpoint()
            rank += 1
        self.levels.append((rank, level))

    def repeated(self, suffixes: DataFrame) -> DataFrame:
        """For every packed row of ``suffixes``, which of its suffixes occur again: ``(slice, bucket, bits)``."""

        def scan(rows: pa.Table, levels: pa.Table) -> pa.Table:
            merged = np.frombuffer(_merge(levels)["values0"][0].as_buffer(), np.uint32)
            again = merged[merged & 1 == 1] >> 1
            bits = [np.packbits(member(s >> 1, again)).tobytes() for s in unpack(rows["values0"], np.uint32)]
            return pa.table([rows["slice"], rows["bucket"], pa.array(bits, pa.binary())], ["slice", "bucket", "bits"])

        levels = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        return suffixes.groupBy("bucket").cogroup(levels.groupBy("bucket")).applyInArrow(scan, "slice int, bucket int, bits binary")


def _distinct(found: Samples) -> tuple[np.ndarray, np.ndarray]:
    """The slice's different suffixes in order, marked if they occur again in the slice."""
    keys, n = np.unique(found.seeds, return_counts=True)
    return keys, (keys.astype(np.uint32) & ~np.uint32(1)) | (n > 1)


def _to_compare(found: Samples, buckets: int, finer: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The samples to compare with other slices, by seed: one of each different stretch, and their bucket edges."""
    keys, _ = _distinct(found)
    edges, hit = bucket_edges(keys, buckets), np.zeros(len(keys), bool)
    for b, bits in zip(answers["bucket"].to_pylist(), unpack(answers["bits"], np.uint8)):
        hit[edges[b] : edges[b + 1]] = np.unpackbits(bits, count=edges[b + 1] - edges[b])
    _, one = np.unique(found.whole, return_index=True)
    one = one[member(found.seeds[one], keys[hit])]
    one = one[np.lexsort((one, found.seeds[one]))]
    return one, bucket_edges(found.seeds[one], finer)


def remove_earlier(docs: DataFrame, doc: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Every document without the bytes that repeat earlier text: ``(doc_id, n_bytes, n_removed, n_spans, data)``.

    A byte goes if it lies in 100 bytes that also start earlier: in a document with a smaller id, or
    further up in the same one. The first copy stays whole. ``data`` holds the bytes that stay, which may
    cut through a character. ``doc`` must be a number; NULL ids come last. NULL texts are empty. Repeated rows
    each give a row, and all but one of them lose what they share; other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slices, buckets = into_slices(docs, doc, text)
    finer = 4 * buckets  # stretches of text take more room than suffixes
    number = lambda rows: rows["doc_id"].combine_chunks().fill_null(2**63 - 1).to_numpy()

    def sample(slice_id: int, rows: pa.Table) -> pa.Table:
        keys, marked = _distinct(Samples(rows["text"]))
        return pack(slice_id, bucket_edges(keys, buckets), marked)

    suffixes = from_slices(slices, sample, packed(1)).checkpoint()
    index = SuffixIndex()
    for batch in range(batches):
        index.add(suffixes.where(F.col("slice") % batches == batch))
    # The answers are small; written down, the slices can be read for both of the next steps.
    again = index.repeated(suffixes).checkpoint()

    def send(slice_id: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Samples(rows["text"])
        one, edges = _to_compare(found, buckets, finer, answers)
        first, size = found.first[one], found.last[one] + LENGTH - found.first[one]
        of_text = np.searchsorted(found.offsets, first, side="right") - 1
        sent = pack(slice_id, edges, found.seeds[one], found.whole[one], number(rows)[of_text], first, size)
        text_edges = np.concatenate([[0], np.cumsum(size)])[edges]
        return sent.append_column("values5", pack(slice_id, text_edges, found.data[runs(first, size)])["values0"])

    def compare(rows: pa.Table) -> pa.Table:
        kinds = [np.uint64, np.uint64, np.int64, np.int64, np.int64, np.uint8]
        parts = [unpack(rows[f"values{k}"], kind) for k, kind in enumerate(kinds)]
        lengths = [len(p) for p in parts[0]]
        seeds, whole, ids, first, size, data = map(np.concatenate, parts)
        slice_of = np.repeat(rows["slice"].to_numpy(), lengths)
        begin = np.cumsum(size) - size
        # In corpus order, the first of equal stretches stays; only seeds with different stretches need a closer look.
        order = np.lexsort((first, slice_of, ids))
        _, one = np.unique(whole[order], return_index=True)
        earliest = order[np.sort(one)]
        n = size - LENGTH + 1
        gone = np.ones(n.sum(), bool)
        place = np.cumsum(n) - n
        gone[runs(place[earliest], n[earliest])] = False
        look = earliest[repeated(seeds[earliest])]
        hashes = windows(data[runs(begin[look], size[look])], LENGTH)
        hashes = hashes[runs(np.cumsum(size[look]) - size[look], n[look])]
        _, one = np.unique(hashes, return_index=True)
        later = np.ones(len(hashes), bool)
        later[one] = False
        gone[runs(place[look], n[look])] = later
        cuts = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(lengths)])]
        bits = [np.packbits(gone[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.table([rows["slice"], rows["bucket"], pa.array(bits, pa.binary()), pa.nulls(len(rows), pa.binary())], ["slice", "bucket", "gone", "bits"])

    schema = "slice int, bucket int, gone binary, bits binary"
    judged = in_buckets(with_answers(slices, again, send, packed(6)), compare, schema)

    def cut(slice_id: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Samples(rows["text"])
        asked = answers.filter(pc.is_valid(answers["bits"]))
        one, edges = _to_compare(found, buckets, finer, asked)
        n = found.last - found.first + 1
        # Every stretch but the first of its kind in the slice repeats an earlier one.
        _, kinds = np.unique(found.whole, return_index=True)
        copies = np.ones(len(found.whole), bool)
        copies[kinds] = False
        starts = [runs(found.first[copies], n[copies])]
        judged = answers.filter(pc.is_valid(answers["gone"]))
        for b, bits in zip(judged["bucket"].to_pylist(), unpack(judged["gone"], np.uint8)):
            mine = one[edges[b] : edges[b + 1]]
            at = runs(found.first[mine], n[mine])
            starts.append(at[np.unpackbits(bits, count=len(at)).astype(bool)])
        removed = covered(np.concatenate(starts), LENGTH, len(found.data))
        text = np.repeat(np.arange(len(rows)), np.diff(found.offsets))
        begins = removed & ~np.concatenate([[False], removed[:-1]])
        count = lambda mask: np.bincount(text[mask], minlength=len(rows))
        kept = ~removed
        kept[found.offsets[1:] - 1] = False  # the line end after each text
        ends = np.concatenate([[0], np.cumsum(kept)])[found.offsets]
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(found.data[kept])])
        columns = [rows["doc_id"], np.diff(found.offsets) - 1, count(removed), count(begins), data.cast(pa.binary())]
        return pa.table(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "data"])

    everything = judged.unionByName(again.withColumn("gone", F.lit(None).cast("binary")))
    kind = slices.schema["doc_id"].dataType.simpleString()
    return with_answers(slices, everything, cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, data binary")


def dedup_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier from all documents, with a digest of what is kept."""
    return remove_earlier(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256")
    )
