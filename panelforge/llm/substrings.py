"""Remove passages that occur elsewhere, found by fixed-block anchors.

A repeated passage of 35 words always holds a whole block of 18 words that starts at a multiple of 18 in one of
its documents. So every document's blocks are the references, and the rolling windows of 18 words of all documents
are the probes. Where a probe meets a reference from another place, the hit is extended: all windows of
35 words around it are compared in the same way, and windows that occur elsewhere run together into maximal
exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.meeting import bucket_edges, from_slices, in_buckets, into_slices, pack, packed, unpack, with_answers
from panelforge.llm.rolling import Words, covered, member, mix, windows, words
from panelforge.sources.tables import read_table

PASSAGE = 35
REFERENCE, AGAIN = np.uint64(1), np.uint64(2)


def _probes(found: Words, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window as long as a block in a text that can hold a passage: start, hash, and whether it is a block."""
    block = (passage + 1) // 2
    starts, hashes = found.windows(block)
    text = found.texts[starts]
    long = found.counts[text] >= passage
    starts, text = starts[long], text[long]
    return starts, hashes[long] & ~np.uint64(3), (starts - found.first[text]) % block == 0


def _distinct(hashes: np.ndarray, is_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and marks: is any a reference block, does the hash occur again?"""
    marked = np.sort(hashes | is_block.astype(np.uint64))
    keys = marked & ~np.uint64(3)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    again = np.diff(first, append=len(keys)) > 1
    any_block = np.bitwise_or.reduceat(marked & REFERENCE, first) if len(first) else first.astype(np.uint64)
    return keys[first], any_block | again.astype(np.uint64) * AGAIN


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of passages that occur elsewhere: ``(doc_id, n_words, n_removed, text)``.

    A word goes if it lies in ``passage`` consecutive words that also start at any other place, in the same
    document or another one; all copies go. The words that stay are joined by single spaces. NULL and
    empty texts have no words. Repeated rows count as copies and each give a row; other columns of ``docs``
    are not read.
    """
    slices, buckets = into_slices(docs, doc, text)
    block = (passage + 1) // 2

    def offer(slice_id: int, rows: pa.Table) -> pa.Table:
        _, hashes, is_block = _probes(words(rows["text"]), passage)
        keys, marks = _distinct(hashes, is_block)
        # The bucket is known from the high bits, so the low half of the hash is enough to tell keys apart.
        return pack(slice_id, bucket_edges(keys, buckets), (keys | marks).astype(np.uint32))

    def meet(rows: pa.Table) -> pa.Table:
        sent = unpack(rows["values0"], np.uint32)
        keys, marks = _distinct_marked(np.concatenate(sent))
        hit = keys[marks == 3]
        bits = [np.packbits(member(s >> 2, hit)).tobytes() for s in sent]
        return pa.table([rows["slice"], rows["bucket"], pa.array(bits, pa.binary())], ["slice", "bucket", "bits"])

    hits = in_buckets(from_slices(slices, offer, packed(1)), meet, "slice int, bucket int, bits binary")

    def extend(slice_id: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = words(rows["text"])
        starts, hashes, is_block = _probes(found, passage)
        keys, _ = _distinct(hashes, is_block)
        edges, hit = bucket_edges(keys, buckets), np.zeros(len(keys), bool)
        for b, bits in zip(answers["bucket"].to_pylist(), unpack(answers["bits"], np.uint8)):
            hit[edges[b] : edges[b + 1]] = np.unpackbits(bits, count=edges[b + 1] - edges[b])
        anchors = starts[member(hashes, keys[hit])]
        near = covered(np.maximum(anchors - (passage - block), 0), passage - block + 1, len(found.starts) + passage)
        starts, hashes = found.windows(passage)
        starts, hashes = starts[near[starts]], hashes[near[starts]]
        keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
        # A second, independent hash joins the bucket in telling passages apart.
        second = windows(mix(found.hashes), passage)[starts[first]] & ~np.uint64(1) | (n > 1).astype(np.uint64)
        return pack(slice_id, bucket_edges(keys, buckets), second, starts[first].astype(np.uint32))

    def compare(rows: pa.Table) -> pa.Table:
        sent, places = unpack(rows["values0"], np.uint64), unpack(rows["values1"], np.uint32)
        ordered = np.sort(np.concatenate(sent))
        keys = ordered >> np.uint64(1)
        twice = np.concatenate([keys[1:][keys[1:] == keys[:-1]], keys[(ordered & np.uint64(1)) == 1]])
        twice.sort()
        found = [p[member(s >> np.uint64(1), twice)].tobytes() for s, p in zip(sent, places)]
        return pa.table([rows["slice"], pa.array(found, pa.binary())], ["slice", "places"])

    repeats = in_buckets(with_answers(slices, hits, extend, packed(2)), compare, "slice int, places binary")

    def cut(slice_id: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = words(rows["text"])
        starts, hashes = found.windows(passage)
        places = np.concatenate([np.empty(0, np.uint32), *unpack(answers["places"], np.uint32)])
        repeated = np.sort(hashes[np.searchsorted(starts, places)])
        gone = covered(starts[member(hashes, repeated)], passage, len(found.starts))
        removed = np.bincount(found.texts[gone], minlength=len(rows))
        return pa.table([rows["doc_id"], found.counts, removed, found.joined(~gone)], ["doc_id", "n_words", "n_removed", "text"])

    kind = slices.schema["doc_id"].dataType.simpleString()
    return with_answers(slices, repeats, cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def _distinct_marked(sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of one bucket in order, with the marks of all slices together."""
    ordered = np.sort(sent)
    keys = ordered >> 2
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    again = np.diff(first, append=len(keys)) > 1
    return keys[first], np.bitwise_or.reduceat(ordered & 3, first) | again * np.uint32(AGAIN)


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words that occur more than once from all documents, with a digest of what is kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
