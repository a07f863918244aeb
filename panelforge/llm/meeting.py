"""Let equal hashes from all over a corpus meet, without a row for every hash.

Documents are dealt into slices of a few megabytes. A slice hashes all its texts at once and sends its
hashes, packed, to buckets by hash value; a bucket sees every slice's copies of a hash and answers the
slices. Both are sized by bytes, so their number grows with the corpus and their memory does not.
Within a slice each hash is sent once, so a passage that fills a third of the corpus is sent once a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000
BUCKET_BYTES = 16_000_000


def into_slices(docs: DataFrame, doc: str, text: str) -> tuple[DataFrame, int]:
    """``(slice, doc_id, text)`` of all documents, and how many buckets their hashes need.

    The slice follows from the row itself: copies under different ids spread evenly, and a row is in
    the same slice whenever the table is read again.
    """
    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SLICE_BYTES + 1)).cast("int")
    return rows.select(place.alias("slice"), "doc_id", "text"), size // BUCKET_BYTES + 1


def in_order(slice_rows: pa.Table) -> pa.Table:
    """The rows of a slice in an order that does not depend on how they arrived."""
    return slice_rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in the sorted 64-bit ``keys``, and their number."""
    of_key = (keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
    return np.searchsorted(of_key, np.arange(buckets + 1, dtype=np.uint64))


def pack(slice_id: int, edges: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row per bucket that gets anything: the bucket, the slice, and each column's values as bytes."""
    full = np.flatnonzero(np.diff(edges))
    cut = lambda values: pa.array([values[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary())
    names = ["bucket", "slice", *(f"values{k}" for k in range(len(columns)))]
    return pa.table([pa.array(full, pa.int32()), pa.array([slice_id] * len(full), pa.int32()), *map(cut, columns)], names)


def unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in column]


def packed(columns: int) -> str:
    """The schema of what ``pack`` returns for so many columns."""
    return "bucket int, slice int" + "".join(f", values{k} binary" for k in range(columns))


def from_slices(slices: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(slice, rows)`` on every slice."""
    return slices.groupBy("slice").applyInArrow(lambda rows: work(rows["slice"][0].as_py(), in_order(rows)), schema)


def with_answers(slices: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(slice, rows, answers)`` on every slice and what the buckets answered it."""

    def both(rows: pa.Table, answered: pa.Table) -> pa.Table:
        return work(rows["slice"][0].as_py(), in_order(rows), answered)

    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(both, schema)


def in_buckets(sent: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(rows)`` on everything that was sent to a bucket."""
    return sent.groupBy("bucket").applyInArrow(work, schema)
