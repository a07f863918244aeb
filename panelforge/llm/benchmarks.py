"""Find documents that give away test items, also where the passages come in another order.

Documents and items that share runs of tokens are compared by greedy string tiling: the longest run
that both still hold unmarked is marked in both, again and again, down to a shortest run. The share of
an item's tokens that end up marked says how much of it the document contains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.rolling import LOWER, Words, blocks, covered, member, runs, windows, words
from panelforge.sources.tables import read_table

MIN_TILE = 5
MIN_COVERAGE = 0.6
BLOCK_BYTES = 4_000_000

# Tokens are lower-case words without punctuation, and single characters of scripts that put no spaces between words.
TOKENS = LOWER.copy()
TOKENS[[b for b in range(128) if not chr(b).isalnum()]] = 32
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
WIDE_MARKS = r"[\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]+"


def tokenize(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_MARKS, " ")
    return words(pc.replace_substring_regex(spaced, UNSPACED, r" \1 "), TOKENS)


@dataclass
class Items:
    """Test items as token hashes, with their runs of ``MIN_TILE`` tokens sorted by hash.

    ``short``: for each smaller number of tokens, the hashes of the items that are so long, in order, and the items.
    """

    ids: pa.Array
    tokens: list[np.ndarray]
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: pa.Array, texts: pa.Array) -> Items:
    found = tokenize(texts)
    starts, hashes = found.windows(MIN_TILE)
    order, texts_of = np.argsort(hashes), found.texts
    item = texts_of[starts][order]
    tokens = [found.hashes[a:b] for a, b in zip(found.first, found.first[1:])]
    short = {}
    for size in range(1, MIN_TILE):
        begins, whole = found.windows(size)
        all_of_it = found.counts[texts_of[begins]] == size
        by_hash = np.argsort(whole[all_of_it])
        short[size] = whole[all_of_it][by_hash], texts_of[begins][all_of_it][by_hash]
    return Items(ids, tokens, hashes[order], item, starts[order] - found.first[item], short)


def tile(doc: np.ndarray, item: np.ndarray, shortest: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(place in doc, place in item, length)`` of each marked run, longest first."""
    tiles, free_doc, free_item = [], np.ones(len(doc), bool), np.ones(len(item), bool)
    size = min(len(doc), len(item))
    while size >= shortest:
        whole = lambda free: np.convolve(free, np.ones(size, int), "valid") == size
        a, b = windows(doc, size), windows(item, size)
        in_doc, in_item = np.flatnonzero(whole(free_doc)), np.flatnonzero(whole(free_item))
        places = defaultdict(list)
        for j in in_item[member(b[in_item], np.sort(a[in_doc]))]:
            places[b[j]].append(j)
        for i in in_doc[member(a[in_doc], np.sort(b[in_item]))]:
            for j in places[a[i]]:
                if free_doc[i : i + size].all() and free_item[j : j + size].all():
                    free_doc[i : i + size] = free_item[j : j + size] = False
                    tiles.append((int(i), int(j), size))
                    break
        size -= 1
    return tiles


def leaks(texts: pa.Array, items: Items, min_coverage: float) -> list[tuple[int, int, float, int]]:
    """``(row, item, coverage, tiles)`` of every text that holds enough of an item."""
    found = tokenize(texts)
    starts, hashes = found.windows(MIN_TILE)
    shared = member(hashes, items.runs)
    starts, hashes = starts[shared], hashes[shared]
    low, high = (np.searchsorted(items.runs, hashes, side) for side in ("left", "right"))
    # Every (run in a text, equal run of an item); an item's runs that no text shares play no part.
    which = runs(low, high - low)
    text, item = found.texts[np.repeat(starts, high - low)], items.item[which]
    pairs = text * len(items.ids) + item
    order = np.argsort(pairs, kind="stable")
    edges = np.flatnonzero(np.diff(pairs[order], prepend=-1, append=-1))
    out = []
    for a, b in zip(edges, edges[1:]):
        rows = order[a:b]
        t, i = int(text[rows[0]]), int(item[rows[0]])
        tokens = items.tokens[i]
        if covered(np.unique(items.place[which[rows]]), MIN_TILE, len(tokens)).sum() < min_coverage * len(tokens):
            continue  # even all shared runs together cover too little
        at = np.repeat(starts, high - low)[rows] - found.first[t]
        doc = found.hashes[found.first[t] : found.first[t + 1]]
        near = covered(np.unique(at), MIN_TILE, len(doc))
        # Tokens outside shared runs only part the runs: one stands for each gap.
        kept = near | np.concatenate([[False], near[:-1]])
        tiles = tile(np.where(near, doc, np.uint64(0))[kept], tokens)
        coverage = sum(size for *_, size in tiles) / len(tokens)
        if coverage >= min_coverage:
            out.append((t, i, coverage, len(tiles)))
    for size, (whole, item) in items.short.items():
        if len(whole):
            starts, hashes = found.windows(size)
            low, high = (np.searchsorted(whole, hashes, side) for side in ("left", "right"))
            pairs = np.unique(np.repeat(found.texts[starts], high - low) * len(items.ids) + item[runs(low, high - low)])
            out += [(*divmod(pair, len(items.ids)), 1.0, 1) for pair in pairs.tolist()]
    return out


def item_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[Items]:
    """The items in blocks of a few megabytes, so that any number of items can be sent out block by block."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        yield index_items(*(pa.concat_arrays(block[name].chunks) for name in ("item", "text")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document and item where the document holds at least ``min_coverage`` of the item's tokens.

    Returns ``(doc_id, item_id, coverage, n_tiles)``. Items of fewer than five tokens must occur as a whole.
    Nothing is found in NULL or empty texts. Repeated documents and items each give their rows. Other columns
    are not read.
    """
    rows = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    kind = lambda df, name: df.schema[name].dataType.simpleString()
    schema = f"doc_id {kind(rows, 'doc_id')}, item_id {kind(benchmark, 'item_id')}, coverage double, n_tiles int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                hits = leaks(block.column("text"), sent.value, min_coverage)
                if hits:
                    row, item, coverage, tiles = zip(*hits)
                    columns = [
                        block.column("doc_id").take(pa.array(row)), sent.value.ids.take(pa.array(item)),
                        pa.array(coverage), pa.array(tiles, pa.int32()),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "coverage", "n_tiles"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold an item; all other rows and all columns stay as they are."""
    kept = docs
    for items in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, text):
                clean = np.ones(len(block), bool)
                clean[[h[0] for h in leaks(block.column(text), sent.value, min_coverage)]] = False
                yield block.filter(pa.array(clean))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain most of a benchmark item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
