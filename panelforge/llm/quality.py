"""Rule-based text quality: does a document's make-up look like running text in a known language?

Two histograms of every document, over character classes and over common words, are compared with
each language's own histograms by the Jensen-Shannon distance. The languages' histograms come from the
whole corpus but for very short and repetitive documents. The fewer words a document has, the further they may stray from a language by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.rolling import LOWER, SPACES, Words, blocks, covered, mix, repeated, spans, words
from panelforge.sources.tables import read_table

COMMON_WORDS = 50
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Limits that texts labelled as good stay within, with some room. The one for words holds from so many words on;
# a shorter text may be further off than expected of its length by SHORT_ROOM.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.35
LONG_TEXT = 100
SHORT_ROOM = 0.1

# Character classes, by the first byte of a character: space, small letter, capital, digit, other ASCII
# characters, and characters beyond ASCII.
CLASSES = np.full(256, 4, np.uint8)
CLASSES[SPACES] = 0
CLASSES[97:123] = 1
CLASSES[65:91] = 2
CLASSES[48:58] = 3
CLASSES[128:192] = 6  # a later byte of a character: no class
CLASSES[192:] = 5
N_CLASSES = 6
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _class_counts(found: Words) -> np.ndarray:
    """Characters of each class per text, without the line end that follows each text."""
    n = len(found.offsets) - 1
    text = np.repeat(np.arange(n), np.diff(found.offsets))
    counts = np.bincount(text * 7 + CLASSES[found.data], minlength=n * 7).reshape(n, 7)[:, :N_CLASSES]
    counts[:, 0] -= 1
    return counts


def _lower(found: Words) -> np.ndarray:
    return spans(LOWER[found.data].astype(np.uint64), found.starts, found.ends)


def _base_failed(n: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    return (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[dict]:
    """Each language's share of character classes and of its most common words, over all documents that pass the base rule.

    One entry per value of ``lang``, so that column must hold language codes. Documents without a
    language or text add nothing. Words are held by their hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 8_000_000):
            found, codes = words(block.column("text")), block.column("lang").dictionary_encode()
            of_text, names = codes.indices.to_numpy(), codes.dictionary
            of_text = np.where(_base_failed(found.counts, _repeated_words(found)), -1, of_text)
            classes, hashes, of_word = _class_counts(found), _lower(found), of_text[found.texts]
            for k in range(len(names)):
                common, n = np.unique(hashes[of_word == k], return_counts=True)
                keys = np.concatenate([np.arange(N_CLASSES), common.view(np.int64)])
                kinds = np.repeat([True, False], [N_CLASSES, len(common)])
                counts = np.concatenate([classes[of_text == k].sum(axis=0), n])
                yield pa.record_batch([pa.array([names[k].as_py()] * len(keys), pa.string()), pa.array(kinds), pa.array(keys), pa.array(counts)], ["lang", "is_class", "key", "n"])

    texts = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = texts.mapInArrow(count, "lang string, is_class boolean, key long, n long").groupBy("lang", "is_class", "key").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang", "is_class").orderBy(F.desc("n"), "key")
    totals = counts.groupBy("lang", "is_class").agg(F.sum("n").alias("total"))
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMMON_WORDS)
    rows = top.join(totals, ["lang", "is_class"]).orderBy("lang", "is_class", "key").collect()
    out = []
    for name in sorted({r["lang"] for r in rows}):
        classes, common = np.zeros(N_CLASSES), {}
        for r in rows:
            if r["lang"] == name and r["is_class"]:
                classes[r["key"]] = r["n"] / max(r["total"], 1)
            elif r["lang"] == name:
                common[r["key"] % 2**64] = r["n"] / r["total"]
        if common:
            keys = np.array(sorted(common), np.uint64)
            shares = np.array([common[int(k)] for k in keys])
            limits = word_limits(np.append(shares, 1 - shares.sum()))
            out.append({"lang": name, "classes": classes, "words": keys, "shares": shares, "limits": limits})
    return out


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of counts from a distribution; a row of zeros is at distance 1."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def divergence(a):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / middle), 0).sum(axis=1)

    distance = np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(reference, p.shape))) / 2, 0, 1))
    return np.where(counts.sum(axis=1) > 0, distance, 1.0)


def word_limits(reference: np.ndarray) -> np.ndarray:
    """How far the words of running text may be from a language, for texts of 0 to ``LONG_TEXT`` words.

    ``reference``: the shares of the common words, and of all others at the end. A short text may be as far off
    as so many words drawn from the language are expected to be, and a little further.
    """
    q = np.clip(reference, 1e-12, 1 - 1e-12)[:, None]
    logs = np.concatenate([[0], np.cumsum(np.log(np.arange(1, LONG_TEXT)))])
    limits = np.full(LONG_TEXT + 1, MAX_WORD_DISTANCE)
    for n in range(1, LONG_TEXT):
        k = np.arange(n + 1)
        chance = np.exp(logs[n] - logs[k] - logs[n - k] + k * np.log(q) + (n - k) * np.log1p(-q))
        p = k / n
        divergence = p * np.log2(np.maximum(p, 1e-12) * 2 / (p + q)) + q * np.log2(q * 2 / (p + q))
        limits[n] = max(np.sqrt((chance * divergence).sum() / 2) + SHORT_ROOM, MAX_WORD_DISTANCE)
    return limits


def _distances(found: Words, references: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distance from the nearest language, by character classes and by common words.

    The third array says whether the words are near enough to any language for the text's length.
    """
    n = len(found.offsets) - 1
    if not references:
        return np.zeros(n), np.zeros(n), np.ones(n, bool)
    classes, hashes, texts = _class_counts(found), _lower(found), found.texts
    by_class, by_word, near, length = [], [], np.zeros(n, bool), np.minimum(found.counts, LONG_TEXT)
    for ref in references:
        by_class.append(jensen_shannon(classes, ref["classes"]))
        size = len(ref["words"])
        place = np.minimum(np.searchsorted(ref["words"], hashes), size - 1)
        place[ref["words"][place] != hashes] = size
        counts = np.bincount(texts * (size + 1) + place, minlength=n * (size + 1)).reshape(n, size + 1)
        by_word.append(jensen_shannon(counts, np.append(ref["shares"], 1 - ref["shares"].sum())))
        # Short texts without any common word can be within the limit, though chance hardly ever makes such.
        odd = (length < LONG_TEXT) & (counts[:, -1] == length) & (max(1 - ref["shares"].sum(), 0) ** length < 1e-6)
        near |= (by_word[-1] <= ref["limits"][length]) & ~odd
    return np.min(by_class, axis=0), np.min(by_word, axis=0), near


def _repeated_lines(found: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line, per text."""
    n = len(found.offsets) - 1
    ends = np.flatnonzero(found.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(found.offsets, starts, side="right") - 1
    keys = mix(spans(found.data.astype(np.uint64), starts, ends) + mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def _repeated_words(found: Words, size: int = 8) -> np.ndarray:
    """Words that lie in a window of ``size`` words found twice or more in their text."""
    starts, hashes = found.windows(size)
    again = repeated(mix(hashes + mix(found.texts[starts].astype(np.uint64))))
    inside = covered(starts[again], size, len(found.starts))
    return np.bincount(found.texts[inside], minlength=len(found.offsets) - 1)


def judge_quality(docs: DataFrame, doc: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: its counts, its distances from the nearest language, and the verdict ``kept``.

    ``base_failed`` marks documents under 20 words, or with over 30 % of their words in repeated passages.
    A NULL or empty text has no words and fails. With no language to compare with, only that rule judges.
    Repeated rows each give a row; other columns of ``docs`` are not read.
    """
    references = language_references(docs, text, lang)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = words(block.column("text"))
            n, texts = found.counts, np.repeat(np.arange(len(block)), np.diff(found.offsets))
            of_text = lambda mask: np.bincount(texts[mask], minlength=len(block))
            by_class, by_word, near = _distances(found, references)
            repeats = _repeated_words(found)
            failed = _base_failed(n, repeats)
            fits = (by_class <= MAX_CLASS_DISTANCE) & near
            columns = [
                n, of_text(~SPACES[found.data] & (CLASSES[found.data] < 6)), of_text(SYMBOLS[found.data]),
                _repeated_lines(found), repeats, failed, ~failed & fits, by_class, by_word,
            ]
            yield pa.record_batch([block.column("doc_id"), *map(pa.array, columns)], names)

    rows = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInArrow(judge, schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(read_table(spark, folder, "documents"))
