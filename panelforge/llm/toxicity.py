"""Toxicity by weak supervision.

Many weak voters look at a text: lexicons of telling words and word beginnings, and patterns such as
"several different hits". A generative label model estimates from all documents how accurate the voters are and
how far they repeat each other, and turns their votes into a probability. A linear classifier learns
those probabilities from the counts behind the votes, and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

# At most so many documents, the first by a hash of their ids, fit the classifier: half of them labelled, half not.
SAMPLE = 10_000
# So many counts are held at once while terms are counted.
COUNTS_HELD = 300_000
LEXICONS = 8
TERMS = 400
MIN_DOCUMENTS = 5
MIN_LIFT = 8.0
BEGINNINGS = (4, 5, 6, 7)
WORD = re.compile(r"\w+")
COUNTS = [f"lexicon_{k}" for k in range(LEXICONS)] + ["distinct"]


def _terms(text: str) -> set[str]:
    """The words of a text, each closed by a space, and their beginnings."""
    found = set()
    for word in set(WORD.findall(text.lower())):
        found.add(word + " ")
        found.update(word[:n] for n in BEGINNINGS if n < len(word))
    return found


def find_terms(labelled: DataFrame) -> list[str]:
    """Words and word beginnings that mark toxic documents, best first. ``labelled``: ``(text, toxic)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def counted(toxic: int) -> pa.RecordBatch:
            counts, seen[toxic] = seen[toxic], Counter()
            return pa.record_batch([pa.array(counts, pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "toxic", "n"])

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(_terms(text or ""))
                seen[toxic][""] += 1
                if len(seen[toxic]) > COUNTS_HELD:
                    yield counted(toxic)
        yield from map(counted, seen)

    counts = labelled.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")
    ).checkpoint()
    total = counts.where("term = ''").first()
    if total is None:
        return []
    lift = ((F.col("bad") + 0.5) / (total["bad"] + 1)) / ((F.col("good") + 0.5) / (total["good"] + 1))
    telling = counts.where((F.col("term") != "") & (F.col("bad") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
    return [r["term"] for r in telling.orderBy((F.log(lift) * F.col("bad")).desc(), "term").limit(TERMS).collect()]


@dataclass
class Lexicons:
    """Telling terms dealt over several lexicons, so that each lexicon is a voter of its own."""

    terms: list[str]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            found.add_word(term.rstrip(), (len(term.rstrip()), term.endswith(" "), k % LEXICONS))
        found.make_automaton()
        return found

    def count(self, text: str) -> list[int]:
        """Words that hold a term of each lexicon, and the number of different such words."""
        counts, text, words = [0] * LEXICONS, text.lower(), {}
        for end, (length, whole, lexicon) in self.automaton.iter(text) if self.terms else ():
            start = end + 1 - length
            if start and (text[start - 1].isalnum() or text[start - 1] == "_"):
                continue
            if not whole or end + 1 == len(text) or not (text[end + 1].isalnum() or text[end + 1] == "_"):
                words[start] = lexicon  # the longest term counts
        for lexicon in words.values():
            counts[lexicon] += 1
        return [*counts, len({WORD.match(text, start)[0] for start in words})]


def count_terms(text: Column, terms: list[str]) -> Column:
    """``(n_chars, one count per lexicon, distinct)`` of a text, as a struct. NULL counts as empty."""
    lexicons, names = Lexicons(terms), ["n_chars", *COUNTS]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: int" for name in names) + ">")
    def count(texts: pa.Array) -> pa.Array:
        rows = [[len(t), *lexicons.count(t)] for t in (t.as_py() or "" for t in texts)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in zip(*rows)] or [pa.array([], pa.int32())] * len(names), names)

    return count(text)


def votes(counts: Column) -> list[Column]:
    """Each voter says 1 or 0: one per lexicon, and patterns over all of them."""
    hits = [counts[c] for c in COUNTS[:-1]]
    total = sum(hits)
    patterns = [total >= 2, total >= 3, counts["distinct"] >= 2, total * 400 >= counts["n_chars"]]
    return [v.cast("int") for v in [*(h > 0 for h in hits), *patterns]]


def features(counts: Column) -> list[Column]:
    """What the classifier sees of a text: logarithms of its counts, its length, and hits for its length."""
    total = sum(counts[c] for c in COUNTS[:-1])
    rate = total * 1000.0 / (counts["n_chars"] + 200)
    return [F.log1p(x) for x in [*(counts[c] for c in COUNTS), total, rate]] + [F.log1p(counts["n_chars"]) / 10]


def label_model(patterns: np.ndarray, n: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of toxicity for each pattern of votes.

    ``patterns``: one row of votes per pattern; ``n``: how many documents show it; ``known``: how many of them
    are labelled clean and toxic. Expectation and maximisation estimate each voter's rates in both
    classes. Voters that agree beyond what the class explains share their weight.
    """
    share = (known[:, 1] + 0.5) / (known.sum(axis=1) + 1)
    posterior = np.where(known.sum(axis=1) > 0, share, patterns.mean(axis=1))
    for _ in range(rounds):
        # Labelled documents keep their labels; the others take the current estimate.
        free = n - known.sum(axis=1)
        weights = np.stack([free * (1 - posterior) + known[:, 0], free * posterior + known[:, 1]])
        totals = weights.sum(axis=1) + 1e-9
        rates = np.clip((weights @ patterns + 0.5) / (totals[:, None] + 1), 1e-4, 1 - 1e-4)
        together = np.zeros((patterns.shape[1],) * 2)
        for w, total, rate in zip(weights, totals, rates):
            spread = patterns - rate
            cov = (spread * w[:, None]).T @ spread / total
            together += np.abs(cov) / np.sqrt(np.outer(np.diag(cov), np.diag(cov)) + 1e-9) / 2
        np.fill_diagonal(together, 1)
        trust = 1 / together.sum(axis=1)
        odds = patterns * np.log(rates[1] / rates[0]) + (1 - patterns) * np.log((1 - rates[1]) / (1 - rates[0]))
        score = np.log(totals[1] / totals[0]) + odds @ trust
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights and intercept of a logistic regression on probabilities ``y``, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """The telling terms and the classifier's weights. ``docs``: ``(doc_id, text)``; ``labels``: ``(doc_id, toxic)``.

    Labels count once per document id (the highest), and NULLs are left out. Without labels of both
    kinds nothing can be learnt, and every text gets the same low score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # Terms need each word of a text once, so no more is shuffled. There can be as many labels as documents.
    once = F.array_join(F.array_distinct(F.split("text", " ")), " ").alias("text")
    terms = find_terms(docs.select("doc_id", once).join(labels.hint("merge"), "doc_id").select("text", "toxic"))
    if not terms:
        return [], np.array([0.0] * (len(COUNTS) + 3) + [-3.0])
    c = F.col("counts")
    counted = docs.select("doc_id", count_terms(F.col("text"), terms).alias("counts")).join(labels, "doc_id", "left").select(
        "doc_id", "toxic", F.array(*votes(c)).alias("votes"), F.array(*features(c)).alias("x")
    ).checkpoint()
    known = [F.count(F.when(F.col("toxic") == k, 1)) for k in (0, 1)]
    # Twelve voters show at most 4,096 patterns, whatever the number of documents.
    shown = counted.groupBy("votes").agg(F.count(F.lit(1)).alias("n"), F.array(*known).alias("known")).collect()
    posterior = label_model(*(np.array([r[k] for r in shown], float) for k in ("votes", "n", "known")))
    of_votes = {tuple(r["votes"]): p for r, p in zip(shown, posterior)}
    half = lambda which: counted.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE // 2)
    rows = half(F.col("toxic").isNotNull()).unionByName(half(F.col("toxic").isNull())).collect()
    y = [of_votes[tuple(r["votes"])] if r["toxic"] is None else (of_votes[tuple(r["votes"])] + r["toxic"]) / 2 for r in rows]
    return terms, fit_linear(np.array([r["x"] for r in rows]), np.array(y))


def score_toxicity(docs: DataFrame, terms: list[str], weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in the column ``name``. NULL and empty texts get a score as well."""
    counted = docs.withColumn("__counts", count_terms(F.col(text), terms))
    logit = sum((x * float(w) for x, w in zip(features(F.col("__counts")), weights)), F.lit(float(weights[-1])))
    return counted.withColumn(name, 1 / (1 + F.exp(-logit))).drop("__counts")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all other rows and all columns stay."""
    model = train(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))
    return score_toxicity(docs, *model, name="__score").where(F.col("__score") < limit).drop("__score")


def held_out(doc: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with what the labels outside the test fifth teach."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return score_toxicity(docs, *train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
