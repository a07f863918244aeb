"""Tell which class short texts belong to, by the words that known ones use (naive Bayes)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Letters with their accents as single characters, in one case; NULL stays NULL."""
    return texts.map(lambda t: t if t is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).casefold()))


def distinct_words(text: Column) -> Column:
    """The words of a text, each once: runs of letters and digits, alike in any case or form of accents."""
    return F.array_distinct(F.regexp_extract_all(composed(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def classify(texts: DataFrame, words: str, label: str, out: str) -> DataFrame:
    """``(words, out)`` for each distinct list in ``words``: the class whose texts it resembles most, learned from rows with a ``label``.

    Depends on the words alone. Words that no labelled text has tell nothing; a list without any other word gets NULL. A tie
    goes to the first class in alphabetical order.
    """
    lists = texts.groupBy(F.array_sort(words).alias(words), label).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = lists.where(F.col(label).isNotNull())
    # One row per class: a fixed, small set of labels.
    sizes = known.groupBy(label).agg(F.sum("n").alias("texts")).orderBy(label).collect()
    if not sizes:
        return lists.select(words).distinct().withColumn(out, F.lit(None).cast("string"))
    total = sum(r["texts"] for r in sizes)
    uses = known.select(label, "n", F.explode(words).alias("word"))
    found = lambda r: F.coalesce(F.sum(F.when(F.col(label) == r[label], F.col("n"))), F.lit(0))
    # How much more, or less, likely a word is in a text of each class than in any text.
    usual = (F.sum("n") + 1) / (total + 2)
    weights = uses.groupBy("word").agg(*[
        F.round(F.log((found(r) + usual) / (r["texts"] + 1) / usual), 9).cast("decimal(20,9)").alias(f"w{i}") for i, r in enumerate(sizes)
    ])
    distinct = lists.select(words).distinct()
    scores = distinct.select(words, F.explode(words).alias("word")).join(weights, "word").groupBy(words).agg(
        *[F.sum(f"w{i}").alias(f"w{i}") for i in range(len(sizes))]
    )
    ranked = [
        F.struct((F.col(f"w{i}").cast("double") + F.log(F.lit(r["texts"] / total))).alias("score"), F.lit(-i), F.lit(r[label]).alias("label"))
        for i, r in enumerate(sizes)
    ]
    best = F.greatest(*ranked) if len(ranked) > 1 else ranked[0]
    return distinct.join(scores.select(words, best["label"].alias(out)), words, "left")
