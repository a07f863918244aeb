"""Fill unanswered questions several times over, with answers drawn from similar records (multiple imputation)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAW, FILLED = "imputation", "filled"
MIN_DONORS = 30
BANDS = 64


def chance(*parts: Column) -> Column:
    """A number above 0 and below 1 that depends on ``parts`` alone."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) + 0.5) / float(1 << 40)


def cell_name(level: int, traits: Sequence[str]) -> Column:
    return F.concat_ws("|", F.lit(level), *[F.coalesce(F.expr(t).cast("string"), F.lit("?")) for t in traits])


def answer_ranges(rows: DataFrame, key: str, column: str, levels: Sequence[Sequence[str]], draws: int, seed: int) -> DataFrame:
    """The answers of each cell, laid out between 0 and 1 by how often they should be drawn.

    Every draw weighs the answers anew, each record by an exponential chance of its own: this carries how little a few
    answers tell into the spread between draws. Weights are whole numbers, so their sums do not depend on the order of rows.
    """
    known = rows.where(F.col(column).isNotNull())
    weigh = lambda m: F.sum((-F.log(chance(F.lit(seed), F.lit(column), F.lit(-m), F.col(key))) * (1 << 20)).cast("long") + 1)
    names = F.array(*[cell_name(i, level) for i, level in enumerate(levels)])
    counted = known.groupBy(names.alias("cells"), F.col(column).alias("answer")).agg(
        F.count(F.lit(1)).alias("donors"), F.array(*[weigh(m) for m in range(1, draws + 1)]).alias("weights")
    )
    cells = counted.select(F.explode("cells").alias("cell"), "answer", "donors", "weights")
    cells = cells.select("cell", "answer", "donors", F.posexplode("weights").alias("draw", "weight"))
    cells = cells.groupBy("cell", (F.col("draw") + 1).alias("draw"), "answer").agg(F.sum("donors").alias("donors"), F.sum("weight").alias("weight"))
    whole = Window.partitionBy("cell", "draw")
    upto = F.sum("weight").over(whole.orderBy("answer"))
    total = F.sum("weight").over(whole)
    return cells.select("cell", "draw", "answer", F.sum("donors").over(whole).alias("donors"),
                        ((upto - F.col("weight")) / total).alias("low"), (upto / total).alias("high"))


def draw_answers(rows: DataFrame, gaps: DataFrame, key: str, column: str, levels: Sequence[Sequence[str]], draws: int, seed: int) -> DataFrame:
    """``gaps`` with ``column`` filled where it is NULL, from the first level whose cell has ``MIN_DONORS`` answers in ``rows``."""
    ranges = answer_ranges(rows, key, column, levels, draws, seed).checkpoint()
    enough = ranges.where((F.col("donors") >= MIN_DONORS) | F.col("cell").startswith(f"{len(levels) - 1}")).select("cell").distinct()
    open_ = F.col(column).isNull()
    found = gaps
    for i, level in enumerate(levels):
        found = found.withColumn(f"__name{i}", F.when(open_, cell_name(i, level)))
        found = found.join(enough.select(F.col("cell").alias(f"__cell{i}")), F.col(f"__name{i}") == F.col(f"__cell{i}"), "left")
    found = found.withColumn("__own", F.coalesce(*[f"__cell{i}" for i in range(len(levels))]))
    found = found.withColumn("__at", chance(F.lit(seed), F.lit(column), F.col(DRAW), F.col(key)))
    # Each range is listed under every band that it touches, so a draw meets only the few ranges of its own band.
    last = F.least(F.floor(F.col("high") * BANDS), F.lit(BANDS - 1))
    banded = ranges.select("cell", "draw", "answer", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * BANDS), last)).alias("band"))
    banded = banded.toDF(*[f"__{c}" for c in banded.columns])
    match = (
        (F.col("__own") == F.col("__cell")) & (F.col(DRAW) == F.col("__draw")) & (F.floor(F.col("__at") * BANDS) == F.col("__band"))
        & (F.col("__at") >= F.col("__low")) & (F.col("__at") < F.col("__high"))
    )
    return found.join(banded, match, "left").withColumn(column, F.coalesce(column, "__answer")).select(*gaps.columns)


def impute(rows: DataFrame, key: str, columns: Mapping[str, Sequence[Sequence[str]]], draws: int, seed: int) -> DataFrame:
    """``draws`` copies of ``rows``, numbered from 1 in ``imputation``, with no NULL left in ``columns``; ``filled`` counts a row's.

    ``columns`` gives, for each column to fill, lists of traits (SQL expressions) that a record must share with those whose
    answers it may get: the first list whose records gave at least ``MIN_DONORS`` answers counts; the last should be empty.
    Columns are filled in their order, so traits can use columns filled before. Traits and answers should have few distinct
    values, such as codes or rounded shares.

    A draw depends on ``seed``, the record's ``key`` (unique, never NULL) and the answers, not on the order or partitions
    of ``rows``. A row stays out if a column has no answer at all.
    """
    unanswered = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    numbered = F.explode(F.sequence(F.lit(1), F.lit(draws))).alias(DRAW)
    rows = rows.withColumn(FILLED, unanswered)
    whole = rows.where(F.col(FILLED) == 0).select("*", numbered)
    gaps = rows.where(F.col(FILLED) > 0).select("*", numbered)
    for column, levels in columns.items():
        gaps = draw_answers(rows, gaps, key, column, levels, draws, seed)
    return whole.unionByName(gaps.dropna(subset=list(columns)))
