"""Balanced entity-by-period grids, built by exploding a year sequence per distinct entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def expand_fixed_range(df: DataFrame, entity: str, period: str, lo: int, hi: int) -> DataFrame:
    """Every distinct non-NULL entity crossed with periods ``lo..hi`` inclusive."""
    if lo > hi:
        raise ValueError(f"empty period range {lo}..{hi}")
    ids = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    return ids.select(entity, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(period))


def rising_sequence(lo: Column, hi: Column) -> Column:
    """All whole numbers from ``lo`` to ``hi``; nothing if ``lo`` is the larger one, where Spark would count down."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def expand_observed_range(df: DataFrame, entity: str, period: str, bounds_col: str) -> DataFrame:
    """Every distinct entity crossed with the periods between the lowest and highest value of
    ``bounds_col`` in ``df``, however far apart. The bounds are scalar subqueries: one partial aggregate,
    evaluated once."""
    lo = df.agg(F.min(bounds_col)).scalar()
    hi = df.agg(F.max(bounds_col)).scalar()
    ids = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    return ids.select(entity, F.explode(rising_sequence(lo, hi)).alias(period))
