"""Column profiles computed in one pass over the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count and whole-number percentage (halves to even) per column, most missing first.

    One aggregate computes every count map-side; the 11-or-so result rows are then unpivoted and
    ordered. Ties keep the listed column order.
    """
    return profile_from_counts(df.agg(*missing_count_columns(df, cols)), cols)


def missing_count_columns(df: DataFrame, cols: Sequence[str]) -> list:
    """Aggregate expressions: the row total ``__total`` and one missing count per column."""
    return [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.col(c).isNull() | (F.isnan(F.col(c)) if _is_float(df, c) else F.lit(False))).alias(c) for c in cols
    ]


def profile_from_counts(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn one row of missing counts (see :func:`missing_count_columns`) into the ordered profile."""
    stacked = counts.select(
        "__total",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("order"), F.lit(c).alias("variable"), F.col(c).alias("missing"))
                      for i, c in enumerate(cols)])
        ).alias("s"),
    ).select("__total", "s.*")
    # One row per profiled column: a bounded table, ordered in a single task.
    w = Window.orderBy(F.col("missing").desc(), F.col("order").asc())
    return stacked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "variable",
        F.col("missing").cast("long").alias("missing"),
        F.bround(F.try_divide(F.col("missing") * F.lit(100.0), F.col("__total")), 0).alias("pct"),
    )


def _is_float(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("double", "float")
