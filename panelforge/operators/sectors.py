"""Code crosswalks held as data: ordered membership rules over several code columns.

The rule table has one row per (source_column, code) with a priority and a target label. For each
code column the rules of that column are joined to the records (a broadcast hash join once the rule
table's size is checked, so the record side is never shuffled); the lowest priority among the
matches wins. A NULL code matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.joins import broadcast_if_small


def harmonize_codes(
    df: DataFrame,
    rules: DataFrame,
    code_columns: Sequence[str],
    out: str = "sector",
    priority: str = "priority",
    source: str = "source_column",
    code: str = "code",
    label: str = "sector",
) -> DataFrame:
    """Add ``out``: the label of the lowest-priority rule matching any of ``code_columns``."""
    clean = rules.select(
        F.col(source).alias("__src"), F.col(code).cast("long").alias("__code"),
        F.col(priority).alias("__prio"), F.col(label).alias("__label"),
    ).where(F.col("__code").isNotNull()).distinct()
    clean = broadcast_if_small(clean.cache())
    result = df
    picks = []
    for i, c in enumerate(code_columns):
        side = clean.where(F.col("__src") == c).select(
            F.col("__code").alias(f"__code{i}"),
            F.struct(F.col("__prio").alias("p"), F.col("__label").alias("l")).alias(f"__m{i}"),
        )
        result = result.join(side, result[c].cast("long") == side[f"__code{i}"], "left").drop(f"__code{i}")
        picks.append(F.col(f"__m{i}"))
    best = F.least(*picks) if len(picks) > 1 else picks[0]
    return result.withColumn(out, best.getField("l")).drop(*[f"__m{i}" for i in range(len(code_columns))])
