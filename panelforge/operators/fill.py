"""Carry known values along each entity's ordered rows (forward, backward, or forward then backward).

A window partitioned by entity alone would put a hot entity's rows into one task. The rows are
instead numbered globally in (entity, order) order and cut into chunks of at most ``chunk_rows``
consecutive rows. Three bounded steps follow:

1. per (entity, chunk): the last and first known value (a partial aggregate);
2. per entity, over its chunk summaries: the value carried in from earlier / later chunks
   (a window over one summary row per chunk);
3. per (entity, chunk): a running fill over at most ``chunk_rows`` rows, falling back on the carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.numbering import global_row_number

DEFAULT_CHUNK_ROWS = 1 << 20

_DIRECTIONS = {"down", "up", "downup"}


def fill_gaps(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[Column],
    direction: str | dict[str, str] = "down",
    out_names: Sequence[str] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Fill NULLs in ``cols`` within each key, ordered by ``order_by``.

    ``down`` takes the nearest earlier known value, ``up`` the nearest later one and ``downup`` the
    earlier one if any, else the later one (a dict gives one direction per column). Known values
    never change. Results go to ``out_names``
    (default: replace the columns). Rows whose key is NULL are treated as one more key.
    """
    directions = direction if isinstance(direction, dict) else {c: direction for c in cols}
    if any(directions[c] not in _DIRECTIONS for c in cols):
        raise ValueError(f"direction must be one of {sorted(_DIRECTIONS)}")
    out_names = list(out_names or cols)
    order = [F.col(k).asc_nulls_last() for k in keys] + list(order_by)
    numbered = global_row_number(df, order, "__g").withColumn(
        "__chunk", F.floor((F.col("__g") - 1) / F.lit(chunk_rows)).cast("long")
    )
    part = list(keys) + ["__chunk"]

    # 1. chunk summaries: (g, value) of the last and first known value per column.
    aggs = []
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("__g").alias("g"), F.col(c).alias("v")))
        aggs += [F.max(known).alias(f"__last_{c}"), F.min(known).alias(f"__first_{c}")]
    summary = numbered.groupBy(*part).agg(*aggs)

    # 2. carries between chunks of one key: a window over one summary row per chunk.
    by_key_fwd = Window.partitionBy(*keys).orderBy(F.col("__chunk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    by_key_bwd = Window.partitionBy(*keys).orderBy(F.col("__chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for c in cols:
        carries.append(F.max(f"__last_{c}").over(by_key_fwd).getField("v").alias(f"__in_down_{c}"))
        carries.append(F.min(f"__first_{c}").over(by_key_bwd).getField("v").alias(f"__in_up_{c}"))
    carry = summary.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__chunk").alias("__kc"), *carries)

    # 3. running fill inside each chunk, falling back on the carried value.
    cond = [numbered[k].eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [numbered["__chunk"] == F.col("__kc")]
    joined = numbered.join(carry, cond, "left").drop(*[f"__k_{k}" for k in keys], "__kc")
    fwd = Window.partitionBy(*part).orderBy(F.col("__g").asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*part).orderBy(F.col("__g").desc()).rowsBetween(Window.unboundedPreceding, 0)
    results = {}
    for c, out in zip(cols, out_names):
        down = F.coalesce(F.last(F.col(c), ignorenulls=True).over(fwd), F.col(f"__in_down_{c}"))
        up = F.coalesce(F.last(F.col(c), ignorenulls=True).over(bwd), F.col(f"__in_up_{c}"))
        if directions[c] == "down":
            results[out] = down
        elif directions[c] == "up":
            results[out] = up
        else:
            results[out] = F.coalesce(down, up)
    filled = joined.withColumns(results)
    helper = ["__g", "__chunk"] + [f"__in_down_{c}" for c in cols] + [f"__in_up_{c}" for c in cols]
    return filled.drop(*helper)
