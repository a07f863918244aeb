"""Exact row numbering without a single-task window.

A window with no partition key moves every row to one task. Instead the rows are range-partitioned
and sorted on the order key, tagged with their position inside the partition, and the per-partition
counts (one row per partition, a bounded table) are turned into running offsets that are broadcast
back. The tagged table is checkpointed to the shared folder so the counts and the positions come from
the same materialised rows, even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir

_POS_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order; ties take consecutive numbers in some order."""
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("__mid"), _POS_BITS)
    counts = tagged.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per Spark partition: a bounded table, safe to number in one task and broadcast.
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    out = tagged.withColumn("__pid", pid).join(F.broadcast(offsets), "__pid")
    pos = F.col("__mid") - F.shiftleft(F.col("__pid"), _POS_BITS)
    return out.withColumn(name, (F.col("__off") + pos + 1).cast("long")).drop("__mid", "__pid", "__off")


def dense_rank_keys(
    df: DataFrame, key: str, name: str = "rank", nulls_last: bool = True, partitions: int | None = None
) -> DataFrame:
    """Dense rank of the distinct values of ``key`` (one row per value, NULL a value of its own)."""
    values = df.select(key).distinct()
    order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return global_row_number(values, [order], name, partitions)


def group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Number rows from 1 within each key in ``order_by`` order.

    Built on the global numbering (sorted by key, then ``order_by``): a row's number within its key
    is its global number minus the key's first global number plus one. The first number per key is
    a partial aggregate, so a hot key is never gathered into one task.
    """
    order = [F.col(k).asc_nulls_last() for k in keys] + list(order_by)
    numbered = global_row_number(df, order, "__g", partitions)
    firsts = numbered.groupBy(*keys).agg(F.min("__g").alias("__g0"))
    joined = numbered.join(firsts.withColumnsRenamed({k: f"__k_{k}" for k in keys}), [
        numbered[k].eqNullSafe(F.col(f"__k_{k}")) for k in keys
    ]).drop(*[f"__k_{k}" for k in keys])
    return joined.withColumn(name, (F.col("__g") - F.col("__g0") + 1).cast("long")).drop("__g", "__g0")
