"""Weighted rendezvous hashing: put records into shards so that few of them move when shards are added.

Every (key, shard) pair draws a fixed pseudo-random number and the record goes to the shard with the
highest weighted draw. A new shard can only win records for itself; no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) that ``key`` belongs to; a shard of weight 2 takes twice the share.

    Depends on the key and the weights alone. A NULL key is a key of its own. Shards of weight 0 or
    less get nothing; at least one weight must be positive.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
            draws.append(F.struct((F.log(uniform) / float(weight)).alias("draw"), F.lit(-shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a positive weight")
    return (-F.array_max(F.array(*draws))["shard"]).cast("int")


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2 ... without gathering a group into one task.

    Rows are dealt into hashed blocks within their group and numbered inside the block; the blocks'
    running counts, one row per group and block, give each block its offset. Rows equal in every
    column of ``order`` take consecutive numbers in any order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks))).checkpoint()
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "__block")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(group, "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "__block").orderBy(*order))
    return (
        dealt.join(offsets, [group, "__block"])
        .withColumn(name, (F.col("__offset") + inside - 1).cast("long"))
        .drop("__block", "__offset")
    )


def assign_shards(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", new_weight: float = 1.0
) -> DataFrame:
    """One row per record: its key, size, checksum, shard, slot, and its shard once one more is added.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the key; a NULL text counts as empty.
    Slots number the records of a shard from 0. Repeated rows each get a slot. Other columns of
    ``docs`` are neither read nor returned.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, new_weight]).alias("grown_shard"),
    )
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 24 equal shards by document id."""
    return assign_shards(read_table(spark, folder, "documents"), [1.0] * SHARDS)
