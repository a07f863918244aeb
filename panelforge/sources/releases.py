"""Publish several tables together, so that readers never see a mix of old and new ones.

A release has two folders and a pointer to the one that is live. Publishing writes all tables into the other folder
and then switches the pointer in one step. A run that stops before leaves the old release as it was; the next run
overwrites what it left. Readers that have begun keep their files until the release after the next is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources.sinks import read_note, write_note

SIDES = ("a", "b")
POINTER = "live"


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` by name as the new release at ``path``. They must not be read from the release before the last."""
    side = SIDES[read_note(spark, f"{path}/{POINTER}") == SIDES[0]]
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{side}/{name}")
    write_note(spark, f"{path}/{POINTER}", side)


def read_release(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the live release."""
    side = read_note(spark, f"{path}/{POINTER}")
    if side is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(f"{path}/{side}/{name}")
