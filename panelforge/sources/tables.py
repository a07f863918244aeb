"""Readers for the survey tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.frame import require_columns


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_survey(spark: SparkSession, folder: str, name: str = "survey_waves") -> DataFrame:
    """The raw delivery, checked for its required numeric columns before any data is read.

    Only the 23 declared columns are selected, so extra delivered columns are pruned at the scan.
    """
    df = read_table(spark, folder, name)
    require_columns(df, study.REQUIRED_NUMERIC, numeric=True)
    present = [c for c in study.RAW_COLUMNS if c in df.columns]
    return df.select(*present)


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    rules = read_table(spark, folder, "sector_rules")
    require_columns(rules, ["priority", "source_column", "code", "sector"])
    return rules


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "value_labels")
    require_columns(labels, ["variable", "code", "label"])
    return labels


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    rev = read_table(spark, folder, "wave_revisions")
    require_columns(rev, ["rev_id", "idnum", "year", "revised_at", "action"] + study.CODED_COLUMNS)
    return rev


def cast_to_raw_schema(df: DataFrame) -> DataFrame:
    """Cast the declared survey columns to their declared types (keeps column order)."""
    types = {f.name: f.dataType for f in study.RAW_SCHEMA.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
