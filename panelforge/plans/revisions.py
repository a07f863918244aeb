"""Revision deliveries: pick the winning revision per establishment-year and upsert it into the panel.

A revision replaces (update) or withdraws (delete) the whole report of an establishment and year.
The winner per key is the latest ``revised_at``, ties to the highest ``rev_id``; picking it is a
partial aggregate, so re-applying the same revisions, or applying them in another order, gives the
same panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.missing import strip
from panelforge.plans import panel
from panelforge.session import table_folder
from panelforge.sources.sinks import read_note, state_of, write_note
from panelforge.sources.tables import read_revisions, read_rules, read_survey, table_path

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD
ACTIONS = ["update", "delete"]
# Kept with the revised panel: the files it was made of. Spark does not read names that start with an underscore.
SOURCES_NOTE = "_made_of"
REVISED_COLUMNS = study.RAW_COLUMNS + ["rev_id"]


def valid_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with a normalised action; unknown actions are dropped."""
    rev = revisions.withColumn("action", F.lower(strip(F.col("action"))))
    return rev.where(F.col("action").isin(ACTIONS))


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (idnum, year): the winner's id, action, time and coded columns, plus the count."""
    rev = valid_revisions(revisions)
    best = rev.groupBy(ID, YEAR).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max(F.struct("revised_at", "rev_id", "action", *study.CODED_COLUMNS)).alias("w"),
    )
    return best.select(ID, YEAR, "revisions", "w.*")


def revised_reports(survey: DataFrame, winners: DataFrame) -> DataFrame:
    """The few survey records that a revision is for, so that the whole survey is never grouped."""
    return survey.select(ID, YEAR, REC).join(winners.select(ID, YEAR), [ID, YEAR], "left_semi")


def apply_revisions(survey: DataFrame, winners: DataFrame) -> DataFrame:
    """The panel with winning revisions applied (see module docstring); ``rev_id`` marks revised rows."""
    keys = winners.select(ID, YEAR, "action", "revised_at", "rev_id", *study.CODED_COLUMNS)
    untouched = survey.join(keys.select(ID, YEAR), [ID, YEAR], "left_anti").select(
        *study.RAW_COLUMNS, F.lit(None).cast("long").alias("rev_id")
    )
    first_rec = revised_reports(survey, keys).groupBy(ID, YEAR).agg(F.min(REC).alias(REC))
    updates = keys.where(F.col("action") == "update").join(first_rec, [ID, YEAR], "left")
    types = {f.name: f.dataType for f in study.RAW_SCHEMA.fields}
    inserted = updates.select(
        F.col(REC).cast("long").alias(REC), ID, YEAR, F.col("revised_at").alias("received_at"),
        *[F.col(c).cast(types[c]).alias(c) for c in study.CODED_COLUMNS],
        F.lit(None).cast("string").alias("activity_txt"), F.col("rev_id").cast("long").alias("rev_id"),
    )
    return untouched.unionByName(inserted).select(*REVISED_COLUMNS)


def write_revised_panel(survey: DataFrame, revisions: DataFrame, path: str) -> None:
    """Write the revised panel as a Parquet table; a re-run after a stop rewrites the same rows."""
    apply_revisions(survey, winning_revisions(revisions)).write.mode("overwrite").parquet(path)


def _panel_sources(folder: str) -> list[str]:
    return [table_path(folder, name) for name in ("survey_waves", "wave_revisions")]


def apply_wave_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the revised panel and return it; every run leaves the same one table."""
    path = table_folder(spark, "revised-panel", folder)
    sources = state_of(spark, _panel_sources(folder))
    write_revised_panel(read_survey(spark, folder), read_revisions(spark, folder), path)
    # Overwriting the table has removed the old note, so a stopped run leaves a table without one.
    write_note(spark, f"{path}/{SOURCES_NOTE}", sources)
    return spark.read.parquet(path)


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    survey = read_survey(spark, folder)
    winners = winning_revisions(read_revisions(spark, folder))
    originals = revised_reports(survey, winners).groupBy(ID, YEAR).agg(
        F.count(F.lit(1)).alias("original_records")
    )
    joined = winners.join(originals, [ID, YEAR], "left").withColumn(
        "original_records", F.coalesce("original_records", F.lit(0)).cast("long")
    )
    has = F.col("original_records") > 0
    outcome = (
        F.when((F.col("action") == "update") & has, "replaced")
        .when(F.col("action") == "update", "inserted")
        .when(has, "withdrawn")
        .otherwise("nothing")
    )
    return joined.select(
        ID, YEAR, F.col("revisions").cast("long"), F.col("rev_id").alias("winner_rev_id"),
        F.col("action").alias("winner_action"), "original_records", outcome.alias("outcome"),
    )


def revised_analysis_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis sample of the revised panel, which is written first unless it was made of the very files there are."""
    path = table_folder(spark, "revised-panel", folder)
    current = read_note(spark, f"{path}/{SOURCES_NOTE}") == state_of(spark, _panel_sources(folder))
    revised = spark.read.parquet(path) if current else apply_wave_revisions(spark, folder)
    return panel.analysis_sample(revised, read_rules(spark, folder))
