"""Sectors read from the free-text activity, where industry codes are missing or doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.textclass import classify, distinct_words
from panelforge.plans import panel
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_rules, read_survey

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD


def suggest_sectors(survey: DataFrame, rules: DataFrame) -> DataFrame:
    """For each record with an activity text, the sector of its industry codes and the one that its text suggests.

    What words mean is learned from all records that have both. Texts without a letter are left out; delivered copies
    count once.
    """
    ensure_checkpoint_dir(survey.sparkSession)
    described = survey.where(F.col("activity_txt").rlike(r"\p{L}")).dropDuplicates([REC])
    coded = panel.harmonize_sectors(panel.clean_panel(described), rules)
    records = coded.select(REC, ID, YEAR, "sector", F.array_sort(distinct_words(F.col("activity_txt"))).alias("words")).checkpoint()
    suggested = classify(records, "words", "sector", "suggested_sector")
    return records.join(suggested, "words").select(REC, ID, YEAR, "sector", "suggested_sector")


def sector_from_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a sector for every record that describes its activity."""
    return suggest_sectors(read_survey(spark, folder), read_rules(spark, folder))
