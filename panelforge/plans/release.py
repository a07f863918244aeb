"""The study release: raw deliveries and revisions to a clean sample, published with the rows that were set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.plans import panel
from panelforge.plans.quality import quarantine_reasons
from panelforge.plans.revisions import apply_revisions, winning_revisions
from panelforge.session import ensure_checkpoint_dir, table_folder
from panelforge.sources.releases import publish, read_release
from panelforge.sources.tables import read_labels, read_revisions, read_rules, read_survey

KEYS = [study.RECORD, "rev_id"]


def study_tables(survey: DataFrame, revisions: DataFrame, labels: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """``sample`` and ``set_aside``, from the revised panel without copies.

    A row is set aside for every reason that its values after revision give, and then counts nowhere else. A record has
    no ``rev_id`` unless revised, and no ``rec_no`` if only a revision delivered it.
    """
    ensure_checkpoint_dir(survey.sparkSession)
    revised = apply_revisions(survey, winning_revisions(revisions)).repartition(*KEYS).dropDuplicates(KEYS)
    # Written down, copies are dropped the same way each time, and both tables find the reasons beside the values.
    judged = quarantine_reasons(revised, labels).checkpoint()
    return {
        "set_aside": judged.where(F.col("reasons").isNotNull()),
        "sample": panel.analysis_sample(judged.where(F.col("reasons").isNull()), rules, keep=KEYS),
    }


def release_study_data(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the study sample and the rows set aside, both at once; returns the sample."""
    path = table_folder(spark, "study-release", folder)
    tables = study_tables(read_survey(spark, folder), read_revisions(spark, folder), read_labels(spark, folder), read_rules(spark, folder))
    publish(spark, path, tables)
    return read_release(spark, path, "sample")
