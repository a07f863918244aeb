"""The survey panel as it was known at any past date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.validity import FROM, TO, as_of, valid_until_next
from panelforge.plans.revisions import valid_revisions
from panelforge.session import table_folder
from panelforge.sources.tables import read_revisions, read_survey

ID, YEAR, REC = study.ENTITY, study.PERIOD, study.RECORD
COLUMNS = [REC, "rev_id", ID, YEAR, FROM, TO, *study.CODED_COLUMNS, "activity_txt"]


def report_versions(survey: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of a report that was ever in the panel, with the time it was valid.

    A delivered record holds until the first revision of its establishment and year; one that is delivered later than
    that never was in the panel. An update holds until the next revision; a delete only ends what was there.
    Of revisions issued at the same time the highest number counts. Copies of a record count once.
    """
    coded = valid_revisions(revisions).groupBy(ID, YEAR, "revised_at").agg(
        F.max(F.struct("rev_id", "action", *study.CODED_COLUMNS)).alias("last")
    )
    revised = valid_until_next(coded.select(ID, YEAR, "revised_at", "last.*"), [ID, YEAR], "revised_at")
    first = revised.groupBy(ID, YEAR).agg(F.min("revised_at").alias(TO))
    delivered = survey.dropDuplicates([REC]).withColumnRenamed("received_at", FROM).join(first, [ID, YEAR], "left")
    delivered = delivered.where(F.col(TO).isNull() | (F.col(TO) > F.col(FROM))).withColumn("rev_id", F.lit(None).cast("long"))
    types = {f.name: f.dataType for f in study.RAW_SCHEMA.fields}
    updates = revised.where("action = 'update'").withColumns({REC: F.lit(None).cast("long"), "activity_txt": F.lit(None).cast("string")})
    updates = updates.withColumns({c: F.col(c).cast(types[c]) for c in study.CODED_COLUMNS})
    return delivered.select(*COLUMNS).unionByName(updates.select(*COLUMNS))


def panel_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Store all versions as a table and return them; ``panel_at`` picks those of one date."""
    path = table_folder(spark, "report-versions", folder)
    report_versions(read_survey(spark, folder), read_revisions(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def panel_at(spark: SparkSession, folder: str, when: datetime) -> DataFrame:
    """The panel as known at ``when``, from the versions that ``panel_as_of`` has stored."""
    return as_of(spark.read.parquet(table_folder(spark, "report-versions", folder)), when)
