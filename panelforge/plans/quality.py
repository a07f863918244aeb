"""Record validation against the delivery's own domains, with one row per (record, reason).

Checks run on the raw codes (-9 is a labelled answer, not an error). Each record gets the list of its reasons in
place: the labels of a column are looked up in the label table (broadcast once its size is checked), so records are
neither dealt out nor joined with their reasons afterwards, and the label set is never compiled into the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.operators.joins import broadcast_if_small
from panelforge.session import table_folder
from panelforge.sources.tables import read_labels, read_survey

REC = study.RECORD

# Columns whose label set is not a domain: founding years carry labels only for special codes.
NOT_A_DOMAIN = ["fycoun_c"]


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != study.NO_ANSWER)


def rule_reasons() -> list[Column]:
    """The checks that need no lookup table: each gives its name where it applies, else NULL."""
    checks = [
        ("missing_id", F.col("idnum").isNull()),
        ("missing_year", F.col("year").isNull()),
        ("year_out_of_range", ~F.col("year").between(study.SURVEY_FIRST_YEAR, study.SURVEY_LAST_YEAR)),
        ("negative_wage", (F.col("wsum_c") < 0) & (F.col("wsum_c") != study.NO_ANSWER)),
        (
            "count_above_total",
            _known("empt_c") & _known("emppt_c") & _known("empw_c")
            & ((F.col("emppt_c") > F.col("empt_c")) | (F.col("empw_c") > F.col("empt_c"))),
        ),
    ]
    return [F.when(cond, F.lit(name)) for name, cond in checks]


def code_reasons(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """``raw`` with ``code_reason``: 'unknown_code' where a labelled column holds a value without a label, else NULL."""
    candidates = [c for c in study.CODED_COLUMNS if c not in NOT_A_DOMAIN]
    lab = labels.select("variable", F.col("code").cast("long").alias("code")).where(F.col("variable").isin(candidates)).distinct()
    lab = broadcast_if_small(lab.cache())
    # At most one row per coded column.
    labelled = {r["variable"] for r in lab.select("variable").distinct().collect()}
    unknown = F.lit(False)
    out = raw
    for c in [c for c in candidates if c in labelled]:
        known = lab.where(F.col("variable") == c).select(F.col("code").alias(f"__l_{c}"))
        out = out.join(known, F.col(c).cast("long") == F.col(f"__l_{c}"), "left")
        unknown = unknown | (F.col(c).isNotNull() & F.col(f"__l_{c}").isNull())
    return out.select(*raw.columns, F.when(unknown, F.lit("unknown_code")).alias("code_reason"))


def quarantine_reasons(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """``raw`` with ``reasons``, the sorted names of all checks that a record fails; NULL for a valid record."""
    judged = code_reasons(raw, labels)
    reasons = F.array_sort(F.array_compact(F.array(*rule_reasons(), F.col("code_reason"))))
    return judged.select(*raw.columns, F.when(F.size(reasons) > 0, reasons).alias("reasons"))


def reason_rows(judged: DataFrame) -> DataFrame:
    """One row per distinct (rec_no, reason); copies collapse."""
    return judged.select(REC, F.explode("reasons").alias("reason")).distinct()


def split_valid(records: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """The records with no reason, unchanged; one without a number always stays.

    A reason holds for all copies of a record, so these are joined with ``reasons``. Where every number comes once,
    give the judged records alone: they are told apart by the reasons beside their values.
    """
    if reasons is None:
        return records.where(F.col("reasons").isNull() | F.col(REC).isNull()).drop("reasons")
    return records.join(reasons.select(REC).distinct(), REC, "left_anti")


def write_quarantine(raw: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Write invalid records with their reasons to ``path/reasons`` and valid ones, unchanged, to ``path/valid``."""
    reason_rows(quarantine_reasons(raw, labels)).write.mode("overwrite").parquet(f"{path}/reasons")
    reasons = raw.sparkSession.read.parquet(f"{path}/reasons")
    split_valid(raw, reasons).write.mode("overwrite").parquet(f"{path}/valid")
    return reasons


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Set invalid records apart; returns one row per record and reason."""
    return write_quarantine(read_survey(spark, folder), read_labels(spark, folder), table_folder(spark, "quarantine", folder))
