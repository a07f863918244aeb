"""The analysis sample with its unanswered questions filled in, for models that allow for what was guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.levels import label_codes
from panelforge.operators.imputation import DRAW, FILLED, impute
from panelforge.plans import panel
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_rules, read_survey

REC = study.RECORD

# The sample's columns that can be filled, with the question behind each.
QUESTIONS = {"wagree": "wagree_d", "profit": "esitl_d", "empw": "empw_c", "empt": "emppt_c"}
# Whose answers a record may get: those of the same council status, sector and size, if possible alike in pay or staff as well.
SIMILAR = ["wcouncil", "sector", "firmsize"]
PAY = "floor(average_pay_ln * 2)"
FALLBACKS = [SIMILAR, ["sector", "firmsize"], ["wcouncil", "firmsize"], []]
DONORS = {
    "wagree": [[*SIMILAR, PAY], *FALLBACKS],
    "profit": [[*SIMILAR, PAY, "wagree"], *FALLBACKS],
    "empw": [[*SIMILAR, PAY], *FALLBACKS],
    "empt": [[*SIMILAR, "floor(empw * 5)"], *FALLBACKS],
}


def impute_sample(survey: DataFrame, rules: DataFrame, imputations: int, seed: int) -> DataFrame:
    """The analysis sample, including records whose only gaps are unanswered questions, ``imputations`` times with other answers.

    Answers that are known but unusable (profit "not applicable", part-time shares of 1 or more) are no gaps: their
    records stay out, as in the analysis sample. Delivered copies count once.
    """
    ensure_checkpoint_dir(survey.sparkSession)
    eligible = panel.eligible_records(panel.clean_panel(survey.repartition(REC).dropDuplicates([REC])), rules)
    # A stand-in for each open answer lets the sample's own rules pick rows and establishments; it is taken out again below.
    asked = {f"{c}_open": F.col(q).isNull() for c, q in QUESTIONS.items()}
    stand_ins = {c: F.when(F.col(q).isNull(), 0).otherwise(F.col(c)) for c, q in QUESTIONS.items()}
    stand_ins["wagree_f"] = F.coalesce("wagree_f", F.lit(""))
    rows = panel.sample_from_eligible(eligible.withColumns(asked).withColumns(stand_ins), keep=[REC, *asked])
    rows = rows.withColumns({c: F.when(~F.col(f"{c}_open"), F.col(c)) for c in QUESTIONS}).drop(*asked).checkpoint()
    filled = impute(rows, REC, DONORS, imputations, seed)
    return filled.withColumn("wagree_f", label_codes(F.col("wagree"), study.AGREEMENT_LABELS)).select(REC, DRAW, FILLED, *study.SAMPLE_COLUMNS)


def imputed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Five imputations of the analysis sample."""
    return impute_sample(read_survey(spark, folder), read_rules(spark, folder), imputations=5, seed=1)
