"""Imputed answers: whole rows, the same on every run, and alike in distribution to answers that were hidden."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oracle import data_dir
from panelforge import study
from panelforge.operators.imputation import impute
from panelforge.plans import imputation, panel
from panelforge.sources.tables import read_rules, read_survey


def test_gaps_are_filled_and_the_rest_is_the_sample(spark):
    folder = data_dir("sf0.001")
    survey, rules = read_survey(spark, folder), read_rules(spark, folder)
    got = imputation.impute_sample(survey, rules, 3, seed=5).toPandas()
    again = imputation.impute_sample(survey.union(survey.limit(500)).repartition(5), rules, 3, seed=5).toPandas()
    order = ["rec_no", "imputation"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    assert not got.duplicated(order).any() and not got.isna().any().any()
    assert (got.groupby("rec_no").size() == 3).all() and (got.groupby(["idnum", "imputation"]).size() >= 3).all()
    sample = panel.analysis_sample(survey.dropDuplicates(["rec_no"]), rules, keep=["rec_no"]).toPandas().set_index("rec_no")
    kept = got[got["imputation"] == 2].set_index("rec_no")
    assert set(sample.index) <= set(kept.index)
    assert (kept.loc[sample.index, "filled"] == 0).all()
    pd.testing.assert_frame_equal(kept.loc[sample.index, study.SAMPLE_COLUMNS], sample, check_dtype=False)
    assert (kept["filled"] > 0).any()


def test_hidden_answers_are_met_on_average(spark):
    folder = data_dir("sf0.1")
    survey, rules = read_survey(spark, folder).dropDuplicates(["rec_no"]), read_rules(spark, folder)
    hide = {q: F.pmod(F.xxhash64("rec_no", F.lit(q)), F.lit(10)) == 0 for q in imputation.QUESTIONS.values()}
    hidden = survey.withColumns({q: F.when(h, -9).otherwise(F.col(q)) for q, h in hide.items()})
    truth = panel.eligible_records(panel.clean_panel(survey), rules)
    truth = truth.select("rec_no", *[F.when(hide[q], F.col(c)).alias(f"{c}_truth") for c, q in imputation.QUESTIONS.items()])
    both = imputation.impute_sample(hidden, rules, 1, seed=3).join(truth, "rec_no").toPandas()
    compared = 0
    for column in imputation.QUESTIONS:
        for group in ("wcouncil", "sector", "firmsize"):
            for _, rows in both[both[f"{column}_truth"].notna()].groupby(group):
                if len(rows) >= 1000:
                    compared += 1
                    assert abs(rows[column].mean() - rows[f"{column}_truth"].mean()) <= 0.15 * rows[f"{column}_truth"].std()
    assert compared > 20


def test_answers_come_from_similar_records(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "ab"[i % 2], None if i % 5 == 0 else int(rng.integers(0, 3)) + 10 * (i % 2)) for i in range(2000)]
    df = spark.createDataFrame(rows + [(5000, None, None)], "id long, kind string, answer int")
    got = impute(df, "id", {"answer": [["kind"], []]}, 2, seed=1).toPandas()
    assert len(got) == 2 * 2001 and got["filled"].sum() == 2 * 401
    known = got[got["kind"].notna()]
    assert set(known[known["kind"] == "a"]["answer"]) == {0, 1, 2} and set(known[known["kind"] == "b"]["answer"]) == {10, 11, 12}
    drawn = got[got["filled"] == 1].pivot(index="id", columns="imputation", values="answer")
    assert 0.4 < (drawn[1] != drawn[2]).mean() < 0.9
    nothing = df.withColumn("answer", F.lit(None).cast("int"))
    assert impute(nothing, "id", {"answer": [["kind"], []]}, 2, seed=1).count() == 0
