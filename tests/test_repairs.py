"""Wide grids, mixed Stata deliveries, re-runs of write jobs, and models with absent classes."""

import glob
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.missing import strip
from panelforge.operators.grid import expand_observed_range
from panelforge.operators.regression import random_intercept_reml
from panelforge.plans import jobs, quality, revisions
from panelforge.session import table_folder
from panelforge.sources.stata import read_stata
from panelforge.streaming.tables import BatchAppendTable


def test_grid_is_as_wide_as_the_data(spark):
    df = spark.createDataFrame([(1, 1990), (2, 9999)], "id int, founded int")
    assert expand_observed_range(df, "id", "year", "founded").count() == 2 * (9999 - 1990 + 1)


def test_stata_files_may_differ_in_column_order_and_storage(spark, scratch):
    pd.DataFrame({"a": np.array([1, 2], "int32"), "b": [1.5, 2.5]}).to_stata(f"{scratch}/1.dta", write_index=False)
    pd.DataFrame({"b": np.array([7], "int32"), "a": [3.5]}).to_stata(f"{scratch}/2.dta", write_index=False)
    rows = read_stata(spark, scratch).orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in rows] == [(1.0, 1.5), (2.0, 2.5), (3.5, 7.0)]


@pytest.mark.parametrize(
    "name, job",
    [
        ("sample-csv", jobs.export_sample_csv),
        ("sample-snapshot", jobs.write_sample_snapshot),
        ("revised-panel", revisions.apply_wave_revisions),
    ],
)
def test_second_run_leaves_one_table(spark, data_root, name, job):
    folder = os.path.join(data_root, "sf0.001")
    first = job(spark, folder).count()
    assert job(spark, folder).count() == first
    path = table_folder(spark, name, folder).removeprefix("file:")
    assert glob.glob(f"{path}*") == [path]  # other source folders have tables of their own beside this one


def test_quarantine_writes_reasons_and_valid_records(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    reasons = quality.quarantine_invalid_records(spark, folder)
    valid = spark.read.parquet(table_folder(spark, "quarantine", folder) + "/valid")
    bad = reasons.select("rec_no").distinct()
    survey = spark.read.parquet(f"{folder}/survey_waves.parquet")
    assert valid.join(bad, "rec_no", "left_semi").count() == 0
    assert valid.count() + survey.join(bad, "rec_no", "left_semi").count() == survey.count()


def test_revisions_group_only_revised_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = revisions.revision_audit(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    counted = next(i for i, line in enumerate(lines) if "original_records" in line and "Aggregate" in line)
    assert any("LeftSemi" in line for line in lines[counted:])


def test_mixed_model_gives_none_for_an_absent_class(spark):
    rng = np.random.default_rng(1)
    rows = [(g, 1.0, float(x), 0.0, float(2 + 3 * x + u + e)) for g, u in enumerate(rng.normal(size=40)) for x, e in rng.normal(size=(5, 2))]
    df = spark.createDataFrame(rows, "g int, one double, x double, absent double, y double")
    estimates, between, within = random_intercept_reml(df, "y", ["one", "x", "absent"], "g")
    assert estimates["absent"] is None
    assert abs(estimates["x"] - 3) < 0.3 and 0.5 < between < 1.5 and 0.7 < within < 1.3


def test_strip_takes_every_kind_of_white_space(spark):
    df = spark.createDataFrame([("\t delete \n",), (None,)], "s string")
    assert [r[0] for r in df.select(strip(F.col("s"))).collect()] == ["delete", None]


def test_first_and_latest_reports_keep_nan(spark, scratch):
    row = {name: None for name in study.RAW_COLUMNS} | {"rec_no": 1, "idnum": 1, "year": 2000, "wsum_c": float("nan")}
    spark.createDataFrame([tuple(row[f.name] for f in study.RAW_SCHEMA.fields)], study.RAW_SCHEMA).write.parquet(f"{scratch}/survey_waves.parquet")
    assert np.isnan(jobs.first_report_per_establishment(spark, scratch).first()["wsum_c"])


def test_batches_add_only_their_own_rows_and_compact(spark, scratch):
    table = BatchAppendTable(spark, scratch, "k int, v int")
    for batch in range(4):
        table.write(spark.createDataFrame([(1, batch), (batch + 10, 0)], "k int, v int"), batch)
        assert spark.read.parquet(f"{scratch}/batch={batch}").count() == 2
    merge = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    before = sorted(map(tuple, table.read_merged(merge, compact_after=9).collect()))
    after = sorted(map(tuple, table.read_merged(merge, compact_after=4).collect()))
    assert before == after and os.path.exists(f"{scratch}/base=3") and table.read().count() == 5
