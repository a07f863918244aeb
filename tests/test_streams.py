"""Streaming jobs over deliveries split into several files, stopped and restarted midway.

The final tables must equal the batch answer whatever the batching and arrival order.
"""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from panelforge import study
from panelforge.plans import reference_sql as R
from panelforge.sources.tables import read_labels, read_rules, read_survey
from panelforge.streaming import jobs as S


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The sf0.001 survey cut into 4 files at random, so arrival order differs from file order and
    copies of a record may land in different files."""
    folder = data_dir("sf0.001")
    survey = spark.read.parquet(os.path.join(folder, "survey_waves.parquet"))
    base = tmp_path_factory.mktemp("deliveries")
    staged = str(base / "all")
    ranked = survey.withColumn("__f", (F.abs(F.hash("rec_no", F.monotonically_increasing_id())) % 4))
    ranked.repartition(4, "__f").sortWithinPartitions(F.col("rec_no").desc()).drop("__f").write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "*.parquet")))
    return folder, files


def _run_in_two_parts(files, tmp, run):
    src = os.path.join(tmp, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    for f in files[:2]:
        shutil.copy(f, src)
    run(src, out, ckpt)
    for f in files[2:]:
        shutil.copy(f, src)
    return run(src, out, ckpt)


@pytest.mark.parametrize(
    "name",
    ["ingest_waves", "latest_report", "council_spells", "missing_profile", "wave_arrivals", "quarantine", "analysis_sample"],
)
def test_stream_restart(spark, deliveries, tmp_path, name):
    folder, files = deliveries
    con = duck(folder)

    def run(src, out, ckpt):
        if name == "ingest_waves":
            return S.run_ingest_waves(spark, src, out, ckpt)
        if name == "latest_report":
            return S.run_latest_report(spark, src, out, ckpt)
        if name == "council_spells":
            return S.run_council_spells(spark, src, out, ckpt)
        if name == "missing_profile":
            return S.run_missing_profile(spark, src, out, ckpt)
        if name == "wave_arrivals":
            return S.run_wave_arrivals(spark, src, out, ckpt)
        if name == "quarantine":
            return S.run_quarantine(spark, src, read_labels(spark, folder), out, ckpt)
        return S.run_analysis_sample(spark, src, read_rules(spark, folder), out, ckpt)

    final = _run_in_two_parts(files, str(tmp_path), run)
    sql = {
        "ingest_waves": R.STREAM_INGEST_WAVES, "latest_report": R.STREAM_LATEST_REPORT,
        "council_spells": R.STREAM_COUNCIL_SPELLS, "missing_profile": R.STREAM_MISSING_PROFILE,
        "wave_arrivals": R.STREAM_WAVE_ARRIVALS, "quarantine": R.STREAM_QUARANTINE_INVALID_RECORDS,
        "analysis_sample": R.STREAM_ANALYSIS_SAMPLE,
    }[name]
    assert_same(final, con, sql)


def test_revision_stream_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    rev = spark.read.parquet(os.path.join(folder, "wave_revisions.parquet"))
    staged = str(tmp_path / "rev")
    rev.repartition(3).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "*.parquet")))
    survey = read_survey(spark, folder)
    final = _run_in_two_parts(files, str(tmp_path), lambda s, o, c: S.run_revision_merge(spark, s, survey, o, c))
    assert_same(final, duck(folder), R.STREAM_REVISION_MERGE)


def test_rerun_without_new_files_changes_nothing(spark, deliveries, tmp_path):
    folder, files = deliveries
    src = str(tmp_path / "src")
    os.makedirs(src)
    for f in files:
        shutil.copy(f, src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = S.run_ingest_waves(spark, src, out, ckpt).count()
    again = S.run_ingest_waves(spark, src, out, ckpt).count()
    assert first == again == read_survey(spark, folder).select("rec_no").distinct().count()


def _batches(spark, deliveries, tmp_path, monkeypatch, job):
    """How many batches a job over a table folder takes for a survey in four small files."""
    folder, files = deliveries
    tables = tmp_path / "tables"
    os.makedirs(tables / "survey_waves.parquet")
    for f in files:
        shutil.copy(f, tables / "survey_waves.parquet")
    for name in ("sector_rules", "value_labels"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.parquet(str(tables / f"{name}.parquet"))
    monkeypatch.setattr(S, "_paths", lambda *_: (str(tmp_path / "out"), str(tmp_path / "ckpt")))
    job(spark, str(tables))
    return len(glob.glob(str(tmp_path / "ckpt" / "commits" / "[0-9]*")))


@pytest.mark.parametrize("name", ["stream_ingest_waves", "stream_quarantine_invalid_records", "stream_wave_arrivals", "stream_analysis_sample", "stream_latest_report", "stream_council_spells"])
def test_small_files_share_a_batch(spark, deliveries, tmp_path, monkeypatch, name):
    assert _batches(spark, deliveries, tmp_path, monkeypatch, getattr(S, name)) < 4


def test_quarantine_stream_tells_records_apart_where_they_are(spark, tmp_path, monkeypatch):
    # Made-up records: a valid one and an invalid one delivered twice each, and an invalid one without a number.
    rows = [{"rec_no": 1, "idnum": 1, "year": 2000}] * 2 + [{"rec_no": 2, "idnum": 2}] * 2 + [{"idnum": 3, "year": 1900}]
    schema = study.RAW_SCHEMA
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(str(tmp_path / "src"))
    labels = spark.createDataFrame([("wcounc_b", 1, "no")], "variable string, code int, label string")
    plans, split_valid = [], S.quality.split_valid

    def watched(*args):
        valid = split_valid(*args)
        plans.append(valid._jdf.queryExecution().optimizedPlan().toString())
        return valid

    monkeypatch.setattr(S.quality, "split_valid", watched)
    bad = S.run_quarantine(spark, str(tmp_path / "src"), labels, str(tmp_path / "out"), str(tmp_path / "ckpt"), 64)
    assert {tuple(r) for r in bad.collect()} == {(2, "missing_year"), (None, "year_out_of_range")}
    clean = spark.read.parquet(*glob.glob(str(tmp_path / "out" / "clean" / "batch=*")))
    assert sorted(clean.columns) == sorted(study.RAW_COLUMNS)
    assert sorted(r["idnum"] for r in clean.collect()) == [1, 3]
    # Valid records are not joined with the reasons once more. What a kept batch was made of is not part of this plan.
    assert plans and not any("LeftAnti" in p for p in plans)
