"""Releases, report versions and tables that notice when their sources change."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, rows_of
from panelforge import study
from panelforge.operators.validity import as_of
from panelforge.plans import history, panel, release, revisions
from panelforge.session import table_folder
from panelforge.sources.releases import publish, read_release
from panelforge.sources.tables import read_revisions, read_rules, read_survey


def test_a_stopped_run_leaves_the_old_release(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_release(spark, scratch, "x")
    publish(spark, scratch, {"x": spark.range(1), "y": spark.range(1)})
    fails = spark.range(2).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, scratch, {"x": spark.range(2), "y": fails})
    assert [read_release(spark, scratch, t).count() for t in "xy"] == [1, 1]
    for n in (3, 4):
        publish(spark, scratch, {"x": spark.range(n), "y": spark.range(n)})
        assert [read_release(spark, scratch, t).count() for t in "xy"] == [n, n]


def test_rows_set_aside_are_in_no_sample(spark):
    folder = data_dir("sf0.001")
    sample = release.release_study_data(spark, folder)
    aside = read_release(spark, table_folder(spark, "study-release", folder), "set_aside")
    same = (sample["rec_no"].eqNullSafe(aside["rec_no"])) & (sample["rev_id"].eqNullSafe(aside["rev_id"]))
    assert aside.count() > 0 and aside.where(F.size("reasons") == 0).count() == 0
    assert sample.join(aside, same, "left_semi").count() == 0


def test_rows_are_set_aside_with_every_reason(spark):
    def records(schema, *rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    # Made-up records: a valid one delivered twice, and others that break one rule or several.
    known = {"rec_no": 1, "idnum": 1, "year": 2000, "wcounc_b": 1, "wagree_d": 77}
    survey = records(
        study.RAW_SCHEMA, known, known, {"rec_no": 2, "wcounc_b": 7}, {"rec_no": 3, "idnum": 1, "year": 1900, "wsum_c": -5.0},
        {"rec_no": 4, "idnum": 2, "year": 2000, "wcounc_b": 7},
    )
    schema = read_revisions(spark, data_dir("sf0.001")).schema
    at = dt.datetime(2001, 1, 1)
    revised = records(
        schema, {"rev_id": 5, "idnum": 3, "year": 2000, "revised_at": at, "action": "update", "wcounc_b": 8},
        {"rev_id": 6, "idnum": 2, "year": 2000, "revised_at": at, "action": "update", "wcounc_b": 2},
    )
    labels = spark.createDataFrame([("wcounc_b", 1, "no"), ("wcounc_b", 2, "yes")], "variable string, code int, label string")
    aside = release.study_tables(survey, revised, labels, read_rules(spark, data_dir("sf0.001")))["set_aside"]
    assert {(r["rec_no"], r["rev_id"]): r["reasons"] for r in aside.collect()} == {
        (2, None): ["missing_id", "missing_year", "unknown_code"], (3, None): ["negative_wage", "year_out_of_range"], (None, 5): ["unknown_code"],
    }
    # The reasons stand beside the values: finding these rows deals out none.
    assert "Exchange" not in aside._jdf.queryExecution().executedPlan().toString()


def test_copies_and_order_change_no_release(spark):
    folder = data_dir("odd")
    survey, revised = read_survey(spark, folder), read_revisions(spark, folder)
    rules, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sector_rules", "value_labels"))
    first = release.study_tables(survey, revised, labels, rules)["sample"]
    again = release.study_tables(survey.unionByName(survey).orderBy(F.rand(1)), revised.orderBy(F.rand(2)), labels, rules)["sample"]
    assert rows_of(first) == rows_of(again)


def test_a_source_with_an_older_date_is_noticed(spark, scratch):
    for name in ("survey_waves", "wave_revisions", "sector_rules"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{scratch}/{name}.parquet")
    assert revisions.revised_analysis_sample(spark, scratch).count() > 0
    shutil.copy(os.path.join(data_dir("odd"), "survey_waves.parquet"), f"{scratch}/new.parquet")
    os.utime(f"{scratch}/new.parquet", (0, 0))
    os.replace(f"{scratch}/new.parquet", f"{scratch}/survey_waves.parquet")
    expected = revisions.apply_revisions(read_survey(spark, scratch), revisions.winning_revisions(read_revisions(spark, scratch)))
    assert rows_of(revisions.revised_analysis_sample(spark, scratch)) == rows_of(panel.analysis_sample(expected, read_rules(spark, scratch)))


@pytest.mark.parametrize("when", [dt.datetime(1998, 5, 1), dt.datetime(2020, 3, 1), dt.datetime(2030, 1, 1)])
def test_the_panel_as_known_at_a_date(spark, when):
    folder = data_dir("odd")
    survey, revised = read_survey(spark, folder), read_revisions(spark, folder)
    known = as_of(history.report_versions(survey, revised), when)
    given = survey.dropDuplicates(["rec_no"]).where(F.col("received_at") <= F.lit(when))
    expected = revisions.apply_revisions(given, revisions.winning_revisions(revised.where(F.col("revised_at") <= F.lit(when))))
    expected = expected.withColumn("rec_no", F.when(F.col("rev_id").isNull(), F.col("rec_no")))
    assert rows_of(known) == rows_of(expected.select(known.columns))


def test_stored_versions_give_the_panel_of_a_date(spark):
    folder = data_dir("sf0.001")
    versions = history.panel_as_of(spark, folder)
    now = history.panel_at(spark, folder, dt.datetime(2100, 1, 1))
    assert now.count() == versions.where("valid_to IS NULL").count()
