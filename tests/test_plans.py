"""Plan checks: no Python in the hot path, pruned and pushed-down scans, no single-task windows."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from panelforge.plans import jobs, panel, reports
from panelforge.sources.tables import read_rules, read_survey


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_udf(spark):
    plan = _plan(jobs.analysis_sample(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _whole_table_windows(df):
    """What windows without a partition key order by: all their rows go to one task."""
    return re.findall(r"windowspecdefinition\((\w+)#\w+ (?:ASC|DESC)", _plan(df))


def test_no_window_takes_the_whole_survey(spark):
    folder = data_dir("sf0.001")
    for df in (jobs.analysis_sample(spark, folder), jobs.council_spells(spark, folder), reports.fill_founding_years(spark, folder)):
        assert set(_whole_table_windows(df)) <= {"__pid"}  # one row for each Spark partition
    whole = read_survey(spark, folder).select(F.row_number().over(Window.orderBy("rec_no")))
    assert _whole_table_windows(whole) == ["rec_no"]


def test_scan_prunes_columns(spark):
    folder = data_dir("sf0.001")
    df = jobs.censor_council_years(spark, folder)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert "activity_txt" not in schema and "wsum_c" not in schema
    assert scan


def test_sample_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(jobs.analysis_sample_entity_time(spark, data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert "GreaterThanOrEqual(empt_c,5)" in pushed and "GreaterThan(wsum_c,0.0)" in pushed


def test_sector_rules_are_broadcast(spark):
    folder = data_dir("sf0.001")
    clean = panel.clean_panel(read_survey(spark, folder))
    plan = _plan(panel.harmonize_sectors(clean, read_rules(spark, folder)))
    assert plan.count("BroadcastHashJoin") == 3
