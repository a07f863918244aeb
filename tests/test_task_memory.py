"""What one task holds must not grow with the records: plans that stream records past small tables, or deal them out before comparing."""

from pyspark.sql import functions as F

from panelforge import study
from panelforge.functions.measures import rounded_share
from panelforge.operators.joins import semi_join
from panelforge.plans import panel
from panelforge.plans.reports import latest_reports

ELIGIBLE = "rec_no long, idnum long, year int, average_pay double, average_pay_ln double, wcouncil int, wcouncil_f string, " \
    "wagree int, wagree_f string, sector string, profit int, emp int, empt double, empw double, firmsize int, firmsize_f string"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_shares_are_worked_out_once(spark):
    df = spark.range(1).select(F.col("id").alias("part"), (F.col("id") + 3).alias("total"))
    expression = df.select(rounded_share(F.col("part"), F.col("total")))._jdf.queryExecution().analyzed().toString()
    assert expression.count("cast(part#") == 1


def test_records_stream_past_the_keys(spark):
    ids = spark.range(5).withColumnRenamed("id", "k")
    assert "ShuffledHashJoin" in plan(semi_join(spark.range(9).withColumnRenamed("id", "k"), ids, ["k"]))


def test_sample_rows_stream_past_their_establishments(spark):
    for scope in ("global", "entity"):
        text = plan(panel.sample_from_eligible(empty(spark, ELIGIBLE), scope))
        assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_records_stream_past_the_time_index(spark):
    assert "ShuffledHashJoin" in plan(panel.with_time_index(empty(spark, ELIGIBLE)))


def test_latest_reports_are_dealt_out_before_they_are_compared(spark):
    assert "Aggregate" not in plan(latest_reports(empty(spark, study.RAW_SCHEMA))).split("Exchange", 1)[1]
