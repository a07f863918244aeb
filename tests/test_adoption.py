"""Descriptives, adoption studies and sector effects against hand-worked rows and plain calculations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge import study
from panelforge.plans import adoption, models, reports

SCHEMA = "idnum long, year int, sector string, firmsize int, wcouncil int, average_pay_ln double"


@pytest.fixture(scope="module")
def firms(spark):
    """Firm 1 adopts in 2003 after a gap; 2 and 3 never have a council; 4 adopts but resembles nobody."""
    rows = [
        (1, 2000, "edu", 1, 0, 1.0), (1, 2001, "edu", 1, 0, 1.5), (1, 2003, "edu", 1, 1, 2.5), (1, 2004, "edu", 1, 0, 3.0), (1, 2005, "edu", 1, 1, 9.0),
        (2, 2001, "edu", 1, 0, 1.0), (2, 2003, "art", 2, 0, 1.25),
        (3, 2001, "edu", 1, 0, 2.0), (3, 2003, "edu", 1, 0, 2.75),
        (4, 2001, "art", 4, 0, 1.0), (4, 2002, "art", 4, 1, 1.5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_growth_around_adoption(firms):
    got = {r[0]: tuple(r)[1:] for r in adoption.growth_around_adoption(firms).collect()}
    assert got == {
        -3: (1, 1.0, -0.5), -2: (1, 1.5, 0.0), -1: (1, 1.0, 0.0), 0: (2, 2.0, 0.75), 1: (1, 3.0, 1.5), 2: (1, 9.0, 7.5),
    }


def test_matched_growth(firms):
    got = {r["idnum"]: tuple(r)[1:] for r in adoption.matched_growth(firms).collect()}
    assert got == {1: (2003, 2001, 1.0, 2, 0.5, 0.5), 4: (2002, 2001, 0.5, 0, None, None)}


def test_matching_leaves_out_firms_without_an_id(spark, firms):
    nameless = [(None, 2001, "edu", 1, 0, 1.0), (None, 2003, "edu", 1, 0, 9.0), (5, None, "edu", 1, 0, 4.0), (5, 2003, "edu", 1, 0, 5.0)]
    more = firms.unionByName(spark.createDataFrame(nameless, SCHEMA))
    assert sorted(map(tuple, adoption.matched_growth(more).collect())) == sorted(map(tuple, adoption.matched_growth(firms).collect()))


def test_matching_goes_through_the_sample_once_per_side(firms):
    plan = adoption.matched_growth(firms)._jdf.queryExecution().optimizedPlan().toString()
    # Adoptions (here and for their pairs of years), and the years before and after of adopters and of the others.
    assert plan.count("LogicalRDD") == 6


def test_descriptives_equal_plain_ones(spark, data_root):
    sample = models.checkpointed_sample(spark, os.path.join(data_root, "sf0.001"))
    got = {(r["variable"], r["group"]): r for r in adoption.describe(sample).collect()}
    rows = sample.toPandas()
    assert len(got) == len(adoption.DESCRIBED) * 3
    for (variable, group), r in got.items():
        part = rows if group == "all" else rows[rows["wcouncil_f"] == group]
        values, of_firm = part[variable].astype(float), part.groupby("idnum")[variable]
        within = np.sqrt(((values - of_firm.transform("mean")) ** 2).sum() / (len(part) - 1))
        expected = [len(part), of_firm.ngroups, values.mean(), values.std(), of_firm.mean().std(), within, values.min(), values.max()]
        assert np.allclose(list(r)[2:], expected)


def test_sector_effects(spark, data_root):
    sample = models.checkpointed_sample(spark, os.path.join(data_root, "sf0.001"))
    got = {r["sector"]: r for r in adoption.effect_by_sector(sample.where("sector in ('manufacturing', 'health')")).collect()}
    assert list(got) == study.SECTOR_LEVELS and tuple(got["edu"])[1:] == (0, 0, None, None)
    rows = models.with_size_dummies(sample.where("sector = 'manufacturing'")).toPandas()
    dummies = [(rows[c].to_numpy()[:, None] == rows[c].unique()).astype(float) for c in ("idnum", "year")]
    x = np.column_stack([rows[models.FE_TERMS].astype(float), *dummies])
    fit = np.linalg.lstsq(x, rows["average_pay_ln"], rcond=None)[0]
    assert got["manufacturing"]["rows"] == len(rows) and np.isclose(got["manufacturing"]["estimate"], fit[0], atol=1e-6)


def test_latest_reports_are_found_once(spark, scratch, monkeypatch):
    columns = {c: F.lit(2) for c in study.CODED_COLUMNS} | {
        "rec_no": F.col("id"), "idnum": F.col("id") % 10, "year": (F.col("id") / 10 + 2000).cast("int"), "empt_c": F.lit(20),
        "emppt_c": F.lit(3), "wsum_c": F.lit(50_000.0), "received_at": F.timestamp_seconds("id"), "activity_txt": F.lit("bakery"),
    }
    survey = spark.range(50).select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in study.RAW_SCHEMA.fields])
    survey.write.parquet(f"{scratch}/survey_waves.parquet")
    rules = [(1, code, 2, "edu") for code in study.INDUSTRY_COLUMNS]
    spark.createDataFrame(rules, "priority int, source_column string, code int, sector string").write.parquet(f"{scratch}/sector_rules.parquet")
    seen, find = spark.sparkContext.accumulator(0), reports.latest_report_per_establishment_year

    @F.udf("long")
    def noted(number):
        seen.add(1)
        return number

    monkeypatch.setattr(reports, "latest_report_per_establishment_year", lambda *a, **k: find(*a, **k).withColumn("idnum", noted("idnum")))
    assert reports.sample_of_latest_reports(spark, scratch).count() == 50
    assert seen.value == 50
