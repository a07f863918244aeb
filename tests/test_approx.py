"""Approximate distributions checked against exact ranks and counts within their promised error."""

import math

import pytest

from oracle import data_dir, duck
from panelforge.plans import reference_sql as R
from panelforge.plans import reports


def _within_rank(values, got, p, tol_frac=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = max(1, math.floor(target - tol_frac * n))
    hi = min(n, math.ceil(target + tol_frac * n))
    return values[lo - 1] <= got <= values[hi - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pay_quantiles(spark, scale):
    con = duck(data_dir(scale))
    sample = con.sql(R.ANALYSIS_SAMPLE).fetchall()
    by_sector = {}
    for r in sample:
        by_sector.setdefault(r[9], []).append(r[3])
    out = reports.approx_pay_quantiles_by_sector(spark, data_dir(scale)).collect()
    assert {r.sector for r in out} == set(by_sector)
    for r in out:
        vals = by_sector[r.sector]
        assert r.rows == len(vals)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _within_rank(vals, q, p)


def test_employment_quantiles(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    rows = con.sql("SELECT year, empt_c FROM survey_waves WHERE year IS NOT NULL AND empt_c IS NOT NULL AND empt_c <> -9").fetchall()
    by_year = {}
    for y, e in rows:
        by_year.setdefault(y, []).append(e)
    for r in reports.approx_employment_quantiles_by_year(spark, folder).collect():
        vals = by_year[r.year]
        assert r.rows == len(vals) and r.p50 <= r.p90
        assert _within_rank(vals, r.p50, 0.5) and _within_rank(vals, r.p90, 0.9)


def test_distinct_establishments(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck(folder).sql(
        "SELECT year, count(DISTINCT idnum) FROM survey_waves WHERE idnum IS NOT NULL AND year IS NOT NULL GROUP BY 1"
    ).fetchall())
    records = dict(duck(folder).sql(
        "SELECT year, count(*) FROM survey_waves WHERE idnum IS NOT NULL AND year IS NOT NULL GROUP BY 1"
    ).fetchall())
    for r in reports.approx_distinct_establishments_by_year(spark, folder).collect():
        assert abs(r.establishments - exact[r.year]) <= 0.02 * exact[r.year]
        assert r.records == records[r.year]
