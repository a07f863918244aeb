"""Panel models against dense brute-force solutions on small data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from panelforge.operators.regression import reml_from_stats, two_way_fitted, within_two_way
from panelforge.plans import models


@pytest.fixture(scope="module")
def sample(spark):
    return models.checkpointed_sample(spark, data_dir("sf0.001")).cache()


def _dummies(ids, years):
    iid = {v: i for i, v in enumerate(sorted(set(ids)))}
    yid = {v: i for i, v in enumerate(sorted(set(years)))}
    x = np.zeros((len(ids), len(iid) + len(yid)))
    for r, (i, y) in enumerate(zip(ids, years)):
        x[r, iid[i]] = 1
        x[r, len(iid) + yid[y]] = 1
    return x


def test_two_way_fitted_equals_least_squares(spark, sample):
    fit = two_way_fitted(sample, "average_pay_ln", "idnum", "year").toPandas()
    x = _dummies(fit.idnum.tolist(), fit.year.tolist())
    beta = np.linalg.lstsq(x, fit.average_pay_ln.values, rcond=None)[0]
    assert np.abs(x @ beta - fit.fitted.values).max() < 1e-9
    resid = fit.average_pay_ln - fit.fitted
    assert resid.groupby(fit.idnum).sum().abs().max() < 1e-8
    assert resid.groupby(fit.year).sum().abs().max() < 1e-8


def test_within_estimator_equals_dummy_regression(spark, sample):
    df = models.with_size_dummies(sample).toPandas()
    est, rows = within_two_way(models.with_size_dummies(sample), "average_pay_ln", models.FE_TERMS, "idnum", "year")
    z = np.column_stack([df[c].astype(float) for c in models.FE_TERMS])
    full = np.column_stack([z, _dummies(df.idnum.tolist(), df.year.tolist())])
    beta = np.linalg.lstsq(full, df.average_pay_ln.values, rcond=None)[0]
    assert rows == len(df)
    for j, term in enumerate(models.FE_TERMS):
        assert est[term] == pytest.approx(beta[j], abs=1e-8)


def test_within_estimator_flags_collinear_terms(spark):
    rows = [(i, y, float(i % 2), float(y), float(i + y + (i * y) % 3)) for i in range(20) for y in range(5)]
    df = spark.createDataFrame(rows, "id int, year int, ent double, yr double, y double")
    est, _ = within_two_way(df, "y", ["ent", "yr"], "id", "year")
    assert est == {"ent": None, "yr": None}


def test_reml_statistics_equal_dense_reml():
    rng = np.random.default_rng(3)
    groups = np.repeat(np.arange(25), rng.integers(1, 7, 25))
    n = len(groups)
    x = np.column_stack([np.ones(n), rng.normal(size=n)])
    y = x @ np.array([1.0, 0.5]) + rng.normal(scale=0.7, size=25)[groups] + rng.normal(scale=0.4, size=n)

    def dense(theta):
        h = np.eye(n) + theta * (groups[:, None] == groups[None, :])
        hi = np.linalg.inv(h)
        xhx = x.T @ hi @ x
        b = np.linalg.solve(xhx, x.T @ hi @ y)
        r = y - x @ b
        s2 = r @ hi @ r / (n - 2)
        return -0.5 * ((n - 2) * math.log(s2) + np.linalg.slogdet(h)[1] + np.linalg.slogdet(xhx)[1]), b, s2

    grid = np.exp(np.linspace(-8, 4, 3000))
    best = grid[int(np.argmax([dense(t)[0] for t in grid]))]
    _, b, s2 = dense(best)
    sizes = {}
    for g in np.unique(groups):
        m = groups == g
        s, sy = x[m].sum(0), y[m].sum()
        acc = sizes.setdefault(int(m.sum()), [0, np.zeros((2, 2)), np.zeros(2), 0.0])
        acc[0] += 1
        acc[1] += np.outer(s, s)
        acc[2] += s * sy
        acc[3] += sy * sy
    beta, sd_u, sd_e = reml_from_stats(x.T @ x, x.T @ y, y @ y, n, sizes)
    assert np.allclose(beta, b, atol=1e-4)
    assert sd_u == pytest.approx(math.sqrt(best * s2), rel=1e-3)
    assert sd_e == pytest.approx(math.sqrt(s2), rel=1e-3)


def test_model_tables(spark):
    folder = data_dir("sf0.001")
    fe = {r.term: r for r in models.council_pay_effect_fe(spark, folder).collect()}
    assert set(fe) == set(models.FE_TERMS)
    mixed = {r.term: r.estimate for r in models.random_intercept_pay_model(spark, folder).collect()}
    assert mixed["sigma_u"] >= 0 and mixed["sigma_e"] > 0
    assert "sector_public" not in mixed and "intercept" in mixed
    paper = models.paper_model_estimates(spark, folder)
    assert {r.table for r in paper.select("table").distinct().collect()} == {"descriptives", "within_fe", "random_intercept"}
    assert paper.where(F.col("estimate").isNull() & (F.col("table") == "descriptives")).count() == 0


@pytest.fixture()
def small_batches(spark):
    """Batches so small that an establishment's rows spread over several."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    yield
    spark.conf.set(key, before)


def test_absorption_in_many_small_batches_equals_least_squares(spark, sample, small_batches):
    fit = two_way_fitted(sample, "average_pay_ln", "idnum", "year").toPandas()
    x = _dummies(fit.idnum.tolist(), fit.year.tolist())
    beta = np.linalg.lstsq(x, fit.average_pay_ln.values, rcond=None)[0]
    assert np.abs(x @ beta - fit.fitted.values).max() < 1e-9
