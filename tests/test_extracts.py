"""Extracts and clustered errors against plain calculations."""

import os

import numpy as np

from panelforge.operators.regression import clustered_errors
from panelforge.plans import models


def test_clustered_errors_equal_a_dense_fit(spark):
    rng = np.random.default_rng(2)
    ids, years = np.repeat(np.arange(30), 6), np.tile(np.arange(6), 30)
    x, w = rng.normal(size=(2, 180))
    y = 2 * x - w + ids * 0.1 + years * 0.2 + rng.normal(size=180)
    rows = [(int(i), int(t), float(a), float(b), float(c), float(i)) for i, t, a, b, c in zip(ids, years, y, x, w)]
    df = spark.createDataFrame(rows, "id int, t int, y double, x double, w double, fixed double")
    got, n = clustered_errors(df, "y", ["x", "w", "fixed"], "id", "t")
    effects = np.column_stack([ids[:, None] == np.arange(30), years[:, None] == np.arange(6)]).astype(float)
    full = np.column_stack([x, w, effects])
    u = y - full @ np.linalg.lstsq(full, y, rcond=None)[0]
    others = np.column_stack([w, effects])
    z = x - others @ np.linalg.lstsq(others, x, rcond=None)[0]
    sums = np.bincount(ids, z * u)
    assert n == 30 and got["fixed"] == (None, None)
    assert np.allclose(got["x"], (z @ y / (z @ z), np.sqrt((sums**2).sum() * 30 / 29) / (z @ z)))


def test_standard_errors_over_the_sample(spark, data_root):
    got = {r["term"]: r for r in models.pay_effect_standard_errors(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert list(got) == models.FE_TERMS and got["wcouncil"]["std_error"] > 0
