"""Raked weights meet their totals, and pay gaps equal a dense least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from oracle import data_dir
from panelforge.operators.decomposition import gap_parts
from panelforge.operators.raking import rake
from panelforge.plans import effects
from panelforge.plans.models import checkpointed_sample


def test_raking_fails_where_no_weights_do(spark):
    # The only answers are in (a, x) and (b, y), whose totals by row and by column contradict each other.
    rows = [("a", "x", True, 1.0), ("a", "y", False, 5.0), ("b", "y", True, 1.0)]
    df = spark.createDataFrame(rows, "r string, c string, answered boolean, w double")
    with pytest.raises(ValueError, match="no weights"):
        rake(df, "answered", "w", {"r": ["r"], "c": ["c"]}, "out", rounds=50)
    assert rake(df.limit(0), "answered", "w", {"r": ["r"], "c": ["c"]}, "out").count() == 0


def test_pay_gap_against_a_dense_fit(spark):
    sample = checkpointed_sample(spark, data_dir("sf0.01"))
    got = effects.decompose_pay_gap(sample).toPandas().pivot(index="year", columns="part", values="log_points")
    data = sample.toPandas()
    assert set(got.index) == {y for y, g in data.groupby("year") if g["wcouncil"].nunique() == 2}
    for year in got.index:
        rows = data[data["year"] == year]
        dummies = pd.get_dummies(rows[["sector", "firmsize_f"]], drop_first=True, dtype=float)
        x = np.column_stack([np.ones(len(rows)), rows[["wcouncil", "wagree", "profit", "empt", "empw"]].astype(float), dummies])
        fit, _, rank, _ = np.linalg.lstsq(x, rows["average_pay_ln"].to_numpy(), rcond=None)
        has = (rows["wcouncil"] == 1).to_numpy()
        gap = x[has].mean(axis=0) - x[~has].mean(axis=0)
        if rank < x.shape[1]:
            assert got.loc[year].drop("total").isna().all()
            continue
        assert np.isclose(got.loc[year].drop("total").sum(), got.loc[year, "total"])
        assert np.allclose(got.loc[year, ["unexplained", "wagree", "profit", "empt", "empw"]].astype(float), fit[1:6] * gap[1:6], atol=1e-7)
        sectors = [k for k, c in enumerate(dummies.columns, 6) if c.startswith("sector")]
        assert np.isclose(got.loc[year, "sector"], fit[sectors] @ gap[sectors], atol=1e-7)


def test_gaps_without_a_unique_fit():
    one = np.ones(6)
    rows = np.column_stack([one, np.arange(6.0), [0, 0, 0, 1, 1, 1], [0, 0, 0, 2, 2, 2]])
    assert gap_parts(rows.T @ rows, 1, 2, {"x": [3]}) == {"total": 3.0, "x": None, "unexplained": None}
    rows[:, 2] = 0
    assert gap_parts(rows.T @ rows, 1, 2, {"x": [3]}) is None
