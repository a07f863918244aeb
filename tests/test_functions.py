"""Single-operator cases: NULL handling, censoring, fills, bins, rounding, joins, keyed counts."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import (
    bin_right_closed, censor_year, code_indicator, label_codes, level_position, post_event_flag,
    round_half_even_r, sentinel_to_null, spell_length,
)
from panelforge.operators.fill import fill_gaps
from panelforge.operators.frame import complete_cases, require_columns
from panelforge.operators.grid import expand_fixed_range, expand_observed_range
from panelforge.operators.joins import left_join, right_join, semi_join


def test_sentinel_to_null_matches_type(spark):
    df = spark.createDataFrame(
        [(-9, "-9"), (-8, "abc"), (0, " -9"), (None, None)], "x int, s string"
    )
    out = sentinel_to_null(df).collect()
    assert [r.x for r in out] == [None, -8, 0, None]
    assert [r.s for r in out] == [None, "abc", " -9", None]


def test_sentinel_to_null_nan_option(spark):
    df = spark.createDataFrame([(float("nan"),), (-9.0,), (1.5,)], "w double")
    assert [r.w for r in sentinel_to_null(df, nan_to_null=True).collect()] == [None, None, 1.5]


def test_censor_year(spark):
    df = spark.createDataFrame([(v,) for v in [-8, 1998, 1999, 2021, 2022, 9999, None]], "x int")
    got = [r.c for r in df.select(censor_year(F.col("x"), 1998, 2021, 9999).alias("c")).collect()]
    assert got == [1998, 1998, 1999, 2021, None, 1998, None]


def test_spell_and_flag_keep_unknowns(spark):
    df = spark.createDataFrame([(2000, 1990), (1989, 1990), (2000, None), (None, 1990)], "y int, s int")
    rows = df.select(spell_length(F.col("y"), F.col("s")).alias("a"), post_event_flag(F.col("y"), F.col("s")).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(11, 1), (0, 0), (None, None), (None, None)]


def test_code_indicator(spark):
    df = spark.createDataFrame([(2,), (1,), (3,), (None,)], "x int")
    assert [r.i for r in df.select(code_indicator(F.col("x"), 2).alias("i")).collect()] == [1, 0, 0, None]


def test_bin_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [10, 11, 50, 51, 250, 251, None, 0]], "x int")
    got = [r.b for r in df.select(bin_right_closed(F.col("x"), [10, 50, 250]).alias("b")).collect()]
    assert got == [1, 2, 2, 3, 3, 4, None, 1]


def _r_round(x: float, digits: int = 3) -> float:
    """The rounding rule written out in plain Python doubles."""
    lo = math.floor(x * 10**digits) / 10**digits
    hi = math.ceil(x * 10**digits) / 10**digits
    if x - lo < hi - x:
        return lo
    if hi - x < x - lo:
        return hi
    return lo if math.floor(x * 10**digits) % 2 == 0 else hi


def test_rounding_rule_all_small_shares(spark):
    pairs = [(k, n) for n in range(5, 161) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k int, n int")
    got = df.select("k", "n", round_half_even_r(F.col("k") / F.col("n")).alias("r")).collect()
    bad = [(r.k, r.n) for r in got if r.r != _r_round(r.k / r.n)]
    assert bad == []
    one_80 = spark.range(1).select(round_half_even_r(F.lit(1) / F.lit(80)).alias("r")).first().r
    assert one_80 == 0.013
    # Exact ties (in decimal) resolve to the even neighbour only where the double is an exact tie.
    assert _r_round(float(Fraction(1, 80))) == 0.013


def test_rounding_passes_through_non_finite(spark):
    df = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (1e20,)], "x double")
    got = [r.r for r in df.select(round_half_even_r(F.col("x")).alias("r")).collect()]
    assert got[0] == float("inf") and math.isnan(got[1]) and got[2] is None and got[3] == 1e20


def test_labels_and_levels(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "x int")
    got = [r.l for r in df.select(label_codes(F.col("x"), {0: "NoWC", 1: "WC"}).alias("l")).collect()]
    assert got == ["NoWC", "WC", None, None]
    s = spark.createDataFrame([("public",), ("art",), ("Art",), (None,)], "s string")
    got = [r.p for r in s.select(level_position(F.col("s"), ["public", "agriculture", "art"]).alias("p")).collect()]
    assert got == [1, 3, None, None]


def test_fill_cases(spark):
    rows = [(1, i, v) for i, v in enumerate([None, 1, None, 2, None])]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    order = [F.col("o").asc()]
    for direction, want in [("down", [None, 1, 1, 2, 2]), ("up", [1, 1, 2, 2, None]), ("downup", [1, 1, 1, 2, 2])]:
        out = fill_gaps(df, ["v"], ["k"], order, direction, out_names=["f"]).orderBy("o").collect()
        assert [r.f for r in out] == want, direction


def test_complete_cases_drops_nan_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    assert sorted(r.x for r in complete_cases(df).collect()) == [1.0, float("inf")]


def test_left_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, a int")
    b = spark.createDataFrame([(None, "x"), (3, "y")], "k int, b string")
    got = sorted((r.a, r.b) for r in left_join(a, b, ["k"]).collect())
    assert got == [(1, "x"), (2, None)]
    got = sorted((r.k if r.k is not None else -1, r.b) for r in right_join(a, b, ["k"]).collect())
    assert got == [(-1, "x"), (3, "y")]


def test_semi_join_never_matches_null(spark):
    df = spark.createDataFrame([(None,), (1,), (1,)], "k int")
    ids = spark.createDataFrame([(None,), (1,)], "k int")
    assert semi_join(df, ids, ["k"]).count() == 2


def test_grids(spark):
    df = spark.createDataFrame([(1, 1990), (2, 1995), (2, None), (None, 2000)], "id int, y int")
    assert expand_fixed_range(df, "id", "year", 1998, 2000).count() == 6
    obs = expand_observed_range(df, "id", "year", "y")
    assert obs.count() == 2 * 11
    with pytest.raises(ValueError):
        expand_fixed_range(df, "id", "year", 2001, 2000)


def test_require_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x int, s string")
    with pytest.raises(ValueError):
        require_columns(df, ["x", "y"])
    with pytest.raises(TypeError):
        require_columns(df, ["x", "s"], numeric=True)
    require_columns(df, ["x"], numeric=True)
    assert isinstance(df.schema["x"].dataType, T.IntegerType)
