"""Stata round trips: files written with pandas (made-up rows), read back through the Spark source."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelforge.sources.stata import list_files, read_layout, read_stata

# Made-up rows: each numeric storage type, -9, missing values, short, empty, accented and long text.
FRAME = pd.DataFrame({
    "b": np.array([1, -9, 100, 5], dtype="int8"),
    "i": np.array([300, -9, 32740, 7], dtype="int16"),
    "l": np.array([70000, -9, 2147483620, 8], dtype="int32"),
    "f": np.array([1.5, np.nan, -9, 2.25], dtype="float32"),
    "d": [1e300, np.nan, -9.0, 0.1],
    "s": ["a", "bb", "", "héllo"],
    "L": ["x" * 3000, "short", "", "y" * 2100],
})


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    return a == b


@pytest.mark.parametrize("version", [114, 117, 118, 119])
@pytest.mark.parametrize("order", ["<", ">"])
def test_round_trip(spark, scratch, version, order):
    frame = FRAME if version >= 117 else FRAME.drop(columns=["L"])
    if order == ">" and version >= 117:
        # pandas writes long-string sections of big-endian files it cannot read back itself.
        frame = frame.drop(columns=["L"])
    path = os.path.join(scratch, f"t{version}.dta")
    kw = {"convert_strl": ["L"]} if "L" in frame.columns else {}
    frame.to_stata(path, version=version, byteorder=order, write_index=False, **kw)
    got = read_stata(spark, path, rows_per_split=3, row_column="_row").toPandas()
    assert got["_row"].tolist() == [0, 1, 2, 3]
    for c in frame.columns:
        for x, y in zip(got[c].tolist(), frame[c].tolist()):
            assert _same(x, y), (version, order, c, x, y)


def test_missing_codes_and_splits(spark, scratch):
    frame = pd.DataFrame({"x": np.arange(1000, dtype="float64"), "y": np.arange(1000, dtype="int32")})
    frame.loc[::7, "x"] = np.nan
    path = os.path.join(scratch, "big.dta")
    frame.to_stata(path, version=118, write_index=False)
    df = read_stata(spark, path, rows_per_split=97)
    assert df.rdd.getNumPartitions() == math.ceil(1000 / 97)
    rows = sorted((r.y, r.x) for r in df.collect())
    assert len(rows) == 1000
    assert sum(1 for _, x in rows if x is None) == len(range(0, 1000, 7))
    same = read_stata(spark, path, rows_per_split=1000).collect()
    assert sorted((r.y, r.x) for r in same) == rows


def test_zero_rows_and_folders(spark, scratch):
    pd.DataFrame({"x": np.array([], dtype="int32")}).to_stata(os.path.join(scratch, "a.dta"), write_index=False)
    pd.DataFrame({"x": np.array([4, 5], dtype="int32")}).to_stata(os.path.join(scratch, "b.dta"), write_index=False)
    assert read_layout(os.path.join(scratch, "a.dta")).nobs == 0
    assert len(list_files(scratch)) == 2
    assert sorted(r.x for r in read_stata(spark, scratch).collect()) == [4, 5]
    assert sorted(r.x for r in read_stata(spark, os.path.join(scratch, "b*.dta")).collect()) == [4, 5]


def test_column_subset(spark, scratch):
    path = os.path.join(scratch, "c.dta")
    FRAME.drop(columns=["L"]).to_stata(path, version=117, write_index=False)
    df = read_stata(spark, path, columns=["d", "b"])
    assert df.columns == ["b", "d"]
