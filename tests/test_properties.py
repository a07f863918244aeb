"""Property tests: numbering and fills are exact under any partitioning and chunking."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelforge.operators.fill import fill_gaps
from panelforge.operators.numbering import global_row_number, group_row_number

ROWS = st.lists(
    st.tuples(st.integers(0, 4) | st.none(), st.integers(0, 6) | st.none(), st.integers(-3, 3) | st.none()),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(k, y, i, v) for i, (k, y, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k int, y int, r long, v int")


def _brute_fill(rows):
    data = [(k, y, i, v) for i, (k, y, v) in enumerate(rows)]
    out = {}
    keyed = {}
    for row in data:
        keyed.setdefault(row[0], []).append(row)
    for key, group in keyed.items():
        group.sort(key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0, t[2]))
        vals = [g[3] for g in group]
        for i, g in enumerate(group):
            down = next((vals[j] for j in range(i, -1, -1) if vals[j] is not None), None)
            up = next((vals[j] for j in range(i, len(vals)) if vals[j] is not None), None)
            out[g[2]] = (down, up, down if down is not None else up)
    return out


@SETTINGS
@given(rows=ROWS, chunk=st.integers(1, 7), parts=st.integers(1, 5))
def test_fill_matches_brute_force(spark, rows, chunk, parts):
    df = _frame(spark, rows).repartition(parts)
    order = [F.col("y").asc_nulls_last(), F.col("r").asc()]
    want = _brute_fill(rows)
    for i, direction in enumerate(["down", "up", "downup"]):
        got = fill_gaps(df, ["v"], ["k"], order, direction, out_names=["f"], chunk_rows=chunk).collect()
        assert {g.r: g.f for g in got} == {r: w[i] for r, w in want.items()}
        assert all(g.f == g.v for g in got if g.v is not None)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_numbering_is_exact(spark, rows, parts):
    df = _frame(spark, rows).repartition(parts)
    order = [F.col("k").asc_nulls_last(), F.col("y").asc_nulls_last(), F.col("r").asc()]
    got = global_row_number(df, order, "n", partitions=parts).collect()
    assert sorted(g.n for g in got) == list(range(1, len(rows) + 1))
    ranked = sorted(got, key=lambda g: g.n)
    keys = [((g.k is None, g.k or 0), (g.y is None, g.y or 0), g.r) for g in ranked]
    assert keys == sorted(keys)
    seq = group_row_number(df, ["k"], [F.col("y").asc_nulls_last(), F.col("r").asc()], "s", partitions=parts).collect()
    by_key = {}
    for g in seq:
        by_key.setdefault(g.k, []).append(g.s)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_key.values())
