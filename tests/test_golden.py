"""A hand-worked panel of 16 records (made up for the test) and the sample and spells it must give."""

import math
import os

import pytest
from pyspark.sql import functions as F

from panelforge import study
from panelforge.plans import panel
from panelforge.sources.tables import cast_to_raw_schema

COLS = ["rec_no", "idnum", "year", "wcounc_b", "wagree_d", "esitl_d", "wsum_c", "empt_c", "emppt_c", "empw_c",
        "br93_d", "br00_d", "br09_d", "fycoun_c", "fyear_c"]
N = None
ROWS = [
    (1, 10, 1994, 2, 2, 1, 10000, 10, 1, 5, 3, N, N, 1990, 1980),
    (2, 10, 1995, 2, 2, 1, 10000, 5, 1, 6, 3, N, N, N, N),
    (3, 10, 2000, 1, 1, 5, 30000, 10, 0, 5, N, 19, N, 1999, N),
    (4, 10, 2009, 2, 3, 3, 32000, 16, 1, 3, 39, N, 1, N, N),
    (5, 20, 2000, 1, 1, 2, 8000, 4, 1, 1, N, 2, N, N, 2020),
    (6, 20, 2001, 1, 1, 2, 8000, 0, 0, 0, N, 2, N, N, N),
    (7, 20, 2002, 1, 1, 2, 0, 8, 1, 1, N, 2, N, N, N),
    (8, 20, 2003, -9, 1, 2, 8000, 8, 1, 1, N, 2, N, N, N),
    (9, 20, 2010, 1, 1, 2, 8000, 8, 1, 1, N, N, 3, N, N),
    (10, 30, 2000, 2, 2, 2, 40000, 20, 2, 4, N, 41, N, 9999, 1990),
    (11, 30, 2001, 2, 2, 2, 40000, 20, 2, 4, N, 41, N, N, N),
    (12, 30, 2002, 2, 2, 6, 40000, 20, 2, 4, N, 41, N, N, N),
    (13, 30, 2003, 2, 2, 2, 5000000, 2500, 2499, 4, N, 41, N, N, N),
    (14, 40, 2021, 2, 2, 4, 1004000, 251, 25, 100, N, N, 38, 2010, 2005),
    (15, 40, 2009, 1, 2, 2, 125000, 50, 5, 20, N, N, 38, 2001, 2004),
    (16, 40, 2010, 2, 2, 2, 750000, 250, 50, 125, N, N, 38, N, N),
]

SAMPLE = [
    (10, 1995, 1, 2000.0, 1, "WC", 1, "SA", "manufacturing", 1, 5, 0.2, 1.2, 1, "less10"),
    (10, 2000, 6, 3000.0, 0, "NoWC", 0, "NoSA", "construction", 5, 10, 0.0, 0.5, 1, "less10"),
    (10, 2009, 15, 2000.0, 1, "WC", 0, "NoSA", "agriculture", 3, 16, 0.062, 0.188, 2, "less50"),
    (40, 2009, 69, 2500.0, 0, "NoWC", 1, "SA", "health", 2, 50, 0.1, 0.4, 2, "less50"),
    (40, 2010, 70, 3000.0, 1, "WC", 1, "SA", "health", 2, 250, 0.2, 0.5, 3, "less250"),
    (40, 2021, 81, 4000.0, 1, "WC", 1, "SA", "health", 4, 251, 0.1, 0.398, 4, "more250"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [tuple(float(v) if (i == COLS.index("wsum_c") and v is not None) else v for i, v in enumerate(r)) for r in ROWS]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'wsum_c' else 'long' if c in ('rec_no', 'idnum') else 'int'}" for c in COLS))
    full = df.select(*[F.col(c) if c in COLS else F.lit(None).alias(c) for c in study.RAW_COLUMNS])
    return cast_to_raw_schema(full)


@pytest.fixture(scope="module")
def rules(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "sector_rules.parquet"))


def test_golden_sample(golden, rules):
    out = panel.analysis_sample(golden, rules).collect()
    cols = [c for c in study.SAMPLE_COLUMNS if c != "average_pay_ln"]
    got = sorted(tuple(r[c] for c in cols) for r in out)
    assert got == sorted(SAMPLE)
    for r in out:
        assert math.isclose(r.average_pay_ln, math.log(r.average_pay))


def test_golden_sample_levels(golden, rules):
    df = panel.analysis_sample(golden, rules)
    assert df.schema["sector"].metadata["levels"][0] == "public"
    assert df.schema["wcouncil_f"].metadata["levels"] == ["NoWC", "WC"]
    assert df.schema["firmsize_f"].metadata["levels"][0] == "less10"


def test_golden_spell_panel(golden):
    clean = panel.clean_panel(golden)
    rows = {(r.idnum, r.year): r for r in panel.spell_panel(clean).collect()}
    assert len(rows) == 72
    assert {k[0] for k in rows} == {10, 30, 40}
    want = [
        (10, 2000, 1980, 21, 3, None, None, None),
        (30, 1998, 1990, 9, 1, 1998, 1, 1),
        (30, 2020, 1990, 31, 23, 1998, 23, 1),
        (30, 2021, None, None, 24, 1998, 24, 1),
        (40, 2009, None, None, 12, 2010, 0, 0),
        (40, 2010, None, None, 13, 2010, 1, 1),
    ]
    for w in want:
        r = rows[(w[0], w[1])]
        assert (r.idnum, r.year, r.fyear, r.estab_spell, r.time, r.fycoun, r.council_spell, r.wcounc_b2) == w


def test_golden_time_index_counts_dropped_ids(golden, rules):
    eligible = panel.eligible_records(panel.clean_panel(golden), rules)
    times = {(r.idnum, r.year): r.time for r in panel.with_time_index(eligible).collect()}
    assert times[(30, 2000)] == 27 + 6  # id 30 takes rank 2, though it leaves the sample
    assert times[(10, 1994)] is None
