"""CSV and Parquet sinks: round trips, NA for missing values, level metadata, overwrite on re-run."""

import glob
import os

from pyspark.sql import functions as F

from oracle import rows_of
from panelforge.sources.sinks import level_orders, read_csv, read_snapshot, write_csv, write_snapshot


def _frame(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 0.5, None)], "id bigint, x double, f string")
    return df.select("id", "x", F.col("f").alias("f", metadata={"levels": ["b", "a"]}))


def test_csv_round_trip_and_overwrite(spark, scratch):
    df = _frame(spark)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    write_csv(df, path)
    text = "".join(open(p).read() for p in glob.glob(os.path.join(path, "part-*")))
    assert "NA" in text and text.count("id,x,f") == len(glob.glob(os.path.join(path, "part-*")))
    assert rows_of(read_csv(spark, path, df.schema)) == rows_of(df)


def test_snapshot_keeps_levels(spark, scratch):
    df = _frame(spark)
    path = os.path.join(scratch, "snap")
    write_snapshot(df, path)
    write_snapshot(df, path)
    back = read_snapshot(spark, path)
    assert level_orders(back) == {"f": ["b", "a"]}
    assert rows_of(back) == rows_of(df)
