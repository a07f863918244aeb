"""Missing-value expressions: in-band sentinels and validity masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def sentinel_to_null_expr(col: Column, dtype: T.DataType, sentinel: int = -9, nan_to_null: bool = False) -> Column:
    """NULL where ``col`` equals the sentinel, matched to the column's type.

    Numeric columns compare with the number; text columns compare with its exact text (no trimming),
    so ``'abc'`` never raises under ANSI casting. Other types pass through. ``nan_to_null`` also turns
    NaN into NULL for floating columns, so that later ``isNull`` tests and comparisons agree with
    ``dropna``.
    """
    if isinstance(dtype, _NUMERIC):
        out = F.nullif(col, F.lit(sentinel).cast(dtype))
        if nan_to_null and isinstance(dtype, (T.FloatType, T.DoubleType)):
            out = F.when(~F.isnan(out), out)
        return out
    if isinstance(dtype, T.StringType):
        return F.nullif(col, F.lit(str(sentinel)))
    return col


def sentinel_to_null(df: DataFrame, sentinel: int = -9, nan_to_null: bool = False) -> DataFrame:
    """Replace the sentinel by NULL in every column, in one projection (names and types kept)."""
    return df.select(
        *[
            sentinel_to_null_expr(F.col(f.name), f.dataType, sentinel, nan_to_null).alias(f.name)
            for f in df.schema.fields
        ]
    )


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def null_when(x: Column, cond: Column) -> Column:
    """``x`` unless ``cond`` holds; a NULL condition keeps NULL (three-valued, like ``ifelse``)."""
    return F.when(~cond, x)
