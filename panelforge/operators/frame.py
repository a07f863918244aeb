"""Checks of a table's columns, and complete cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def require_columns(df: DataFrame, required: Sequence[str], numeric: bool = False) -> None:
    """Fail before any data is read when a required column is absent (or, with ``numeric``, not numeric)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    if numeric:
        bad = [c for c in required if not isinstance(fields[c], T.NumericType)]
        if bad:
            raise TypeError(f"columns must be numeric: {bad}")


def complete_cases(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any NULL or NaN in ``cols`` (all columns by default); infinities are kept."""
    return df.dropna(how="any", subset=list(cols) if cols else None)
