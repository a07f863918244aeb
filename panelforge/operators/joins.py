"""Key joins where missing keys match each other, plus size-checked broadcast for code tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only after its row count has been checked against this bound.
BROADCAST_MAX_ROWS = 200_000


def left_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``a`` with the matching columns of ``b``; NULL keys match NULL keys."""
    bb = b.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(bb[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return a.join(bb, cond, "left").drop(*[f"__k_{k}" for k in keys])


def right_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``b`` with the matching columns of ``a``; key values are taken from ``b``."""
    aa = a.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in a.columns if c not in keys])
    cond = None
    for k in keys:
        c = aa[f"__k_{k}"].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    out = aa.join(b, cond, "right").drop(*[f"__k_{k}" for k in keys])
    ordered = list(keys) + [c for c in a.columns if c not in keys] + [c for c in b.columns if c not in keys]
    return out.select(*ordered)


def semi_join(df: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``ids``; a NULL key never matches. No collect.

    A task holds the distinct keys of its share; the rows of ``df`` stream past, however many one key has.
    """
    return df.join(ids.select(*keys).distinct().hint("shuffle_hash"), list(keys), "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger tables are left to the planner."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
