"""Conditional recodes. All keep NULL as NULL: a missing input never becomes 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def censor_year(x: Column, lo: int, hi: int, long_ago: int | None = None) -> Column:
    """Raise years up to ``lo`` (and the ``long_ago`` code) to ``lo``; keep ``lo < x <= hi``;
    anything else, above ``hi``, becomes NULL."""
    out = F.when(x <= lo, F.lit(lo))
    if long_ago is not None:
        out = out.when(x == long_ago, F.lit(lo))
    return out.when(x <= hi, x)


def spell_length(period: Column, start: Column) -> Column:
    """Periods since an event counting the event period as 1; 0 before it; NULL if either is NULL."""
    return F.when(period >= start, period - start + 1).when(period < start, F.lit(0))


def post_event_flag(period: Column, start: Column) -> Column:
    """1 from the event period on, 0 before it, NULL when unknown."""
    return (period >= start).cast("int")


def code_indicator(x: Column, code: int) -> Column:
    """1 for one code, 0 for any other known code, NULL for NULL."""
    return (x == F.lit(code)).cast("int")


def bin_right_closed(x: Column, edges: Sequence[float]) -> Column:
    """Class 1..len(edges)+1 where each upper edge belongs to the lower class; NULL stays NULL."""
    out = None
    for i, edge in enumerate(edges, start=1):
        out = F.when(x <= edge, F.lit(i)) if out is None else out.when(x <= edge, F.lit(i))
    return out.when(x > edges[-1], F.lit(len(edges) + 1))
