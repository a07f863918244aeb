"""Factor-like columns: labels with a declared level order carried in column metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS_KEY = "levels"


def label_codes(x: Column, labels: Mapping[int, str]) -> Column:
    """Replace codes by labels; codes outside the mapping give NULL."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), x)


def order_levels(x: Column, levels: Sequence[str]) -> Column:
    """Restrict text to a domain (exact match); values outside it become NULL."""
    return F.when(x.isin(list(levels)), x)


def level_position(x: Column, levels: Sequence[str]) -> Column:
    """1-based position of ``x`` in ``levels``; NULL for NULL or a value outside them."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), x)
    return F.when(pos > 0, pos.cast("int"))


def with_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Attach level orders as field metadata. Do this last: a later expression on the column drops it."""
    cols = []
    for name in df.columns:
        if name in levels:
            cols.append(F.col(name).alias(name, metadata={LEVELS_KEY: list(levels[name])}))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
