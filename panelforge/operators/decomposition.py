"""Split the gap in an outcome between two groups into what differs between them and what does not explain it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "i int, j int, total double"


def cross_products(df: DataFrame, by: str, columns: Sequence[str]) -> dict[object, np.ndarray]:
    """For each value of ``by``, the sums of products of all pairs of columns: one small matrix each.

    Every batch of rows is added up where it lies; the driver gets a row per matrix entry.
    """
    kind = df.schema[by].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
            key = batch.column(by).to_numpy(zero_copy_only=False)
            for k in np.unique(key):
                product = values[key == k].T @ values[key == k]
                i, j = np.triu_indices(len(columns))
                yield pa.record_batch(
                    [pa.array([k] * len(i), batch.column(by).type), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(product[i, j])],
                    [by, "i", "j", "total"],
                )

    sums = df.select(by, *columns).mapInArrow(add_up, f"`{by}` {kind}, {BATCH}").groupBy(by, "i", "j").agg(F.sum("total").alias("total"))
    out: dict[object, np.ndarray] = {}
    for key, i, j, total in sums.collect():
        matrix = out.setdefault(key, np.zeros((len(columns), len(columns))))
        matrix[i, j] = matrix[j, i] = total
    return out


def gap_parts(sums: np.ndarray, outcome: int, group: int, parts: Mapping[str, Sequence[int]], tolerance: float = 1e-9) -> dict[str, float | None] | None:
    """Split the outcome's gap between ``group`` 1 and 0 by a least-squares fit over both.

    ``sums``: cross products of all columns, the first of which is 1 in every row. ``parts``: the columns that each part
    adds up; a part with several columns is a set of indicators, of which one present in the data is left out. Returns the ``total``,
    each part, and ``unexplained``, the group's coefficient; None where the fit is not unique. No result without both groups.
    """
    n, ones = sums[0, 0], sums[0, group]
    if not 0 < ones < n:
        return None
    gap = sums[group] / ones - (sums[0] - sums[group]) / (n - ones)
    fitted = [group]
    for columns in parts.values():
        present = [c for c in columns if sums[c, c] > 0]
        fitted += present[1:] if len(columns) > 1 else columns
    centred = sums - np.outer(sums[0], sums[0]) / n
    spread = np.sqrt(np.maximum(np.diag(centred), 0))[fitted]
    total = {"total": gap[outcome]}
    if n <= len(fitted) or (spread <= tolerance * np.sqrt(np.diag(sums)[fitted]) + 1e-300).any():
        return total | dict.fromkeys([*parts, "unexplained"])
    scaled = centred[np.ix_(fitted, fitted)] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < tolerance:
        return total | dict.fromkeys([*parts, "unexplained"])
    effects = np.zeros(len(sums))
    effects[fitted] = np.linalg.solve(scaled, centred[fitted, outcome] / spread) / spread
    return total | {name: float(effects[list(c)] @ gap[list(c)]) for name, c in parts.items()} | {"unexplained": effects[group]}
