"""Adjust weights so that they add up to known totals (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1_000_000


def margin_factors(weight: np.ndarray, target: np.ndarray, margins: Sequence[np.ndarray], tolerance: float, rounds: int) -> np.ndarray:
    """For each cell, the factor by which its ``weight`` has to grow so that every margin adds up to ``target``.

    ``margins`` give each cell's group. A cell's factor is the product of one factor for each of its groups; cells of a group
    without any weight have none (0).
    """
    reached = np.all([np.bincount(m, weight)[m] > 0 for m in margins], axis=0)
    target, factor = target * reached, reached.astype(float)
    sums = [np.bincount(m, target) for m in margins]
    for _ in range(rounds if reached.any() else 0):
        worst = 0.0
        for m, wanted in zip(margins, sums):
            now = np.bincount(m, weight * factor)
            change = np.divide(wanted, now, out=np.ones_like(now), where=now > 0)
            worst = max(worst, np.abs(change - 1).max())
            factor *= change[m]
        if worst < tolerance:
            return factor
    if reached.any():
        raise ValueError(f"no weights meet the totals to {tolerance} after {rounds} rounds")
    return factor


def rake(base: DataFrame, answered: str, weight: str, margins: dict[str, Sequence[str]], out: str,
         tolerance: float = 1e-9, rounds: int = 20_000) -> DataFrame:
    """The rows of ``base`` where ``answered`` holds, with a weight ``out`` that makes them stand for all of its rows.

    For every group of each margin (a name and the columns that make it up, never NULL), ``out`` over the answered rows
    adds up to ``weight`` over all rows. Groups without any answer count in no total. Fails if no weights can do this.

    Rows are added up by cell first: what comes to the driver is one row per combination of the margins' columns, up to ``MAX_CELLS``.
    """
    columns = list(dict.fromkeys(c for group in margins.values() for c in group))
    cells = base.groupBy(*columns).agg(
        F.sum(weight).alias("target"), F.coalesce(F.sum(F.when(F.col(answered), F.col(weight))), F.lit(0.0)).alias("weight")
    ).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"the margins make more than {MAX_CELLS} cells")
    groups = [cells.groupby(list(group), sort=False).ngroup().to_numpy() for group in margins.values()]
    cells["factor"] = margin_factors(cells["weight"].to_numpy(float), cells["target"].to_numpy(float), groups, tolerance, rounds)
    factors = cells.loc[cells["factor"] > 0, [*columns, "factor"]]
    schema = base.select(*columns, F.lit(0.0).alias("factor")).schema
    found = base.sparkSession.createDataFrame([tuple(r) for r in factors.astype(object).itertuples(index=False)], schema)
    return base.where(answered).join(F.broadcast(found), columns).withColumn(out, F.col(weight) * F.col("factor")).drop("factor")
