"""Tables that keep every version of a row with the time it was valid."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FROM, TO = "valid_from", "valid_to"


def valid_until_next(events: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Each event with ``valid_from`` and ``valid_to``: it holds from its own time until the next one of its keys (NULL: still)."""
    following = Window.partitionBy(*keys).orderBy(at)
    return events.withColumns({FROM: F.col(at), TO: F.lead(at).over(following)})


def as_of(versions: DataFrame, when: datetime | Column) -> DataFrame:
    """The versions that were valid at ``when``, without the two time columns."""
    when = when if isinstance(when, Column) else F.lit(when)
    return versions.where((F.col(FROM) <= when) & (F.col(TO).isNull() | (F.col(TO) > when))).drop(FROM, TO)
