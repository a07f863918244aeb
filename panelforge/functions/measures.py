"""Arithmetic measures with NULL-safe division and R-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL for a zero or missing denominator instead of an error or Inf."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def natural_log(x: Column) -> Column:
    """Natural log; NULL for zero, negative or missing input."""
    return F.when(x > 0, F.log(x))


def round_half_even_r(x: Column, digits: int = 3) -> Column:
    """Round the way R 4 does: of the two neighbours floor(x*10^d)/10^d and ceil(x*10^d)/10^d, take
    the one nearer to ``x`` in double arithmetic; on an exact tie take the one with an even last
    digit. Non-finite and very large values pass through unchanged.
    """
    # The rule names its value some twenty times. Bound as an array's only element, ``x`` is worked out once a row; written
    # out each time, it would make the code that Spark generates for a stage too long for the JVM to compile.
    return F.transform(F.array(x), lambda value: _nearer_neighbour(value, float(10**digits)))[0]


def _nearer_neighbour(x: Column, scale: float) -> Column:
    scaled = x * F.lit(scale)
    lo_units = F.floor(scaled)
    hi_units = F.ceil(scaled)
    lo = lo_units / F.lit(scale)
    hi = hi_units / F.lit(scale)
    d_lo = x - lo
    d_hi = hi - x
    rounded = (
        F.when(d_lo < d_hi, lo)
        .when(d_hi < d_lo, hi)
        .when(F.pmod(lo_units, F.lit(2)) == 0, lo)
        .otherwise(hi)
    )
    finite = (~F.isnan(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(finite, rounded).otherwise(x)


def rounded_share(part: Column, total: Column, digits: int = 3) -> Column:
    """``part / total`` rounded with :func:`round_half_even_r`; NULL for a zero total."""
    return round_half_even_r(ratio(part, total), digits)
