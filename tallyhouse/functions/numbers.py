"""Ratios as the report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pow2_decimal(s: Column) -> Column:
    """2**s exactly, as DECIMAL(38,0), for 0 <= s <= 124."""
    one = F.lit(1).cast("bigint")
    low = F.call_function("shiftleft", one, F.least(s, F.lit(62))).cast("decimal(38,0)")
    high = F.call_function("shiftleft", one, F.greatest(s - 62, F.lit(0))).cast(
        "decimal(38,0)"
    )
    return low * high


def round4_exact(ratio: Column) -> Column:
    """Round a non-negative double to 4 decimals by its exact binary value.

    Exact ties go to the even digit, as Python's ``round`` does. A double ``r`` is
    exactly ``N / 2**s`` for an integer ``N`` once ``s`` is large enough; scaling by
    a power of two is exact, so ``N`` is recovered without error. Then
    ``r * 10000 = 10000 N / 2**s`` is split into quotient and remainder in exact
    decimal arithmetic and the remainder decides the rounding. 1/32 (exactly
    0.03125) gives 0.0312; 3/160 (stored just below 0.01875) gives 0.0187.
    """
    r = ratio.cast("double")
    s = (F.lit(54) - F.floor(F.log2(r))).cast("int")
    n = (r * F.pow(F.lit(2.0), s)).cast("bigint").cast("decimal(38,0)")
    scaled = n * F.lit(10000).cast("decimal(38,0)")
    p = _pow2_decimal(s)
    q = F.floor(scaled / p).cast("bigint")
    # Decimal division can round its last digit; correct q so that 0 <= rem < p.
    rem0 = scaled - q.cast("decimal(38,0)") * p
    q = F.when(rem0 < 0, q - 1).when(rem0 >= p, q + 1).otherwise(q)
    rem = scaled - q.cast("decimal(38,0)") * p
    twice = rem * F.lit(2).cast("decimal(38,0)")
    up = F.when(twice > p, 1).when((twice == p) & (q % 2 == 1), 1).otherwise(0)
    rounded = (q + up) / F.lit(10000.0)
    return F.when(r.isNull(), F.lit(None).cast("double")).when(r == 0, F.lit(0.0)).otherwise(rounded)


def share4(part: Column, whole: Column) -> Column:
    """``part / whole`` as the nearest double, rounded by ``round4_exact``.

    NULL when ``whole`` is 0 or NULL.
    """
    ratio = F.try_divide(part.cast("double"), whole.cast("double"))
    return F.when(whole.isNull() | (whole == 0), F.lit(None).cast("double")).otherwise(
        round4_exact(ratio)
    )
