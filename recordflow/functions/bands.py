"""Banding of integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the age bands: up to 20 is band 0, 21 to 30 band 1, above 30 band 2.
AGE_BAND_BOUNDS = (20, 30)


def assign_band(c: Column | str, bounds: Sequence[int] = AGE_BAND_BOUNDS) -> Column:
    """Band number of an integer: the index of the first inclusive upper bound it does
    not exceed, or len(bounds) above the last one. NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    if list(bounds) != sorted(bounds):
        raise ValueError("band bounds must be ascending")
    expr = None
    for band, upper in enumerate(bounds):
        expr = F.when(c <= upper, F.lit(band)) if expr is None else expr.when(c <= upper, F.lit(band))
    if expr is None:
        return F.when(c.isNotNull(), F.lit(0))
    return expr.when(c > bounds[-1], F.lit(len(bounds))).cast("int")
