"""Numeric helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN is treated as missing everywhere: turn it into SQL NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2), as a double."""
    return F.rint(c)


def round1(c: Column) -> Column:
    """Round to one decimal, ties to even on the scaled value."""
    return F.rint(c * 10) / 10


def co_from_micrograms(c: Column) -> Column:
    """Carbon monoxide in µg/m³ -> mg/m³, two decimals."""
    return F.rint(c / 10) / 100
