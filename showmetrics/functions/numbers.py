"""Numeric parsing of download counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point (at least one digit),
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_count(raw: Column) -> Column:
    """Remove commas and spaces, then read a finite decimal number; else null."""
    cleaned = F.translate(raw, ", ", "")
    value = F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
