"""Text cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point and fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def normalize_code(c: Column | str) -> Column:
    """Trim spaces and upper-case a code such as a priority (`` p2`` -> ``P2``); NULL stays NULL."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def to_number(c: Column | str) -> Column:
    """Text to double when, after trimming spaces, it is a plain decimal number; else NULL.

    Never raises on junk such as ``unknown`` or the empty string.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """Text to a 64-bit number when, after trimming white space, it is a whole one (``12``, ``12.0``); else NULL."""
    t = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r\n")).try_cast("decimal(38,10)")
    return F.when(t == F.floor(t), t.try_cast("long"))
