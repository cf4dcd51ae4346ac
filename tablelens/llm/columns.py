"""Helpers for costly column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """``value``, computed where it stands.

    The optimizer copies a column's expression into later filters and projections, where a costly one
    may then run again for every element of an array. It leaves columns alone that depend on the row's
    place, so the value is tied to a condition on the place that always holds.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]
