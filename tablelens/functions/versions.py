"""Release versions such as ``1.2.13``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(c: Column | str) -> Column:
    """An orderable key: the dot-separated parts as integers (``1.2.9`` sorts before ``1.2.13``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(col, r"\."), lambda p: p.try_cast("int"))
