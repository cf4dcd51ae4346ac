"""Column manifests: named lists of ``(position, feature)`` that drive screening and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.csv import read_csv, write_csv

MANIFEST_SCHEMA = "position int, feature string"


def resolve_list(manifest: DataFrame, list_name: str, columns: Sequence[str]) -> list[str]:
    """Names of list ``list_name`` matched to ``columns``, in position order.

    Names are trimmed and matched ignoring case; each column is used once and names that
    match no column are ignored. Only the list (a few hundred names at most) reaches the driver.
    """
    by_lower = {c.lower(): c for c in columns}
    rows = (
        manifest.filter(F.col("list_name") == list_name)
        .select("position", "feature")
        .orderBy("position")
        .collect()
    )
    out: list[str] = []
    for r in rows:
        c = by_lower.get((r["feature"] or "").strip().lower())
        if c is not None and c not in out:
            out.append(c)
    return out


def write_manifest(df: DataFrame, path: str, mode: str = "error") -> None:
    """One headered file of ``(position, feature)`` per ``list_name``, rows in position order."""
    ordered = df.select("list_name", "position", "feature").repartition("list_name").sortWithinPartitions(
        "list_name", "position"
    )
    write_csv(ordered, path, mode=mode, partition_by=["list_name"])


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """``(list_name, position, feature)`` read back from :func:`write_manifest` files."""
    df = read_csv(spark, path, schema=f"{MANIFEST_SCHEMA}, list_name string")
    return df.select("list_name", "position", "feature")
