"""Reading and writing tables."""

from tablelens.sources.tables import fingerprint, read_table

__all__ = ["fingerprint", "read_table"]
