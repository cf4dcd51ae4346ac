"""Reusable DataFrame operators. Every operator takes and returns DataFrames (or fitted models)."""
