"""Helpers for comparing job results with reference SQL run in DuckDB."""
