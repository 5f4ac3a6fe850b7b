"""Whole jobs of (spark, tables_dir), with DuckDB reference SQL for their results."""
