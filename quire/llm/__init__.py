"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface, and a function of
`(spark, tables_dir)` that applies it to a corpus stored as Parquet tables.
"""
