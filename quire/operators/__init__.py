"""DataFrame-to-DataFrame steps of the indexer, built from native Spark expressions."""
