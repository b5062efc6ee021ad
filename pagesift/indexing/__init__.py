"""Jobs that build, store and maintain corpora and indexes. All state is plain Parquet or JSON Lines."""
