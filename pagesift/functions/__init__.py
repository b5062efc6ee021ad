"""Column expressions for text analysis, wiki markup, BM25 scoring and timestamps."""
