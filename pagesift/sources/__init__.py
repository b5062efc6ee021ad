"""Readers and writers for wiki dumps, input tables and stored corpora. All schemas are explicit."""
