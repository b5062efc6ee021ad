"""Join the postings of an index with the terms of a batch of queries.

Work is partitioned by page rather than by term or query, so common terms and popular queries do not cause
skew. Postings are partitioned by page id and joined with the broadcast query terms; a query set too large
to broadcast goes through a salted join first. Either way, all matches for a page end up in one partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from pagesift import settings
from pagesift.functions.analysis import COMPAT
from pagesift.functions.bm25 import query_term_columns
from pagesift.operators.index import Index
from pagesift.operators.joins import can_broadcast, lookup_join, salted_join
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

# Estimated matches per page, used to size tasks when the actual count is unknown.
MATCHES_PER_PAGE = 50


def compute_term_weights(index: Index, queries: QuerySet) -> DataFrame:
    """Return the query terms with their ``df``, ``idf`` and ``weight``, and their query's ``base`` score."""
    weighted = index.for_queries(queries).with_df(queries.terms)
    weighted = weighted.withColumns(query_term_columns(index.mode, index.n_docs))
    if index.mode != COMPAT:
        return weighted
    return weighted.withColumn(
        "base", F.sum("base").over(Window.partitionBy("query_id"))
    )


def by_page(df: DataFrame, n_matches: int) -> DataFrame:
    """Repartition by page id, sizing the partitions for an expected total of ``n_matches``."""
    return df.repartition(
        settings.estimate_task_count(df.sparkSession, n_matches), "id"
    )


def match_terms(
    postings: DataFrame,
    terms: DataFrame,
    terms_bytes: int,
    n_matches: int,
    condition: str = "true",
) -> DataFrame:
    """Join ``postings`` on ``term`` with ``terms``, whose size is at most ``terms_bytes``.

    Rows that satisfy the SQL ``condition`` are partitioned with ``by_page``, so aggregating them per page
    needs no further shuffle.
    """
    if can_broadcast(terms, terms_bytes):
        return (
            by_page(postings, n_matches)
            .join(broadcast(terms), "term")
            .filter(condition)
        )
    return by_page(salted_join(postings, terms, ["term"]).filter(condition), n_matches)


def matches(index: Index, queries: QuerySet) -> DataFrame:
    """Join the postings of each query term with that term's row from ``compute_term_weights``."""
    index, n_matches = index.for_queries(queries), index.n_docs * MATCHES_PER_PAGE
    return match_terms(
        index.postings,
        compute_term_weights(index, queries),
        queries.weights_bytes,
        n_matches,
    )


def pair_matches(pairs: DataFrame, index: Index, queries: QuerySet) -> DataFrame:
    """Compute ``matches`` for only the given ``(query_id, id)`` pairs, which must be distinct."""
    index = index.for_queries(queries)
    weights = compute_term_weights(index, queries).select(
        "query_id", "term", "weight", "base"
    )
    pair_terms = lookup_join(
        pairs.select("query_id", "id"),
        weights,
        "query_id",
        table_bytes=queries.weights_bytes,
    )
    return lookup_join(index.postings, checkpoint(pair_terms), ["id", "term"])
