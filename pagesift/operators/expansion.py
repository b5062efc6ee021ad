"""Derive queries from pages: keyword extraction, "more like this" and pseudo-relevance feedback.

These operators can use any term in a page, so they require an index of the full vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from pagesift.functions import bm25
from pagesift.operators import ranking
from pagesift.operators.index import Index
from pagesift.operators.joins import lookup_join, filter_by_ids
from pagesift.operators.ordering import (
    ranking_order,
    collect_in_rank_order,
    top_k_per_group,
)
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint


def extract_keywords(index: Index, k: int = 10) -> DataFrame:
    """Return ``id, rank, term, weight`` for each page's top ``k`` terms by TF-IDF."""
    term_weights = index.weighted_postings().selectExpr(
        "id", "term", "tf * idf AS weight"
    )
    return top_k_per_group(
        term_weights, ["id"], k, ranking_order("weight", ["term"])
    ).select("id", "rank", "term", "weight")


def more_like_this(
    index: Index, sources: DataFrame, k: int = 5, n_keywords: int = 10
) -> DataFrame:
    """Return ``source_id, rank, id, score`` for the top ``k`` other pages matching each source ``id``'s keywords."""
    keywords = extract_keywords(
        index.with_postings(filter_by_ids(index.postings, sources)), n_keywords
    )
    queries = QuerySet.of(keywords.selectExpr("id AS query_id", "term", "1L AS qtf"))
    candidates = ranking.match_scores(index, queries).filter("id != query_id")
    return ranking.top_k_per_query(candidates, k).withColumnRenamed(
        "query_id", "source_id"
    )


def search_with_feedback(
    index: Index,
    queries: QuerySet,
    k: int = 10,
    n_pages: int = 10,
    n_terms: int = 5,
    expansion_qtf: float = 0.5,
) -> DataFrame:
    """Expand each query with the top ``n_terms`` new terms from its top ``n_pages`` hits, then search again.

    Terms are ranked by IDF times the sum of ``tf / dl`` over those pages. ``added`` lists the expansion terms.
    """
    initial_hits = checkpoint(
        ranking.top_hits(index, queries, n_pages).select("query_id", "id")
    )
    candidates = lookup_join(index.postings, initial_hits, "id").groupBy(
        "query_id", "term"
    )
    candidates = candidates.agg(expr("sum(tf / dl) AS share")).join(
        queries.terms, ["query_id", "term"], "left_anti"
    )
    term_weights = index.with_df(candidates).withColumn(
        "weight", bm25.idf(index.n_docs) * col("share")
    )
    expansion_terms = checkpoint(
        top_k_per_group(
            term_weights, ["query_id"], n_terms, ranking_order("weight", ["term"])
        )
    )

    original_terms = queries.terms.selectExpr("query_id", "term", "double(qtf) AS qtf")
    expanded_queries = QuerySet.of(
        original_terms.union(
            expansion_terms.select("query_id", "term", lit(float(expansion_qtf)))
        )
    )
    expansions_by_query = expansion_terms.groupBy("query_id").agg(
        collect_in_rank_order("term").alias("added")
    )
    hits = ranking.top_hits(index, expanded_queries, k).join(
        expansions_by_query, "query_id", "left"
    )
    return hits.withColumn("added", expr("coalesce(added, array())"))
