"""Graph jobs over article links, redirects and categories."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.analysis import STANDARD
from pagesift.operators import links, ranking
from pagesift.operators.index import prepare_search
from pagesift.operators.queries import QuerySet
from pagesift.sources.tables import read_articles, read_queries, read_table
from pagesift.workspace import run_concurrently

ROOT_CATEGORY = "Waterways"


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank (twenty iterations) and its number of incoming links."""
    return links.link_rank(read_articles(spark, data_dir, "title"))


def link_boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved query's matches by text score boosted by PageRank."""
    ranks, (index, queries) = run_concurrently(
        spark,
        lambda: link_rank(spark, data_dir),
        lambda: prepare_search(
            read_articles(spark, data_dir), read_queries(spark, data_dir)
        ),
    )
    return links.search_with_link_boost(index, queries, ranks)


def anchor_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search articles by the anchor text of their incoming links."""
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    return ranking.top_hits(
        links.build_anchor_index(read_articles(spark, data_dir, "title"), queries),
        queries,
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final article, and flag loops and broken redirects."""
    return links.resolve_redirects(read_table(spark, data_dir, "articles"))


def redirect_aware_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search articles, attributing a redirect's matches to its final target and never returning the redirect."""
    redirects, search_inputs = run_concurrently(
        spark,
        lambda: resolve_redirects(spark, data_dir),
        lambda: prepare_search(
            read_articles(spark, data_dir), read_queries(spark, data_dir)
        ),
    )
    return links.rank_with_redirects(ranking.match_scores(*search_inputs), redirects)


def category_tree_search(
    spark: SparkSession, data_dir: str, category: str = ROOT_CATEGORY
) -> DataFrame:
    """Search a category and its descendants; ``depth`` is the distance from it to the hit's category."""
    category_pages, (index, queries) = run_concurrently(
        spark,
        lambda: links.find_pages_in_category(
            read_articles(spark, data_dir, "title"), category
        ),
        lambda: prepare_search(
            read_articles(spark, data_dir), read_queries(spark, data_dir)
        ),
    )
    category_index = index.with_postings(index.postings.join(category_pages, "id"))
    return ranking.top_k_per_query(
        ranking.match_scores(category_index, queries, keep=["depth"])
    )
