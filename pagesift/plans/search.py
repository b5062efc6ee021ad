"""Batch search jobs over a table of queries. Each returns the top 10 hits per query unless noted otherwise."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pagesift.functions import markup
from pagesift.functions.analysis import COMPAT, STANDARD, STEMMED, UNICODE
from pagesift.operators import (
    corpus,
    edits,
    expansion,
    positions,
    presentation,
    ranking,
    syntax,
)
from pagesift.operators.explain import explain_scores
from pagesift.operators.fields import search_bm25f
from pagesift.operators.index import index_pages, prepare_search
from pagesift.operators.joins import union_all
from pagesift.operators.queries import QuerySet
from pagesift.sources.tables import (
    read_articles,
    read_documents,
    read_queries,
    read_repartitioned,
    read_table,
    write_table,
)

RECENT_ARTICLES = "ns = 0 AND revised_at >= TIMESTAMP_NTZ '2024-01-01 00:00:00'"
PAST_DAYS = (date(2025, 3, 6), date(2025, 3, 10), date(2025, 3, 14))


def batch_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top articles for each saved query, ranked by ``compat`` score."""
    index, queries = prepare_search(
        read_articles(spark, data_dir), read_queries(spark, data_dir), COMPAT
    )
    return write_table(ranking.top_hits(index, queries), output)


def batch_search_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top matching articles by ``standard`` score, with its total match count."""
    index, queries = prepare_search(
        read_articles(spark, data_dir), read_queries(spark, data_dir)
    )
    return ranking.with_match_counts(
        ranking.top_hits(index, queries), ranking.matching_pages(index, queries)
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-token score contributions for each ``batch_search`` hit."""
    index, queries = prepare_search(
        read_articles(spark, data_dir), read_queries(spark, data_dir), COMPAT
    )
    return explain_scores(
        ranking.top_hits(index, queries), index, queries
    ).withColumnRenamed("term", "token")


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use whole passages as queries, and find the documents most relevant to each."""
    documents = read_documents(spark, data_dir)
    passages = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS id", "text AS content"
    )
    return ranking.top_hits(*prepare_search(documents, passages)).toDF(
        "item_id", "rank", "doc_id", "score"
    )


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the articles that contain all ``+required`` and no ``-forbidden`` terms of each saved query."""
    queries = syntax.parse_boolean_queries(read_queries(spark, data_dir))
    return syntax.search_boolean(
        index_pages(read_articles(spark, data_dir), STANDARD, queries), queries
    )


def prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand prefixes such as ``lant*`` against the vocabulary, and rank articles for the expanded queries."""
    wildcards = syntax.parse_wildcard_queries(read_queries(spark, data_dir))
    return syntax.search_wildcards(
        syntax.build_wildcard_index(read_articles(spark, data_dir), wildcards),
        wildcards,
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every article that contains a saved query's terms consecutively and in order."""
    articles = read_articles(spark, data_dir)
    queries = read_queries(spark, data_dir)
    return positions.find_phrase_matches(
        corpus.analyze(articles, STANDARD), corpus.analyze(queries, STANDARD)
    )


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every article that contains all terms of a saved query within a 10-position window, in any order."""
    articles = read_articles(spark, data_dir)
    queries = read_queries(spark, data_dir)
    return positions.find_proximity_matches(
        corpus.analyze(articles, STANDARD), corpus.analyze(queries, STANDARD)
    )


def filtered_search(
    spark: SparkSession, data_dir: str, condition: str = RECENT_ARTICLES
) -> DataFrame:
    """Rank only the articles that satisfy a SQL predicate, using statistics from the full corpus."""
    articles = read_repartitioned(spark, data_dir, "articles").select(
        "id", "content", expr(condition).alias("eligible")
    )
    index, queries = prepare_search(articles, read_queries(spark, data_dir))
    return ranking.top_hits(
        index.with_postings(index.postings.filter("eligible")), queries
    )


def fielded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search titles and content with BM25F, using a 3x title boost."""
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    return search_bm25f(
        read_articles(spark, data_dir, "title"), queries, {"title": 3.0, "content": 1.0}
    )


def stemmed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with stemming so that singular and plural forms match."""
    return ranking.top_hits(
        *prepare_search(
            read_articles(spark, data_dir), read_queries(spark, data_dir), STEMMED
        )
    )


def unicode_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with the Unicode analyzer, which keeps numbers and all scripts and strips accents."""
    return ranking.top_hits(
        *prepare_search(
            read_articles(spark, data_dir), read_queries(spark, data_dir), UNICODE
        )
    )


def markup_aware_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the visible text after stripping templates, footnotes, comments and link syntax."""
    plain_text_articles = read_articles(spark, data_dir).withColumn(
        "content", markup.visible_text("content")
    )
    return ranking.top_hits(
        *prepare_search(plain_text_articles, read_queries(spark, data_dir))
    )


def point_in_time_search(
    spark: SparkSession, data_dir: str, days: Sequence[date] = PAST_DAYS
) -> DataFrame:
    """Run the saved queries against the corpus as of the start of each date in ``days``."""
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    feed = read_table(spark, data_dir, "page_edits")
    indexes = edits.indexes_as_of(
        read_articles(spark, data_dir), feed, days, STANDARD, queries
    )
    return union_all(
        ranking.top_hits(index, queries).selectExpr(f"DATE '{day}' AS as_of", "*")
        for day, index in indexes.items()
    )


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with pseudo-relevance feedback, adding the five highest-weighted terms from each query's top hits."""
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    return expansion.search_with_feedback(
        index_pages(read_articles(spark, data_dir)), queries
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the most matching articles for each saved query."""
    articles = read_articles(spark, data_dir).withColumn(
        "categories", markup.categories("content")
    )
    index, queries = prepare_search(articles, read_queries(spark, data_dir))
    return presentation.facet_counts(
        ranking.matching_pages(index, queries, keep=["categories"])
    )


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a 20-word snippet from each hit, with query terms highlighted in bold."""
    articles = read_articles(spark, data_dir)
    index, queries = prepare_search(articles, read_queries(spark, data_dir))
    return presentation.extract_snippets(
        ranking.top_hits(index, queries), articles, queries
    )


def collapsed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse hits to the top article per editor, so that one bot's similar pages can't dominate the results."""
    index, queries = prepare_search(
        read_articles(spark, data_dir, "editor_id"), read_queries(spark, data_dir)
    )
    return presentation.collapse_hits(
        ranking.match_scores(index, queries, keep=["editor_id"]), "editor_id"
    )


def diversify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 of each saved query's top 30 articles, balancing relevance and diversity."""
    articles = read_articles(spark, data_dir)
    candidates = ranking.top_hits(
        *prepare_search(articles, read_queries(spark, data_dir)), k=30
    )
    return presentation.diversify(candidates, articles)
