"""Approximate jobs that trade a bounded amount of accuracy for a much lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from pagesift.functions import clock
from pagesift.functions.analysis import STANDARD
from pagesift.learning.related import find_related_pages
from pagesift.operators import corpus, ranking, search_log, sketches
from pagesift.operators.index import index_pages, prepare_search
from pagesift.sources.tables import read_articles, read_queries, read_table

PERCENTS = (10, 25, 50, 75, 90, 99)


def approx_top_hits(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Return ten hits per saved query with exact scores, pruning articles that could gain less than ``tolerance``."""
    index, queries = prepare_search(
        read_articles(spark, data_dir), read_queries(spark, data_dir)
    )
    return ranking.top_matches(index, queries, tolerance=tolerance)


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count ("about N results") for every logged query."""
    normalized_queries = search_log.normal_forms(
        read_table(spark, data_dir, "search_log")
    )
    return sketches.estimate_matches(
        normalized_queries, corpus.analyze(read_articles(spark, data_dir), STANDARD)
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per revision month and cumulatively, to size an index."""
    token_table = corpus.analyze(read_articles(spark, data_dir, "revised_at"), STANDARD)
    by_month = token_table.withColumn(
        "month", trunc(clock.calendar_date("revised_at"), "month")
    )
    growth = sketches.vocabulary_growth(by_month, "month")
    return growth.toDF("month_start", "n_articles", "month_terms", "total_terms")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens with at least 0.2% of all occurrences, as candidates for additional stop words."""
    return sketches.frequent_tokens(corpus.analyze(read_articles(spark, data_dir)))


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of article length per namespace, to see how much length normalization matters."""
    token_table = corpus.analyze(read_articles(spark, data_dir, "ns"))
    return sketches.length_quantiles(token_table, "ns", percents).withColumnRenamed(
        "n_pages", "n_articles"
    )


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a "see also" list of up to five similar articles for every article."""
    return find_related_pages(index_pages(read_articles(spark, data_dir)))
