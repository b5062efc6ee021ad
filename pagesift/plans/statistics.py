"""Jobs that tokenize the corpus and compute corpus statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions import analysis
from pagesift.functions.analysis import COMPAT, STANDARD
from pagesift.operators import corpus, expansion, matching, positions, scoring
from pagesift.operators.index import index_pages, prepare_search
from pagesift.operators.queries import analyze_query
from pagesift.sources.tables import read_articles, read_queries, read_table

KEYWORDS = ("river", "lantern", "observatory", "zzyzzq")
MATRIX_QUERY = "Stone bridge, stone 1904 zzyzzq"


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's cleaned ``text`` and its ``words`` before stop word removal."""
    articles = read_articles(spark, data_dir)
    return articles.select(
        "id",
        analysis.clean("content").alias("text"),
        analysis.words("content").alias("words"),
    )


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's tokens (``words_clean``) and ``terms``."""
    token_table = corpus.analyze(read_articles(spark, data_dir))
    return token_table.select(
        "id", "words_clean", analysis.tokens_to_terms("words_clean").alias("terms")
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens, terms and distinct terms in each article."""
    return corpus.lengths(corpus.analyze(read_articles(spark, data_dir)))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article count, total and mean length, and vocabulary size in both modes."""
    return corpus.summarize_corpus(corpus.analyze(read_articles(spark, data_dir)))


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency, collection frequency and smoothed IDF of every token."""
    return corpus.vocabulary(
        corpus.analyze(read_articles(spark, data_dir))
    ).withColumnRenamed("term", "token")


def query_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``compat`` IDF and its input counts for each distinct token of each saved query."""
    index, queries = prepare_search(
        read_articles(spark, data_dir), read_queries(spark, data_dir), COMPAT
    )
    return matching.compute_term_weights(index, queries).selectExpr(
        "query_id", "term AS token", "qtf", "m", "df", "idf"
    )


def query_term_matrix(
    spark: SparkSession, data_dir: str, query: str = MATRIX_QUERY
) -> DataFrame:
    """Return the term frequency of each query token in every article, including zeros."""
    return scoring.term_matrix(
        corpus.analyze(read_articles(spark, data_dir)), analyze_query(spark, query)
    )


def keyword_counts(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count keyword occurrences per id in the pre-tokenized corpus, with one column per keyword."""
    token_table = corpus.as_token_table(read_table(spark, data_dir, "token_lists"))
    return corpus.keyword_counts(token_table.filter("id IS NOT NULL"), keywords)


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms of each article by TF-IDF."""
    return expansion.extract_keywords(index_pages(read_articles(spark, data_dir)))


def phrase_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations (bigrams far more frequent than chance) to suggest and index as phrases."""
    return positions.find_collocations(
        corpus.analyze(read_articles(spark, data_dir), STANDARD)
    )
