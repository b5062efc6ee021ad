"""Jobs that score a corpus against one query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagesift.functions.analysis import COMPAT, STANDARD
from pagesift.indexing import corpus_store
from pagesift.operators import corpus, scoring
from pagesift.operators.joins import filter_by_ids, union_all
from pagesift.operators.ordering import top_k
from pagesift.sources.tables import (
    read_articles,
    read_documents,
    read_table,
    write_table,
)
from pagesift.workspace import run_concurrently, new_scratch_path

SCORE_QUERY = "Stone bridge, stone 1904 zzyzzq"
HITS_QUERY = "winter harbor ferry"
STORED_CORPUS_QUERY = "Stone bridge and the ferry"
TEXT_TABLE_QUERY = "tion ersh oian"
QUERY_TOKENS = ("river", "lantern", "zzyzzq")


def score_corpus(
    spark: SparkSession, data_dir: str, query: str = SCORE_QUERY
) -> DataFrame:
    """Score every article in ``compat`` mode, which adds a term's IDF to its term frequency weight."""
    return scoring.score(read_articles(spark, data_dir), query, COMPAT, unique_ids=True)


def score_corpus_standard(
    spark: SparkSession, data_dir: str, query: str = SCORE_QUERY
) -> DataFrame:
    """Score matching articles in ``standard`` mode, which multiplies a term's IDF by its term frequency weight."""
    return scoring.score(
        read_articles(spark, data_dir), query, STANDARD, unique_ids=True
    )


def score_token_table(
    spark: SparkSession,
    data_dir: str,
    tokens: Sequence[str] = QUERY_TOKENS,
    output: str | None = None,
) -> DataFrame:
    """Score a pre-tokenized corpus without further analysis. Rows with a null id are quarantined in ``output``."""
    token_table = corpus.as_token_table(read_table(spark, data_dir, "token_lists"))
    scores, _ = run_concurrently(
        spark,
        lambda: scoring.score_tokens(token_table.filter("id IS NOT NULL"), tokens),
        lambda: write_table(token_table.filter("id IS NULL"), output),
    )
    return scores


def search_text_table(
    spark: SparkSession, data_dir: str, query: str = TEXT_TABLE_QUERY
) -> DataFrame:
    """Search a table of ids and texts and return the top 10 rows for each scoring mode."""
    scores_by_mode = scoring.score_both_modes(
        read_documents(spark, data_dir), query, unique_ids=True
    )
    hits = union_all(
        top_k(df, 10).select(lit(mode).alias("mode"), "*")
        for mode, df in scores_by_mode.items()
    )
    return hits.withColumnRenamed("id", "doc_id")


def scored_hits(
    spark: SparkSession, data_dir: str, query: str = HITS_QUERY
) -> DataFrame:
    """Return the top 10 articles with rank, score, title and text for display."""
    hits = scoring.search(read_articles(spark, data_dir), query, unique_ids=True)
    return scoring.join_pages(
        hits, read_table(spark, data_dir, "articles").select("id", "title", "content")
    )


def hit_documents(
    spark: SparkSession,
    data_dir: str,
    query: str = HITS_QUERY,
    output: str | None = None,
) -> DataFrame:
    """Export the full records of the top 10 articles, without scores, for downstream jobs."""
    hits = scoring.search(read_articles(spark, data_dir), query, unique_ids=True)
    return write_table(
        filter_by_ids(read_table(spark, data_dir, "articles"), hits), output
    )


def search_stored_corpus(
    spark: SparkSession,
    data_dir: str,
    query: str = STORED_CORPUS_QUERY,
    output: str | None = None,
) -> DataFrame:
    """Write the articles and their tokens as JSON Lines, then run a query using only the stored data."""
    store = corpus_store.CorpusStore(spark, output or new_scratch_path(spark, "corpus"))
    store.store(read_articles(spark, data_dir, "title"))
    hits = store.search(query)
    return hits.join(store.read(corpus_store.TOP_PAGES), "id").select(
        "rank", "id", "score", "title"
    )
