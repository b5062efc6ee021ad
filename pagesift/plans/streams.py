"""Jobs that backfill the streaming jobs from the stored feeds and return their final state.

Each feed is replayed in multiple batches, and the stream is stopped and restarted in between.
"""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.analysis import STANDARD
from pagesift.indexing import live_corpus
from pagesift.indexing.live_corpus import LiveCorpus
from pagesift.indexing.stored_index import build_index
from pagesift.operators.queries import QuerySet
from pagesift.sources.dump_folders import original_path
from pagesift.sources.tables import read_articles, read_queries, read_table
from pagesift.streaming.pages import DumpIngest, PageEditConsumer, QueryAlerts
from pagesift.streaming.replay import replay_dump_files, replay_events
from pagesift.streaming.searches import SearchAnswers, SearchSessions, TrendingTerms
from pagesift.workspace import new_scratch_path


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, folder: str = "input", output: str | None = None
) -> DataFrame:
    """Watch a dump folder and append each new file's pages and tokens to the stored corpus."""
    root = output or new_scratch_path(spark, "dump-stream")
    dump_files = read_table(spark, data_dir, "dump_files")
    job = replay_dump_files(
        dump_files, lambda: DumpIngest(spark, root, f"{root}/inbox", folder)
    )
    return job.pages().select(
        original_path("file_path").alias("file_path"), "id", "title", "words_clean"
    )


def _replay_page_edits(
    spark: SparkSession, data_dir: str, output: str | None, part: str
) -> LiveCorpus:
    root = output or new_scratch_path(spark, "edit-stream")
    LiveCorpus.open_or_create(read_table(spark, data_dir, "articles"), root, [part])
    return replay_events(
        read_table(spark, data_dir, "page_edits"), lambda: PageEditConsumer(spark, root)
    ).corpus


def stream_page_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert documents and tokens from the edit stream and return the latest state of each edited page."""
    corpus = _replay_page_edits(spark, data_dir, output, live_corpus.DOCUMENTS)
    edited_pages = (
        corpus.versions()
        .filter("rev_id IS NOT NULL")
        .join(corpus.documents(), ["id", "rev_id"], "left")
    )
    return edited_pages.selectExpr(
        "id AS page_id", "rev_id", "deleted", "title", "words_clean"
    )


def stream_term_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each term's frequencies and IDF from the edit stream."""
    return _replay_page_edits(
        spark, data_dir, output, live_corpus.STATISTICS
    ).vocabulary()


def stream_query_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming page version that contains all terms of a saved query."""
    root = output or new_scratch_path(spark, "alerts")
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    return replay_events(
        read_table(spark, data_dir, "page_edits"),
        lambda: QueryAlerts(spark, root, queries),
    ).alerts()


def stream_search_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a stored index once and use it to serve the stream of search requests."""
    root = output or new_scratch_path(spark, "answers")
    index = build_index(read_articles(spark, data_dir, "title"), f"{root}/index")
    return replay_events(
        read_table(spark, data_dir, "search_log"),
        lambda: SearchAnswers(spark, root, index),
    ).answers()


def stream_trending_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect terms whose search count has at least tripled day over day."""
    root = output or new_scratch_path(spark, "trends")
    return replay_events(
        read_table(spark, data_dir, "search_log"), lambda: TrendingTerms(spark, root)
    ).trending()


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the search stream by user and flag sessions whose last search opened no page."""
    root = output or new_scratch_path(spark, "sessions")
    return replay_events(
        read_table(spark, data_dir, "search_log"), lambda: SearchSessions(spark, root)
    ).sessions()
