"""Jobs that build and search a persisted article index and update it incrementally from the edit feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagesift.functions import clock
from pagesift.functions.analysis import STANDARD
from pagesift.functions.bm25 import Bm25
from pagesift.indexing import live_corpus, stored_index, verification
from pagesift.indexing.live_corpus import LiveCorpus, SnapshotStore
from pagesift.operators import corpus, edits, exports, positions, ranking
from pagesift.operators.index import index_pages
from pagesift.operators.joins import union_all
from pagesift.operators.queries import QuerySet
from pagesift.operators.scoring import join_pages
from pagesift.sources.tables import (
    read_articles,
    read_queries,
    read_table,
    write_sorted,
    write_table,
)
from pagesift.workspace import checkpoint, new_scratch_path

INDEX_QUERY = "orchard observatory, orchard ferry"
FOLD_DAY = date(2025, 3, 16)


def build_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inverted index and return its postings with each term's document frequency."""
    index = stored_index.build_index(
        read_articles(spark, data_dir, "title"),
        output or new_scratch_path(spark, "index"),
    )
    return index.weighted_postings().select("term", "id", "tf", "dl", "df")


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    query: str = INDEX_QUERY,
    k: int = 100,
    params: Bm25 = Bm25(k1=1.2, b=0.5),
    output: str | None = None,
) -> DataFrame:
    """Write, reload and search the index, applying ``k`` and the BM25 parameters at query time."""
    root = output or new_scratch_path(spark, "index")
    stored_index.build_index(read_articles(spark, data_dir, "title"), f"{root}/index")
    hits = stored_index.load_index(spark, f"{root}/index").search(query, k, params)
    return write_table(hits.select("rank", "id", "score", "title"), f"{root}/hits")


def verify_index(
    spark: SparkSession, data_dir: str, index_root: str | None = None
) -> DataFrame:
    """Count inconsistencies in the index at ``index_root``, or in a newly built article index if no path is given."""
    if index_root:
        return verification.verify(stored_index.load_index(spark, index_root))
    articles = read_articles(spark, data_dir, "title")
    return verification.verify(
        stored_index.build_index(articles, new_scratch_path(spark, "index"))
    )


def positional_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a positional index, partitioned by article and sorted by term within each file."""
    articles = corpus.repartition_by_word_count(
        read_table(spark, data_dir, "articles").select("id", "content")
    )
    postings = positions.build_positional_postings(corpus.analyze(articles, STANDARD))
    return write_table(postings.sortWithinPartitions("term", "id"), output)


def posting_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each term's postings as delta-encoded blocks of 128 with block-max scores, sorted by term."""
    return write_sorted(
        exports.build_posting_blocks(index_pages(read_articles(spark, data_dir))),
        output,
        "term",
        "block_no",
    )


def champion_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 20 highest-scoring articles per term as a small first tier of the index."""
    return write_table(
        exports.build_champion_lists(index_pages(read_articles(spark, data_dir))),
        output,
    )


def apply_page_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the articles, merge in the edit feed, and return each page with its latest edit and length."""
    articles = read_table(spark, data_dir, "articles")
    live = LiveCorpus.open_or_create(
        articles, output or new_scratch_path(spark, "live"), [live_corpus.DOCUMENTS]
    )
    live.apply(read_table(spark, data_dir, "page_edits"))
    return live.documents()


def refresh_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the articles, apply the edits in daily batches, and report the terms whose statistics changed."""
    articles = read_table(spark, data_dir, "articles")
    components = [live_corpus.POSTINGS, live_corpus.STATISTICS]
    live = LiveCorpus.open_or_create(
        articles, output or new_scratch_path(spark, "live"), components
    )
    live.apply(
        read_table(spark, data_dir, "page_edits"),
        batch_by=clock.calendar_date("received_at"),
    )
    return live.term_changes()


def compact_live_index(
    spark: SparkSession,
    data_dir: str,
    fold_day: date = FOLD_DAY,
    output: str | None = None,
) -> DataFrame:
    """Apply daily edit batches, compact the index before ``fold_day`` and at the end, and search both snapshots."""
    snapshots = SnapshotStore(spark, output or new_scratch_path(spark, "snapshots"))
    snapshots.start(read_table(spark, data_dir, "articles"))
    feed = read_table(spark, data_dir, "page_edits")
    queries = QuerySet.analyze(read_queries(spark, data_dir), STANDARD)
    is_before_cutoff = col("received_at") < lit(fold_day).cast("timestamp_ntz")
    results = []
    for snapshot_no, edit_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], snapshots.latest() + 1
    ):
        snapshots.current().apply(
            feed.filter(edit_filter), batch_by=clock.calendar_date("received_at")
        )
        snapshots.fold(snapshot_no)
        compacted = snapshots.current()
        index = compacted.index().for_queries(queries)
        index = index.with_postings(checkpoint(index.postings))
        hits = ranking.with_match_counts(
            ranking.top_hits(index, queries), ranking.matching_pages(index, queries)
        )
        hits = hits.select(lit(snapshot_no).alias("snapshot_no"), "*")
        results.append(
            checkpoint(join_pages(hits, compacted.documents().select("id", "rev_id")))
        )
    return union_all(results)


def stale_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that are missing, orphaned or stale in the article index as a result of the edit feed."""
    return edits.find_stale_pages(
        corpus.analyze(read_articles(spark, data_dir)),
        read_table(spark, data_dir, "page_edits"),
    )
