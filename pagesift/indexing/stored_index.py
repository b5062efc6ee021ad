"""Inverted index stored as five Parquet tables, laid out to minimize the data scanned per query.

* ``documents`` is sorted by id, so fetching a few hits skips nearly all row groups.
* ``tokens`` holds each page's tokens and document length.
* ``postings`` and ``term_stats`` are partitioned by term hash bucket, with files sorted by term.
  Queries read only the partitions for their terms. A small index has one bucket and is unpartitioned.
* ``corpus_stats`` has one row. It is written last and marks the index as complete.
"""

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from pagesift import settings
from pagesift.functions import analysis, arrays
from pagesift.functions.bm25 import Bm25
from pagesift.operators import corpus
from pagesift.operators.index import Index
from pagesift.operators.scoring import search_index, join_pages
from pagesift.sources import files
from pagesift.sources.tables import empty_table, write_table
from pagesift.workspace import run_concurrently

_SCHEMAS = {
    "documents": "id bigint, title string, content string",
    "tokens": "id bigint, words_clean array<string>, dl int",
    "postings": "term string, id bigint, tf bigint, dl int, bucket int",
    "term_stats": "term string, df bigint, cf bigint, bucket int",
    "corpus_stats": "mode string, n_docs bigint, total_len bigint, avgdl double, n_buckets int",
}
_TASKS_PER_BUCKET = 100
_MAX_BUCKETS = 4096


@dataclass(frozen=True, kw_only=True)
class StoredIndex(Index):
    """A persisted ``Index``, with ``documents`` for displaying hits and the ``tokens`` it was built from."""

    documents: DataFrame
    tokens: DataFrame
    n_buckets: int

    def _term_filter(self, terms: list[str]) -> str:
        buckets = sorted({zlib.crc32(term.encode()) % self.n_buckets for term in terms})
        return f"{arrays.sql_in('bucket', buckets)} AND {arrays.sql_in('term', terms)}"

    def search(self, query: str, k: int = 10, params: Bm25 = Bm25()) -> DataFrame:
        """Return the top ``k`` hits as ``rank, id, score, title, content``, using the index's analysis mode."""
        return join_pages(search_index(self, query, k, params), self.documents)


def _write_by_term(df: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Overwrite a table keyed by ``term``, and read it back with its ``bucket`` column."""
    bucketed = df.withColumn("bucket", expr(f"int(crc32(term) % {n_buckets})"))
    if n_buckets == 1:
        return write_table(bucketed.sortWithinPartitions("term"), path)
    # Rebalancing splits skewed buckets, including their frequent terms, into evenly sized files.
    return write_table(
        bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term"),
        path,
        "bucket",
    )


def build_index(
    pages: DataFrame, root: str, mode: str = analysis.STANDARD
) -> StoredIndex:
    """Index pages with ``id, title, content`` under ``root``, overwriting any existing index.

    Null or duplicate ids raise ``InvalidCorpusError`` before anything is written.
    """
    analyzed = corpus.analyze(pages, mode)
    corpus.validate_ids(pages)
    return write_index(analyzed, root, mode)


def write_index(
    pages: DataFrame, root: str, mode: str, postings: DataFrame | None = None
) -> StoredIndex:
    """Write the index for analyzed pages with unique ids, computing ``postings`` if not provided."""
    spark = pages.sparkSession
    corpus_stats_path = f"{root}/corpus_stats"
    if files.exists(spark, corpus_stats_path):
        # Mark the index as incomplete until every table is replaced, so readers don't load a mix of old and new tables.
        write_table(empty_table(spark, _SCHEMAS["corpus_stats"]), corpus_stats_path)

    def write_term_tables() -> DataFrame:
        token_table = write_table(
            pages.selectExpr("id", "words_clean", "size(words_clean) AS dl"),
            f"{root}/tokens",
        )
        n_docs, total_len = token_table.agg(
            count("*"), expr("coalesce(sum(dl), 0)")
        ).first()
        n_buckets = min(
            1
            + total_len // (_TASKS_PER_BUCKET * settings.get_max_rows_per_task(spark)),
            _MAX_BUCKETS,
        )
        source_postings = corpus.postings(token_table) if postings is None else postings
        stored_postings = _write_by_term(source_postings, f"{root}/postings", n_buckets)
        _write_by_term(
            corpus.term_statistics(stored_postings), f"{root}/term_stats", n_buckets
        )
        return spark.sql(
            f"""SELECT '{mode}' AS mode, {n_docs}L AS n_docs, {total_len}L AS total_len,
                try_divide({total_len}L, {n_docs}L) AS avgdl, {n_buckets} AS n_buckets"""
        )

    documents = (
        pages.select("id", "title", "content")
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    corpus_stats, _ = run_concurrently(
        spark, write_term_tables, lambda: write_table(documents, f"{root}/documents")
    )
    write_table(corpus_stats, corpus_stats_path)
    return load_index(spark, root)


def load_index(spark: SparkSession, root: str) -> StoredIndex:
    """Load the index under ``root``. Raises ``FileNotFoundError`` if no complete index exists there."""

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(_SCHEMAS[name]).parquet(f"{root}/{name}")

    corpus_stats = (
        read_table("corpus_stats").first()
        if files.exists(spark, f"{root}/corpus_stats")
        else None
    )
    if corpus_stats is None:
        raise FileNotFoundError(
            f"There is no finished index at {root}; run build_index first"
        )
    return StoredIndex(
        mode=corpus_stats.mode,
        pages=read_table("tokens").select("id", "dl"),
        postings=read_table("postings"),
        term_stats=read_table("term_stats"),
        n_docs=corpus_stats.n_docs,
        total_len=corpus_stats.total_len,
        documents=read_table("documents"),
        tokens=read_table("tokens"),
        n_buckets=corpus_stats.n_buckets,
    )
