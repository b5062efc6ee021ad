"""Index each day's dumps as a separate segment, and merge the segments into one index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions import analysis, clock
from pagesift.indexing.stored_index import StoredIndex, write_index
from pagesift.operators import corpus
from pagesift.operators.joins import lookup_join, size_in_bytes
from pagesift.sources import dumps
from pagesift.workspace import checkpoint, run_concurrently

_PAGES_SCHEMA = "id bigint, title string, content string, words_clean array<string>, segment_day date"
_POSTINGS_SCHEMA = "term string, id bigint, tf bigint, dl int, segment_day date"


def write_segments(records: DataFrame, root: str) -> None:
    """Write one segment per arrival date in the dump records, keeping that day's latest version of each page.

    Partitions for other dates are preserved, so daily runs can add segments incrementally.
    """

    def overwrite_partitions(table_name: str, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
        writer.partitionBy("segment_day").parquet(f"{root}/{table_name}")

    versions = dumps.select_valid_pages(records, "arrived_at", "file_path")
    latest_versions = dumps.get_latest_versions(
        versions.withColumn("segment_day", clock.calendar_date("arrived_at")),
        "segment_day",
    )
    latest_versions = latest_versions.select(
        "id", "title", "content", "segment_day"
    ).hint("rebalance", "segment_day")
    pages = checkpoint(corpus.analyze(latest_versions, analysis.STANDARD))
    run_concurrently(
        records.sparkSession,
        lambda: overwrite_partitions("postings", corpus.postings(pages, "segment_day")),
        lambda: overwrite_partitions("pages", pages),
    )


def merge_segments(
    spark: SparkSession, segments_root: str, index_root: str
) -> StoredIndex:
    """Merge the stored segments into one index, keeping each page's version from its latest segment.

    Text is not reanalyzed. The latest version supersedes older ones even if it has no terms.
    """
    pages = spark.read.schema(_PAGES_SCHEMA).parquet(f"{segments_root}/pages")
    postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{segments_root}/postings")
    latest_keys = checkpoint(
        pages.groupBy("id").agg(F.max("segment_day").alias("segment_day"))
    )
    latest_keys_bytes = size_in_bytes(latest_keys)

    def filter_to_latest(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, latest_keys, ["id", "segment_day"], "left_semi", latest_keys_bytes
        )

    return write_index(
        filter_to_latest(pages),
        index_root,
        analysis.STANDARD,
        filter_to_latest(postings),
    )


def read_postings_with_segment_day(spark: SparkSession, index_root: str) -> DataFrame:
    """Read the postings of a merged index, including each posting's source ``segment_day``."""
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{index_root}/postings")
