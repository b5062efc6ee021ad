"""Read the Parquet input tables for the jobs in ``pagesift.plans``, and write result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, spark_partition_id

from pagesift.sources import files
from pagesift.workspace import checkpoint, new_scratch_path

SCHEMAS = {
    "articles": "id bigint, title string, content string, ns int, editor_id bigint, revised_at timestamp_ntz",
    "benchmark": "item_id bigint, text string",
    "documents": "doc_id bigint, text string",
    "dump_files": "file_path string, folder string, arrived_at timestamp_ntz, body string",
    "judgments": "query_id bigint, page_id bigint, assessor_id bigint, grade int",
    "page_edits": (
        "rev_id bigint, page_id bigint, edit_kind string, title string, content string, "
        "edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "saved_queries": "id bigint, content string",
    "search_log": (
        "search_id bigint, user_id bigint, content string, opened_id bigint, "
        "searched_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "token_lists": "id bigint, words_clean array<string>",
}

# Thresholds in Parquet bytes per core: the minimum that justifies a task, Spark's own minimum split size,
# and the maximum that is shuffled solely to increase parallelism.
_MIN_BYTES_PER_TASK = 2**17
_SPLIT_BYTES_PER_TASK = 2**22
_MAX_BYTES_PER_TASK = 2**27


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with ``schema``, or the table's default schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table for text parsing or analysis, repartitioning it if needed.

    Processing text costs far more than reading it, so a small table with too few row groups to use
    the available cores is repartitioned. A large table is never shuffled.
    """
    df = read_table(spark, data_dir, name, schema)
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = files.size(spark, f"{data_dir}/{name}.parquet")
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    if n_partitions < 2 or n_bytes > n_cores * _MAX_BYTES_PER_TASK:
        return df
    if (
        n_bytes > n_cores * _SPLIT_BYTES_PER_TASK
        and 4 * df.select(spark_partition_id()).distinct().count() >= 3 * n_cores
    ):
        return df
    return df.repartition(n_partitions)


def read_articles(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the ``id``, ``content`` and any ``extra_columns`` of all articles."""
    return read_repartitioned(spark, data_dir, "articles").select(
        "id", "content", *extra_columns
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain text table ``documents`` as ``id`` and ``content``."""
    return read_repartitioned(spark, data_dir, "documents").selectExpr(
        "doc_id AS id", "text AS content"
    )


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``id`` and ``content`` of all saved queries."""
    return read_table(spark, data_dir, "saved_queries")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def write_table(
    df: DataFrame, path: str | None = None, *partition_columns: str
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting ``path`` or using a new scratch path, and read it back."""
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.option("partitionOverwriteMode", "STATIC").parquet(
        path, "overwrite", list(partition_columns) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(df: DataFrame, path: str | None, *sort_columns: str) -> DataFrame:
    """Write ``df`` with ``write_table`` as evenly sized files, globally sorted by ``sort_columns``."""
    # Checkpoint because range partitioning reads its input twice, the first time to sample it.
    return write_table(
        checkpoint(df)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns),
        path,
    )
