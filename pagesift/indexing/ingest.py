"""Ingest dump records into a document store, quarantine invalid records and audit data quality."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_if, expr, sha2, size

from pagesift.operators import corpus
from pagesift.operators.joins import union_all
from pagesift.sources import dumps
from pagesift.sources.dump_folders import read_dump_folder
from pagesift.sources.tables import write_table
from pagesift.sources.xml_exports import read_xml_export
from pagesift.workspace import cached, checkpoint, run_concurrently

_log = logging.getLogger(__name__)


def store_pages(records: DataFrame, root: str, *extra_cols: str) -> DataFrame:
    """Overwrite the store at ``<root>/pages`` and return its valid documents.

    The ``part=documents`` and ``part=quarantine`` partitions are written in a single pass. Every row
    records its source ``file_path`` and ``entry``.
    """
    routed = records.filter(f"NOT problem <=> '{dumps.NO_PAGES}'")
    routed = routed.withColumn(
        "part", expr("if(problem IS NULL, 'documents', 'quarantine')")
    )
    stored = write_table(routed, f"{root}/pages", "part")
    return stored.filter("part = 'documents'").select(
        *extra_cols, "id", "title", "content"
    )


def store_corpus(records: DataFrame, root: str, *extra_cols: str) -> DataFrame:
    """Run ``store_pages``, overwrite ``<root>/tokens`` and return the pages with their token count ``dl``."""
    analyzed = corpus.analyze(store_pages(records, root, *extra_cols))
    write_table(analyzed.select("id", "words_clean"), f"{root}/tokens")
    return analyzed.withColumn("dl", size("words_clean")).drop("words_clean")


def store_dump_folders(
    spark: SparkSession, dump_root: str, folders: Sequence[str], root: str
) -> DataFrame:
    """Run ``store_corpus`` on JSON dump folders. Compression and encoding may vary and are recorded per page."""
    dump_files = union_all(
        read_dump_folder(spark, dump_root, folder) for folder in folders
    )
    with cached(dumps.parse_json_dumps(dump_files)) as records:
        log_file_counts(records)
        return store_corpus(records, root, "file_path", "compression", "encoding")


def store_xml_export(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Run ``store_corpus`` on an XML export file of any size."""
    return store_corpus(read_xml_export(spark, path), root)


def log_file_counts(records: DataFrame) -> Row:
    """Log and return ``dumps.file_counts``, using warning level if any file was unreadable."""
    counts = dumps.file_counts(records).first()
    level = logging.WARNING if counts.n_bad_files else logging.INFO
    _log.log(
        level,
        "Read %d dump files (%d bad) with %d pages",
        counts.n_files,
        counts.n_bad_files,
        counts.n_pages,
    )
    return counts


def store_latest_pages(records: DataFrame, root: str) -> DataFrame:
    """Store all versions with ``store_pages`` and write the latest version of each id to ``<root>/documents``.

    Ids are validated before the existing documents table is overwritten.
    """
    latest_pages = checkpoint(
        dumps.get_latest_versions(store_pages(records, root, "arrived_at", "file_path"))
    )
    corpus.validate_ids(latest_pages)
    return write_table(
        latest_pages.select("id", "title", "content", "file_path", "n_versions"),
        f"{root}/documents",
    )


def audit(records: DataFrame, root: str) -> DataFrame:
    """Count each folder's defects, and list them in ``<root>/bad_files`` and ``<root>/repeated_ids``."""
    # A content hash is enough to distinguish versions and is much smaller than the text.
    records = checkpoint(records.withColumn("content", sha2("content", 256)))
    bad_files = records.filter(f"problem = '{dumps.UNREADABLE_FILE}'").select(
        "folder", "file_path"
    )
    duplicate_ids, _ = run_concurrently(
        records.sparkSession,
        lambda: write_table(
            dumps.repeated_ids(records, "folder"), f"{root}/repeated_ids"
        ),
        lambda: write_table(bad_files, f"{root}/bad_files"),
    )
    duplicate_counts = duplicate_ids.groupBy("folder").agg(
        count("*").alias("n_repeated_ids"),
        count_if("conflicting").alias("n_conflicting_ids"),
    )
    return (
        dumps.file_counts(records, "folder")
        .join(duplicate_counts, "folder", "left")
        .fillna(0)
    )
