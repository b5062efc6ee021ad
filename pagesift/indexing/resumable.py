"""Resumable corpus build that processes dump files in daily batches."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
)

from pagesift.operators import corpus
from pagesift.operators.joins import adaptive_join
from pagesift.sources import dumps, files
from pagesift.sources.batches import BatchTables
from pagesift.workspace import cached

_SCHEMAS = {
    "documents": "id bigint, title string, content string",
    "tokens": "id bigint, words_clean array<string>",
    "quarantine": dumps.QUARANTINE_SCHEMA,
    "receipts": "file_path string, batch_day date, unreadable boolean",
}
# Empty files read from a directory have no arrival timestamp, so default to the epoch date.
_BATCH_DAY_SQL = "coalesce(CAST(arrived_at AS DATE), DATE '1970-01-01') AS batch_day"


class ResumableBuild:
    """Build document and token tables under ``root`` incrementally, with one batch per arrival date.

    Each committed batch records its files in ``receipts`` so they are never reprocessed. Late-arriving
    files go into an additional batch for their date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._tables = BatchTables(spark, root, _SCHEMAS)

    def _unread(self, dump_files: DataFrame) -> DataFrame:
        processed_files = self._tables.read("receipts").select("file_path")
        return adaptive_join(
            dump_files, processed_files, "file_path", "left_anti"
        ).selectExpr("file_path", _BATCH_DAY_SQL, "body")

    def pending(self, dump_files: DataFrame) -> list[date]:
        """Return the dates with unprocessed files, oldest first."""
        return sorted(
            day
            for (day,) in self._unread(dump_files)
            .select("batch_day")
            .distinct()
            .collect()
        )

    def stage(self, dump_files: DataFrame, days: Sequence[date]) -> range:
        """Stage one batch per day, overwriting any incomplete attempt, and return the uncommitted batch ids."""
        first_batch_id = self._tables.n_finished()
        # A timestamp range predicate lets the scan skip other days; filtering on the derived date alone would not.
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (min(days), max(days) + timedelta(days=1))
        )
        batch_files = self._unread(
            dump_files.filter(
                col("arrived_at").between(start, end) | isnull("arrived_at")
            )
        )
        batch_files = batch_files.withColumn(
            "batch",
            array_position(lit(list(days)), col("batch_day")) + (first_batch_id - 1),
        )
        with cached(
            dumps.parse_json_dumps(batch_files.filter(col("batch") >= first_batch_id))
        ) as records:
            pages = dumps.select_valid_pages(records, "batch")
            receipt_exprs = [
                "batch",
                "file_path",
                "batch_day",
                f"problem <=> '{dumps.UNREADABLE_FILE}' AS unreadable",
            ]
            self._tables.stage(
                batch_ids := range(first_batch_id, first_batch_id + len(days)),
                tokens=corpus.analyze(pages).select("batch", "id", "words_clean"),
                documents=pages,
                quarantine=dumps.quarantine(records, "batch").hint("rebalance"),
                receipts=records.filter("entry = 0")
                .selectExpr(*receipt_exprs)
                .hint("rebalance"),
            )
        return batch_ids

    def run(
        self, dump_files: DataFrame, max_days: int | None = None, days_per_job: int = 7
    ) -> bool:
        """Process the pending days, up to ``max_days`` if set, and return whether the build is complete.

        Each group of ``days_per_job`` batches shares one input scan. An interruption loses at most one group.
        """
        pending_days = self.pending(dump_files)
        selected_days = pending_days[:max_days]
        for days in batched(selected_days, days_per_job):
            self._tables.record(self.stage(dump_files, days))
        if selected_days == pending_days:
            files.touch(self._tables.spark, self._searchable_marker())
        return selected_days == pending_days

    def _searchable_marker(self) -> str:
        # The path includes the batch count, so committing more batches invalidates the marker.
        return f"{self._tables.root}/_searchable/{self._tables.n_finished()}"

    def is_searchable(self) -> bool:
        """Return whether the build has been marked complete since the last batch was committed."""
        return files.exists(self._tables.spark, self._searchable_marker())

    def read(self, table: str) -> DataFrame:
        """Read the ``documents``, ``tokens`` or ``quarantine`` table of a completed build."""
        if not self.is_searchable():
            raise RuntimeError(
                f"The build at {self._tables.root} is not finished; run it again to resume"
            )
        return self._tables.read(table).drop("batch")

    def progress(self) -> DataFrame:
        """Return daily totals for the stored batches: ``batch_day, n_files, n_bad_files, n_pages, total_len``."""
        file_stats = self._tables.read("receipts").groupBy("batch", "batch_day")
        file_stats = file_stats.agg(
            count("*").alias("n_files"), count_if("unreadable").alias("n_bad_files")
        )
        page_stats = self._tables.read("tokens").groupBy("batch")
        page_stats = page_stats.agg(
            count("*").alias("n_pages"), F.sum(size("words_clean")).alias("total_len")
        )
        batch_stats = file_stats.join(page_stats, "batch", "left").fillna(0)
        return batch_stats.groupBy("batch_day").agg(
            *(F.sum(metric).alias(metric) for metric in batch_stats.columns[2:])
        )
