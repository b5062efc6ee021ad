"""A stored corpus updated incrementally from an edit feed, at a cost that depends only on the edits.

Batch 0 is the immutable snapshot. Each later batch contains the new versions of the changed pages
and the resulting statistics deltas. Batches are merged on read by taking each page from its latest
batch and summing the statistics; ``compact`` merges all batches into a new snapshot.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnull,
    lag,
    lit,
    size,
    struct,
    when,
)

from pagesift.functions import analysis, arrays, bm25
from pagesift.operators import corpus
from pagesift.operators.edits import get_latest_edits
from pagesift.operators.index import Index
from pagesift.operators.joins import lookup_join, filter_by_ids
from pagesift.sources import files
from pagesift.sources.batches import BatchTables
from pagesift.workspace import checkpoint, temporary_checkpoints

DOCUMENTS = "documents"
POSTINGS = "postings"
STATISTICS = "term_stats"
_RETIRED = "_retired"

# The token table also tracks each page's version. Deleted pages remain as tombstones (null words_clean)
# so that an older, late-arriving edit cannot restore them.
_SCHEMAS = {
    "tokens": "id bigint, edited_at timestamp_ntz, rev_id bigint, words_clean array<string>",
    DOCUMENTS: "id bigint, title string, content string, rev_id bigint, dl int",
    POSTINGS: "term string, id bigint, tf bigint, dl int",
    STATISTICS: "term string, df bigint, cf bigint",
    "corpus_stats": "n_docs bigint, total_len bigint",
}


class LiveCorpus:
    """An incremental corpus under ``root``. Tokens are always stored; postings and statistics are based on terms."""

    def __init__(self, spark: SparkSession, root: str):
        self._tables = BatchTables(spark, root, _SCHEMAS)
        if not self._tables.is_finished(0):
            raise FileNotFoundError(
                f"There is no corpus at {root}; store one with LiveCorpus.open_or_create"
            )
        self._parts = set(files.names(spark, root))
        self._check_in_use()

    def _check_in_use(self) -> None:
        if files.exists(self._tables.spark, f"{self._tables.root}/{_RETIRED}"):
            raise FileNotFoundError(
                f"The corpus at {self._tables.root} was folded into a later snapshot"
            )

    @classmethod
    def open_or_create(
        cls,
        pages: DataFrame,
        root: str,
        table_names: Collection[str] = (DOCUMENTS, POSTINGS, STATISTICS),
    ) -> "LiveCorpus":
        """Open the corpus under ``root``, or create it from ``pages`` with the optional tables in ``table_names``."""
        tables = BatchTables(pages.sparkSession, root, _SCHEMAS)
        if not tables.is_finished(0):
            # Sort the snapshot by id so later batches can look up the pages they replace without a full scan.
            sorted_pages = (
                pages.select("id", "title", "content")
                .repartitionByRange("id")
                .sortWithinPartitions("id")
            )
            null_cols = {
                "edited_at": "timestamp_ntz",
                "rev_id": "bigint",
                "replaced": "array<string>",
            }
            snapshot = corpus.analyze(sorted_pages).withColumns(
                {name: lit(None).cast(dtype) for name, dtype in null_cols.items()}
            )
            pending_tables = _build_batch_tables(
                snapshot.withColumn("batch", lit(0)), table_names
            )
            if POSTINGS in table_names and STATISTICS in table_names:
                # No pages have been replaced yet, so derive statistics from the staged postings to avoid recounting.
                del pending_tables[STATISTICS]
                tables.stage([0], **pending_tables)
                pending_tables = {
                    STATISTICS: corpus.term_statistics(tables.staged(POSTINGS, 0))
                }
            tables.append(0, **pending_tables)
        return cls(pages.sparkSession, root)

    def apply(self, edits: DataFrame, batch_by: Column | None = None) -> None:
        """Merge the edits that are newer than their page's stored version. Only those edits are analyzed.

        Writes a single batch, or one per value of ``batch_by`` (e.g. a date) in ascending order.
        Multiple batches are stored as if applied sequentially, but the snapshot is scanned only once.
        The merge is idempotent, and the result is independent of batch boundaries and order.
        """
        self._check_in_use()
        first_batch = self._tables.n_finished()
        if batch_by is None:
            batches = [first_batch]
            batch_id = lit(first_batch)
        else:
            keys = sorted(key for (key,) in edits.select(batch_by).distinct().collect())
            if not keys:
                return
            batches = range(first_batch, first_batch + len(keys))
            batch_id = array_position(lit(keys), batch_by) + (first_batch - 1)

        # Deduplicate to the latest edit per page and batch.
        incoming = checkpoint(
            get_latest_edits(edits.withColumn("batch", batch_id.cast("long")), "batch")
        )
        history = incoming.unionByName(
            filter_by_ids(self._tables.read("tokens"), incoming),
            allowMissingColumns=True,
        )
        window = Window.partitionBy("id").orderBy("batch")
        version = struct("edited_at", "rev_id")
        max_prior_version = F.max(version).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        accepted = history.withColumn("outdated", version <= max_prior_version).filter(
            "outdated IS NOT TRUE"
        )
        words = when(expr("NOT deleted"), analysis.tokens("content")).otherwise(
            col("words_clean")
        )
        changes = accepted.withColumn("words_clean", words).withColumn(
            "replaced", lag("words_clean").over(window)
        )

        self._tables.stage(
            batches,
            **_build_batch_tables(
                changes.filter(f"batch >= {first_batch}"), self._parts
            ),
        )
        self._tables.record(batches)

    def _current(self, table: str) -> DataFrame:
        """Return the rows of a per-page table that have not been superseded by a later batch."""
        return self._current_tables([table])[table]

    def _current_tables(self, table_names: Collection[str]) -> dict[str, DataFrame]:
        """Return the current rows of several tables, computing the set of edited pages only once."""
        tables = {name: self._read(name) for name in table_names}
        if self._tables.n_finished() == 1:
            return {
                name: df.select("id", *df.drop("id", "batch").columns)
                for name, df in tables.items()
            }

        changes = self._tables.read("tokens").filter("batch > 0")
        edited_pages = changes.groupBy("id").agg(F.max("batch").alias("last_batch"))
        if len(tables) > 1:
            edited_pages = checkpoint(edited_pages)
            n_edited = edited_pages.count()
        else:
            # The row count in the Parquet metadata gives an upper bound without computing the aggregate twice.
            n_edited = changes.count()

        def filter_current(df: DataFrame) -> DataFrame:
            df = lookup_join(df, edited_pages, "id", "left", table_bytes=24 * n_edited)
            return df.filter("batch = coalesce(last_batch, 0)").drop(
                "batch", "last_batch"
            )

        return {name: filter_current(df) for name, df in tables.items()}

    def _read(self, table: str) -> DataFrame:
        if table not in self._parts:
            raise ValueError(
                f"The corpus at {self._tables.root} was created without {table}"
            )
        return self._tables.read(table)

    def versions(self) -> DataFrame:
        """Return ``id, edited_at, rev_id, words_clean, deleted`` for every page, including deleted ones.

        ``edited_at`` and ``rev_id`` are null for unedited pages.
        """
        return self._current("tokens").withColumn("deleted", isnull("words_clean"))

    def tokens(self) -> DataFrame:
        """Return the current version and tokens of each non-deleted page."""
        return self._current("tokens").filter("words_clean IS NOT NULL")

    def documents(self) -> DataFrame:
        """Return ``id, title, content`` for non-deleted pages, with their latest ``rev_id`` and token count ``dl``."""
        return self._current(DOCUMENTS)

    def term_stats(self) -> DataFrame:
        """Return ``term, df, cf`` for terms that occur in at least one current page."""
        totals = (
            self._read(STATISTICS)
            .groupBy("term")
            .agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
        )
        return totals.filter("df > 0")

    def corpus_stats(self) -> DataFrame:
        """Return a single row with the page count ``n_docs`` and total term count ``total_len``."""
        return (
            self._read("corpus_stats")
            .selectExpr("sum(n_docs) AS n_docs", "sum(total_len) AS total_len")
            .fillna(0)
        )

    def vocabulary(self) -> DataFrame:
        """Return ``term_stats`` with an added ``idf`` column."""
        return self.term_stats().withColumn(
            "idf", bm25.idf(self.corpus_stats().first().n_docs)
        )

    def index(self) -> Index:
        """Return the current state as an ``Index`` for the ranking functions."""
        lengths = self.tokens().select(
            "id", size(analysis.tokens_to_terms("words_clean")).alias("dl")
        )
        n_docs, total_len = self.corpus_stats().first()
        return Index(
            analysis.STANDARD,
            lengths,
            self._current(POSTINGS),
            self.term_stats(),
            n_docs,
            total_len,
        )

    def term_changes(self) -> DataFrame:
        """Return ``term, df_before, df_after, cf_before, cf_after`` where the counts differ from the snapshot."""
        agg_exprs = [
            expr(
                f"coalesce(sum({column}) FILTER (WHERE {batch_filter}), 0) AS {column}_{suffix}"
            )
            for column in ("df", "cf")
            for suffix, batch_filter in (("before", "batch = 0"), ("after", "true"))
        ]
        return (
            self._read(STATISTICS)
            .groupBy("term")
            .agg(*agg_exprs)
            .filter("df_before != df_after OR cf_before != cf_after")
        )

    def compact(self, root: str) -> "LiveCorpus":
        """Write the current state, including tombstones, to a new folder as a single batch."""
        target = BatchTables(self._tables.spark, root, _SCHEMAS)
        if target.is_finished(0):
            raise FileExistsError(f"There is already a corpus at {root}")
        stats_readers = {STATISTICS: self.term_stats, "corpus_stats": self.corpus_stats}
        table_names = self._parts.intersection(_SCHEMAS)
        stats_tables = {
            name: stats_readers[name]()
            for name in table_names.intersection(stats_readers)
        }
        with temporary_checkpoints():
            target.append(
                0,
                **stats_tables,
                **self._current_tables(table_names.difference(stats_readers)),
            )
        return LiveCorpus(self._tables.spark, root)


@dataclass(frozen=True)
class SnapshotStore:
    """A live corpus under ``root`` that is periodically compacted into ``snapshot=1``, ``snapshot=2`` and so on."""

    spark: SparkSession
    root: str

    def _folder(self, snapshot_id: int) -> str:
        return f"{self.root}/snapshot={snapshot_id}"

    def _is_complete(self, snapshot_id: int) -> bool:
        return BatchTables(self.spark, self._folder(snapshot_id), _SCHEMAS).is_finished(
            0
        )

    def start(self, pages: DataFrame) -> None:
        """Store ``pages`` as snapshot 0, unless that snapshot is already complete."""
        if not self._is_complete(0):
            LiveCorpus.open_or_create(pages, self._folder(0))

    def latest(self) -> int:
        """Return the id of the latest complete snapshot, ignoring any that is still being written."""
        return next(
            snapshot_id
            for snapshot_id in count()
            if not self._is_complete(snapshot_id + 1)
        )

    def current(self) -> LiveCorpus:
        """Open the latest snapshot and its batches for searching and applying edits."""
        return LiveCorpus(self.spark, self._folder(self.latest()))

    def fold(self, snapshot_id: int) -> None:
        """Compact the previous snapshot and its batches into ``snapshot_id``, then mark them as retired.

        Pages are not reanalyzed. Rerunning a successful compaction is a no-op.
        """
        if not self._is_complete(snapshot_id):
            LiveCorpus(self.spark, self._folder(snapshot_id - 1)).compact(
                self._folder(snapshot_id)
            )
        files.touch(self.spark, f"{self._folder(snapshot_id - 1)}/{_RETIRED}")


def _build_batch_tables(
    changes: DataFrame, table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Build the batch tables from page changes, with new tokens in ``words_clean`` and old tokens in ``replaced``."""
    changes = checkpoint(
        changes if DOCUMENTS in table_names else changes.drop("title", "content")
    )
    upserts = changes.filter("words_clean IS NOT NULL")
    tables = {
        "tokens": changes.select("batch", "id", "edited_at", "rev_id", "words_clean")
    }
    if DOCUMENTS in table_names:
        tables[DOCUMENTS] = upserts.selectExpr(
            "batch", "id", "title", "content", "rev_id", "size(words_clean) AS dl"
        )
    if POSTINGS in table_names:
        terms = upserts.withColumn(
            "words_clean", analysis.tokens_to_terms("words_clean")
        )
        tables[POSTINGS] = corpus.postings(terms, "batch").sortWithinPartitions("term")
    if STATISTICS in table_names:
        deltas = changes.selectExpr(
            "batch", "explode(map(1, words_clean, -1, replaced)) AS (sign, words)"
        )
        deltas = deltas.filter("words IS NOT NULL").withColumn(
            "words", analysis.tokens_to_terms("words")
        )
        counts = corpus.explode_term_counts(
            deltas, arrays.term_counts("words"), "batch", "sign"
        ).groupBy("batch", "term")
        counts = counts.agg(expr("sum(sign) AS df"), expr("sum(sign * tf) AS cf"))
        tables[STATISTICS] = counts.filter("df != 0 OR cf != 0")
        tables["corpus_stats"] = deltas.groupBy("batch").agg(
            expr("sum(sign) AS n_docs"), expr("sum(sign * size(words)) AS total_len")
        )
    return tables
