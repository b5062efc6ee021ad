"""Streaming jobs for pages: dump file ingestion, edit processing, and saved query alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pagesift.functions.analysis import STANDARD
from pagesift.indexing.live_corpus import LiveCorpus
from pagesift.operators import corpus
from pagesift.operators.index import count_words
from pagesift.operators.matching import MATCHES_PER_PAGE, match_terms
from pagesift.operators.queries import QuerySet
from pagesift.sources import dumps, files
from pagesift.sources.dump_folders import read_dump_folder_stream, with_empty_files
from pagesift.streaming.job import AppendingJob, StreamJob
from pagesift.workspace import cached, checkpoint


class DumpIngest(AppendingJob):
    """Appends the pages and tokens of each new JSON dump in ``<dump_root>/<folder>``, and quarantines bad input."""

    SCHEMAS = {
        "documents": "file_path string, entry int, id bigint, title string, content string",
        "tokens": "file_path string, entry int, id bigint, words_clean array<string>",
        "quarantine": dumps.QUARANTINE_SCHEMA,
    }

    def __init__(self, spark: SparkSession, root: str, dump_root: str, folder: str):
        super().__init__(spark, root)
        self.dump_root = dump_root
        self.folder = folder

    def stream(self, files_per_batch: int = 100_000) -> DataFrame:
        """Return this job's input stream of dump files."""
        return read_dump_folder_stream(
            self.spark, self.dump_root, self.folder, files_per_batch
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process the micro-batch, including empty files, which appear only in the file source's metadata log."""
        log_path = f"{self.offsets}/sources/0/{batch_id}"
        log_path = (
            log_path if files.exists(self.spark, log_path) else f"{log_path}.compact"
        )
        batch_files = (
            self.spark.read.schema("path string, batchId bigint")
            .json(log_path)
            .filter(col("batchId") == batch_id)
        )
        with cached(batch):
            super().process(
                with_empty_files(batch, batch_files.select("path"), self.folder),
                batch_id,
            )

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Parse the new files once for all three tables."""
        records = checkpoint(dumps.parse_json_dumps(batch.select("file_path", "body")))
        pages = dumps.select_valid_pages(records, "file_path", "entry")
        token_table = corpus.analyze(pages).drop("title", "content")
        return {
            "documents": pages,
            "tokens": token_table,
            "quarantine": dumps.quarantine(records),
        }

    def pages(self) -> DataFrame:
        """Return ``file_path, id, title, content, words_clean`` for every stored page."""
        joined = self.tables.read("documents").join(
            self.tables.read("tokens"), ["batch", "file_path", "entry", "id"]
        )
        return joined.drop("batch", "entry")


class PageEditConsumer(StreamJob):
    """Applies a stream of edits to the ``LiveCorpus`` under ``root`` and all the components it maintains."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.corpus = LiveCorpus(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the edits. This is idempotent because a replayed micro-batch has no edits newer than the corpus."""
        self.corpus.apply(batch)


class QueryAlerts(AppendingJob):
    """Emits an alert for each incoming page revision that contains all terms of one of the ``queries``."""

    SCHEMAS = {
        "alerts": "query_id bigint, rev_id bigint, page_id bigint, occurrences bigint, received_at timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, root: str, queries: QuerySet):
        super().__init__(spark, root)
        self.queries = queries

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Match edits that have no alert yet. A query fully matches if its matched terms' ``qtf`` sum to ``m``."""
        upserts = batch.filter("edit_kind != 'delete'").select(
            "rev_id", "page_id", "received_at", "content"
        )
        revisions = self.first_seen(upserts, "rev_id", "alerts").withColumnRenamed(
            "rev_id", "id"
        )
        term_counts = count_words(
            corpus.analyze(revisions, STANDARD), self.queries.vocabulary
        )
        postings = corpus.explode_term_counts(
            term_counts, "counts", "id", "page_id", "received_at"
        )
        matches = match_terms(
            postings,
            self.queries.terms,
            self.queries.n_bytes,
            revisions.count() * MATCHES_PER_PAGE,
        )
        matches = matches.groupBy(
            "query_id", col("id").alias("rev_id"), "page_id", "received_at"
        )
        matches = matches.agg(
            F.sum("tf").alias("occurrences"), expr("sum(qtf) = max(m) AS complete")
        )
        return {"alerts": matches.filter("complete").drop("complete")}

    def alerts(self) -> DataFrame:
        """Return ``query_id, rev_id, page_id`` and the total ``occurrences`` of the query's distinct terms."""
        return self.tables.read("alerts").drop("received_at", "batch")
