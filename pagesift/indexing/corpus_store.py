"""Store a corpus and its latest search results as JSON Lines folders for interoperability with other tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from pagesift.functions import analysis
from pagesift.functions.bm25 import Bm25
from pagesift.indexing.ingest import log_file_counts
from pagesift.operators import corpus
from pagesift.operators.joins import filter_by_ids
from pagesift.operators.ordering import top_k
from pagesift.operators.queries import analyze_query
from pagesift.operators.scoring import score_tokens
from pagesift.sources import dumps, files
from pagesift.workspace import cached, checkpoint, run_concurrently

# Folders under <root>/output and their schemas. Downstream consumers rely on these folder and field names.
DOCUMENTS = "idTitleTextDB"
TOKENS = "wikidb"
SCORES = "scores"
TOP_PAGES = "output"
QUARANTINE = "quarantine"
# Marker file, written when a build starts and truncated when it completes.
_BUILD_METADATA = "_build"
_SCHEMAS = {
    DOCUMENTS: "id bigint, title string, content string",
    TOKENS: "id bigint, words_clean array<string>",
    SCORES: "_1 bigint, _2 double",
    TOP_PAGES: "id bigint, title string, content string",
    QUARANTINE: dumps.QUARANTINE_SCHEMA,
}


@dataclass(frozen=True)
class CorpusStore:
    """A corpus stored under ``<root>/output``. Duplicate page ids are allowed, and their scores are summed."""

    spark: SparkSession
    root: str

    def path(self, folder: str) -> str:
        """Return the path of an output folder."""
        return f"{self.root.rstrip('/')}/output/{folder}"

    def read(self, folder: str) -> DataFrame:
        """Read an output folder, failing on malformed records instead of treating them as pages without text."""
        if not files.exists(self.spark, self.path(folder)):
            raise FileNotFoundError(
                f"Nothing is stored at {self.path(folder)}; run with preprocessing first"
            )
        return (
            self.spark.read.schema(_SCHEMAS[folder])
            .option("mode", "FAILFAST")
            .json(self.path(folder))
        )

    def _write(self, folder: str, df: DataFrame) -> None:
        df.write.mode("overwrite").json(self.path(folder))

    def store(self, pages: DataFrame) -> None:
        """Overwrite the corpus with ``pages`` (``id, title, content``) and their tokens."""
        files.touch(
            self.spark,
            self.path(_BUILD_METADATA),
            "A rebuild has started and not finished.\n",
        )
        run_concurrently(
            self.spark,
            lambda: self._write(
                TOKENS, corpus.analyze(pages).select("id", "words_clean")
            ),
            lambda: self._write(DOCUMENTS, pages.select("id", "title", "content")),
        )
        files.touch(self.spark, self.path(_BUILD_METADATA))

    def _check_finished(self) -> None:
        marker_path = self.path(_BUILD_METADATA)
        if files.exists(self.spark, marker_path) and files.size(
            self.spark, marker_path
        ):
            raise FileNotFoundError(
                f"The last build under {self.root} did not finish; run with preprocessing first"
            )

    def build(self, dump_files: DataFrame, partitions: int | None = 6) -> Row:
        """Rebuild the corpus from JSON dumps and return their ``dumps.file_counts``.

        Pages are repartitioned into ``partitions`` tasks and files to reduce skew from uneven dump
        sizes. Pass None to skip that shuffle. If all files are unreadable and a corpus already
        exists, it is preserved and ``InvalidCorpusError`` is raised.
        """
        if partitions is not None and partitions < 1:
            raise ValueError(
                f"The partition count must be at least 1, got {partitions}"
            )
        records = dumps.parse_json_dumps(dump_files.select("file_path", "body"))
        with cached(
            records.repartition(partitions) if partitions else records
        ) as records:
            counts = log_file_counts(records)
            if 0 < counts.n_files == counts.n_bad_files and files.exists(
                self.spark, self.path(TOKENS)
            ):
                raise corpus.InvalidCorpusError(
                    f"No dump file is readable, so the corpus under {self.root} is kept"
                )
            run_concurrently(
                self.spark,
                lambda: self.store(dumps.select_valid_pages(records)),
                lambda: self._write(QUARANTINE, dumps.quarantine(records)),
            )
        return counts

    def search(
        self,
        query: str,
        k: int = 10,
        mode: str = analysis.COMPAT,
        params: Bm25 = Bm25(),
    ) -> DataFrame:
        """Search the stored tokens, overwrite the saved scores and top pages, and return ``rank, id, score``."""
        if mode not in (analysis.COMPAT, analysis.STANDARD):
            raise ValueError(
                f"Stored tokens can be searched in compat or standard mode, not {mode!r}"
            )
        self._check_finished()
        token_table = self.read(TOKENS)
        documents = self.read(DOCUMENTS)
        if mode == analysis.STANDARD:
            token_table = token_table.withColumn(
                "words_clean", analysis.tokens_to_terms("words_clean")
            )
        hits = checkpoint(
            top_k(
                score_tokens(
                    token_table, analyze_query(self.spark, query, mode), mode, params
                ),
                k,
            )
        )
        ranked_scores = (
            hits.coalesce(1)
            .sortWithinPartitions("rank")
            .selectExpr("id AS _1", "score AS _2")
        )
        run_concurrently(
            self.spark,
            lambda: self._write(TOP_PAGES, filter_by_ids(documents, hits)),
            lambda: self._write(SCORES, ranked_scores),
        )
        return hits
