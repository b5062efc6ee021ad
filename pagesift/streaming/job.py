"""Base classes for streaming jobs: startup, recovery and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pagesift.sources.batches import BatchTables
from pagesift.workspace import checkpoint, temporary_checkpoints

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A stream consumer with all of its state under ``root``. A new instance resumes from the last checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.offsets = f"{root}/_offsets"

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays the last one after a crash, so this must be idempotent."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start consuming ``stream``, passing any keyword arguments to ``DataStreamWriter.trigger``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints():
                self.process(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.offsets
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data currently available in ``stream``, then stop."""
        # Cap listing parallelism: Spark would launch one task per backlog file, which takes longer than reading it.
        conf = stream.sparkSession.conf
        original_parallelism = conf.get(_LISTING_PARALLELISM_KEY)
        conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_parallelism), self.spark.sparkContext.defaultParallelism),
        )
        try:
            self.start(stream, availableNow=True).awaitTermination()
        finally:
            conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


class AppendingJob(StreamJob):
    """A job that appends each micro-batch's output to the tables in ``SCHEMAS``, exactly once."""

    SCHEMAS: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = BatchTables(spark, root, self.SCHEMAS)

    @abstractmethod
    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append for one micro-batch, keyed by table name."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's rows, unless an earlier attempt already committed them."""
        if not self.tables.is_finished(batch_id):
            self.tables.append(batch_id, **self.rows_for(batch))

    def first_seen(self, batch: DataFrame, key: str, table: str) -> DataFrame:
        """Deduplicate the micro-batch and drop rows whose ``key`` already exists in ``table``.

        A watermark would drop late events, and a state store without one would grow without bound,
        so keys are looked up in ``table`` instead. Duplicates of an event have the same ``received_at``,
        so only the micro-batch's time range is scanned.
        """
        events = checkpoint(batch.distinct())
        min_ts, max_ts = events.selectExpr(
            "string(min(received_at))", "string(max(received_at))"
        ).first()
        in_range = col("received_at").between(
            lit(min_ts).cast("timestamp_ntz"), lit(max_ts).cast("timestamp_ntz")
        )
        existing_keys = self.tables.read(table).filter(in_range).select(key)
        return (
            events
            if existing_keys.isEmpty()
            else checkpoint(events.join(existing_keys, key, "left_anti"))
        )
