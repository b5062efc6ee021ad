"""Backfill a streaming job from a table of historical events.

Events are split into batches by time range and written as files. A new job instance processes each
batch and stops, simulating scheduled runs at the time the events originally arrived.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagesift.functions import clock
from pagesift.sources.dump_folders import export_dump_files
from pagesift.streaming.job import StreamJob
from pagesift.streaming.pages import DumpIngest

Job = TypeVar("Job", bound=StreamJob)


def split_into_time_batches(
    events: DataFrame, time_column: str, n_batches: int
) -> Iterator[DataFrame]:
    """Yield the events in up to ``n_batches`` equal time intervals, oldest first. Empty input yields nothing."""
    micros = clock.epoch_micros(time_column)
    min_micros, max_micros = events.agg(F.min(micros), F.max(micros)).first()
    if min_micros is not None:
        interval = (max_micros - min_micros) // n_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            yield events.filter(
                col(time_column).between(
                    clock.timestamp_literal(start),
                    clock.timestamp_literal(start + interval - 1),
                )
            )


def replay_events(
    events: DataFrame, job_factory: Callable[[], Job], n_batches: int = 2
) -> Job:
    """Replay events through the job's ``inbox`` folder, batched by ``received_at``, and return the job."""
    inbox = f"{job_factory().root}/inbox"
    for batch in split_into_time_batches(events, "received_at", n_batches):
        batch.write.mode("append").parquet(inbox)
        job_factory().catch_up(
            events.sparkSession.readStream.schema(events.schema).parquet(inbox)
        )
    return job_factory()


def replay_dump_files(
    dump_files: DataFrame, job_factory: Callable[[], DumpIngest], n_batches: int = 3
) -> DumpIngest:
    """Replay dump files through the job's source folder, batched by ``arrived_at``, and return the job."""
    for batch in split_into_time_batches(
        dump_files.filter(col("folder") == job_factory().folder),
        "arrived_at",
        n_batches,
    ):
        job = job_factory()
        export_dump_files(batch, job.dump_root, [job.folder])
        job.catch_up(job.stream())
    return job_factory()
