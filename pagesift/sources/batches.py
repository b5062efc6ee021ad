"""Parquet tables appended in numbered batches with exactly-once semantics."""

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagesift.sources import files
from pagesift.sources.tables import empty_table
from pagesift.workspace import run_concurrently


@dataclass(frozen=True)
class BatchTables:
    """Tables partitioned as ``<root>/<name>/batch=<n>`` with the given ``schemas``, plus a commit marker per batch.

    Batch ids count up from 0. A batch is committed only after all of its tables are written, and readers see
    committed batches only. After a crash the batch is retried, overwriting any partial output.
    Concurrent writers are not supported.

    After batch 0, every ``fan_in`` batches are compacted into one folder under ``<root>/_merged``, every
    ``fan_in`` of those into another, and so on. The source folders are retained, but a reader opens only a
    few folders per compaction level.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, str]
    fan_in: int = 16

    def is_finished(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is committed."""
        return files.exists(self.spark, f"{self.root}/_finished/{batch_id}")

    def n_finished(self) -> int:
        """Count committed batches using binary search instead of a directory listing."""
        upper = 1
        while self.is_finished(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            lo=upper // 2,
            key=lambda batch_id: not self.is_finished(batch_id),
        )

    def record(self, batch_ids: Iterable[int]) -> None:
        """Commit the next batches, compacting when due. The batches must already be fully written."""
        for batch_id in batch_ids:
            if self._span(batch_id) > 1:
                existing_tables = [
                    name
                    for name in self.schemas
                    if files.exists(self.spark, f"{self.root}/{name}")
                ]
                run_concurrently(
                    self.spark,
                    *(partial(self._merge, name, batch_id) for name in existing_tables),
                )
            files.touch(self.spark, f"{self.root}/_finished/{batch_id}")

    def append(self, batch_id: int, **tables: DataFrame) -> None:
        """Write and commit one batch."""
        self.stage([batch_id], **tables)
        self.record([batch_id])

    def stage(self, batch_ids: Sequence[int], **tables: DataFrame) -> None:
        """Write batches without committing them. Staging multiple batches requires a ``batch`` column."""

        def write(name: str, df: DataFrame) -> None:
            path = f"{self.root}/{name}"
            if len(batch_ids) == 1:
                df.drop("batch").write.parquet(
                    f"{path}/batch={batch_ids[0]}", "overwrite"
                )
                return
            # Clear existing partitions: dynamic overwrite would keep a failed attempt's rows if a batch is now empty.
            for folder in filter(
                partial(files.exists, self.spark),
                (f"{path}/batch={i}" for i in batch_ids),
            ):
                empty_table(self.spark, self.schemas[name]).write.parquet(
                    folder, "overwrite"
                )
            df.write.option("partitionOverwriteMode", "DYNAMIC").parquet(
                path, "overwrite", "batch"
            )

        run_concurrently(
            self.spark, *(partial(write, name, df) for name, df in tables.items())
        )

    def staged(self, name: str, batch_id: int) -> DataFrame:
        """Read the rows that ``stage`` wrote for one batch of a table, whether or not it is committed."""
        return self._read(name, [(batch_id, batch_id)])

    def read(self, name: str) -> DataFrame:
        """Read all committed batches of a table, including the ``batch`` column."""
        return self._read(name, self._cover(0, self.n_finished() - 1))

    def _span(self, batch_id: int) -> int:
        """Return the number of batches in the largest folder whose range ends at ``batch_id``."""
        span = 1
        while batch_id and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _cover(self, first: int, last: int) -> list[tuple[int, int]]:
        """Return the inclusive batch ranges of the fewest folders that cover ``first`` through ``last``."""
        ranges = []
        while last >= first:
            ranges.append((last - self._span(last) + 1, last))
            last = ranges[-1][0] - 1
        return ranges

    def _merge(self, name: str, last: int) -> None:
        first = last - self._span(last) + 1
        df = self._read(name, [(last, last), *self._cover(first, last - 1)])
        df.write.parquet(f"{self.root}/_merged/{name}/{first}-{last}", "overwrite")

    def _read(self, name: str, ranges: list[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schemas[name]}, batch bigint"
        path = f"{self.root}/{name}"
        df = empty_table(self.spark, schema)
        batch_paths = (
            f"{path}/batch={last}" for first, last in ranges if first == last
        )
        if batch_paths := [
            folder for folder in batch_paths if files.exists(self.spark, folder)
        ]:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*batch_paths)
            )
        if merged_paths := [
            f"{self.root}/_merged/{name}/{first}-{last}"
            for first, last in ranges
            if first < last
        ]:
            df = df.union(self.spark.read.schema(schema).parquet(*merged_paths))
        return df
