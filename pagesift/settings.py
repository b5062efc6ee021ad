"""Size thresholds that select between a job's default plan and its plan for large or skewed data.

Both are read from the Spark session, so they can be set with ``--conf``. Neither affects results.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.pagesift.broadcastBytes"
ROWS_PER_TASK = "spark.pagesift.rowsPerTask"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task processes before the key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_max_in_list_size(spark: SparkSession) -> int:
    """Return the maximum number of keys to inline as an ``IN`` list instead of using a join."""
    return min(10_000, get_broadcast_threshold(spark) // 1024)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for a stage that fans out to about ``n_rows``, which Spark would size by input alone.

    The count scales with the row count and has no upper bound. Core count only raises it when cores would be idle.
    """
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_task = get_max_rows_per_task(spark)
    min_tasks = min(n_cores, 1 + 20 * n_rows // rows_per_task)
    return max(min_tasks, n_rows // rows_per_task)
