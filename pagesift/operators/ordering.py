"""Top-k and row numbering that never sort a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from pagesift import settings
from pagesift.workspace import checkpoint

SortOrder = Sequence[Column | str]


def quantize_score(score: Column | str) -> Column:
    """Round a score to six decimal places as a scaled integer, so summation order cannot affect ranks."""
    return floor((col(score) if isinstance(score, str) else score) * 1e6 + 0.5)


def ranking_order(score_col: str = "score", ties: Sequence[str] = ("id",)) -> SortOrder:
    """Return the sort order for all rankings: quantized score descending, then the ``ties`` columns."""
    return [desc(quantize_score(score_col)), *ties]


def best_row() -> Column:
    """Aggregate a group to a struct with the ``id`` and ``score`` of its first row by ``ranking_order``."""
    return F.min(struct((-quantize_score("score")).alias("deficit"), "id", "score"))


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"The number of results must be at least 1, got {k}")


def top_k(df: DataFrame, k: int, order: SortOrder | None = None) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top ``k``."""
    _validate_k(k)
    # A sort followed by a limit yields one sorted partition, so row ids are consecutive from 0.
    top_rows = df.orderBy(*(order or ranking_order())).limit(k)
    return top_rows.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS INT) AS rank", "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: SortOrder | None = None
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, which mitigates skew.
    That optimization applies only up to a threshold on ``k``; above it, this uses ``rank_in_group``.
    """
    _validate_k(k)
    order = order or ranking_order()
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(f"rank <= {k}")
    return (
        rank_in_group(df, keys, order)
        .filter(f"rank <= {k}")
        .withColumn("rank", expr("int(rank)"))
    )


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group as ``rank``. Keys must not be null.

    Unless ``largest_group`` shows that every group fits in one task, rows are sorted into evenly sized
    range partitions, regardless of group boundaries. A row's rank is its rank within the partition plus
    its group's row count in earlier partitions, so only those counts are processed in a single task.
    """
    if largest_group is not None and largest_group <= settings.get_max_rows_per_task(
        df.sparkSession
    ):
        return df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
        )

    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    counts = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("n"), F.max("_row").alias("last_row")
    )
    last_rank = F.sum("n").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = counts.select(
        *keys, "_slice", (last_rank - col("last_row")).alias("_shift")
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, expr("_row + _shift AS rank")
    )


def with_running_total(
    df: DataFrame, key: str, amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` ordered by ``key``, which must be unique.

    Rows are range-partitioned, so only the per-partition totals are processed in a single task.
    """
    partitioned = checkpoint(
        df.repartitionByRange(key).withColumns(
            {"_slice": spark_partition_id(), "_amount": amount}
        )
    )
    totals = partitioned.groupBy("_slice").agg(F.sum("_amount").alias("n"))
    offsets = totals.selectExpr("_slice", "sum(n) OVER (ORDER BY _slice) - n AS _shift")
    prefix_sum = expr(
        f"_shift + sum(_amount) OVER (PARTITION BY _slice ORDER BY {key}) - _amount AS {output_col}"
    )
    return partitioned.join(broadcast(offsets), "_slice").select(
        *df.columns, prefix_sum
    )


def collect_in_rank_order(column: str) -> Column:
    """Collect ``column`` into a list in rank order, for a group already limited by ``top_k_per_group``."""
    return expr(f"sort_array(collect_list(struct(rank, {column}))).{column}")
