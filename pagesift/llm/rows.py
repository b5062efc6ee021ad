"""Shared operator helpers for passing input columns through, broadcasting models and numbering rows in large groups."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    regexp_replace,
    row_number,
    shiftright,
    split,
    struct,
    xxhash64,
)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class only by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package to all executors. Its size must be bounded."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def split_words(text_col: str) -> Column:
    """Split text into words on ASCII whitespace. Splitting on one literal character is much faster than on a regex."""
    return array_remove(split(regexp_replace(text_col, r"[\x09-\x0D]", " "), " "), "")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_rows(wrapped: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named columns in place."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return wrapped.select(*columns.values())


def with_positions(
    rows: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each ``group_col`` group, ordered by a hash of ``keys``.

    Each group is split into buckets by the leading bits of the hash. Only the bucket counts are gathered in
    a single task, and the result is independent of the number of buckets. ``rows`` is scanned twice.
    """
    bucket_bits = (4 * shuffle_partitions(rows.sparkSession)).bit_length()
    sort_key = xxhash64(*keys)
    bucketed = wrap_rows(
        rows,
        group=col(group_col),
        order=sort_key,
        lane=shiftright(sort_key, 64 - bucket_bits),
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("group").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("group", "lane")
        .count()
        .withColumn("first", cumulative_count - col("count"))
    )
    bucket_window = Window.partitionBy("group", "lane").orderBy(
        "order", *(col("row")[key] for key in keys)
    )
    numbered = bucketed.withColumn("place", row_number().over(bucket_window) - 1).join(
        bucket_offsets, ["group", "lane"]
    )
    return unwrap_rows(numbered, **{output_col: col("first") + col("place")})
