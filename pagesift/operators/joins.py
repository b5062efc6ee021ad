"""Join helpers that handle data skew.

A table is broadcast only after its size has been measured. Larger tables use a shuffle join, with
each hot key salted across as many tasks as it needs.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from pagesift import settings
from pagesift.functions.arrays import sql_in
from pagesift.workspace import checkpoint

GRID = ("_line", "_column")

# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of its side's rows
# and is joined without salting.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_PART = 50


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def stable_hash(rows: DataFrame) -> Column:
    """Return a deterministic row hash, so rows recomputed after executor loss go to the same partition.

    Floating-point and array columns are excluded because their values can depend on aggregation order.
    """
    stable_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return F.hash(*stable_cols) if stable_cols else lit(0)


def repartition_by_page_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Hash ``id`` into a ``block`` column and repartition to one partition per block.

    Tables co-partitioned this way can be joined and grouped without a shuffle on any keys that include ``block``.
    """
    with_block = rows.withColumn(
        "block", expr(f"coalesce(pmod(hash(id), {n_blocks}), 0)")
    )
    return with_block.repartitionById(n_blocks, "block")


def row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including strings and arrays."""
    return expr(
        " + ".join(
            ["8L", *(_value_bytes(f"`{f.name}`", f.dataType) for f in rows.schema)]
        )
    )


def _value_bytes(value_expr: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value_expr}), 0) + 16"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value_expr}, 24L, (n, e) -> n + {_value_bytes('e', kind.elementType)}), 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(_value_bytes(f"{value_expr}.`{f.name}`", f.dataType) for f in kind),
            ]
        )
    return "8"


def size_in_bytes(rows: DataFrame) -> int:
    """Measure a table's size in bytes. This evaluates the table, so checkpoint an expensive one first."""
    return rows.agg(F.sum(row_bytes(rows))).first()[0] or 0


def can_broadcast(rows: DataFrame, n_bytes: int) -> bool:
    """Return whether a table of at most ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= settings.get_broadcast_threshold(rows.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` with ``table``, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``table_bytes`` is an upper bound
    on the table's size; if omitted, the size is measured.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(
        table, size_in_bytes(table) if table_bytes is None else table_bytes
    ):
        return rows.join(broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def adaptive_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but without sampling keys, for ``rows`` that are too expensive to recompute.

    If the materialized ``table`` is too large to broadcast, adaptive query execution splits the skewed partitions.
    """
    return rows.join(
        broadcast(table) if can_broadcast(table, size_in_bytes(table)) else table,
        on,
        how,
    )


def prefilter_by_keys(
    rows: DataFrame, key_table: DataFrame, key_table_bytes: int
) -> DataFrame:
    """Semi-join ``rows`` with ``key_table`` if it can be broadcast; otherwise skip filtering to avoid a shuffle."""
    if can_broadcast(key_table, key_table_bytes):
        return rows.join(broadcast(key_table), key_table.columns, "left_semi")
    return rows


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join two tables, salting hot keys to spread them across partitions.

    Only an inner join can also split the right side; other join types need all right rows for a key
    to determine that a left row is unmatched.
    """
    max_rows_per_task = settings.get_max_rows_per_task(left.sparkSession)
    right_rows = math.isqrt(max_rows_per_task) if how == "inner" else None
    left, right = cut_hot_keys(
        left, right, keys, max(max_rows_per_task // 4, 1), right_rows
    )
    return left.join(right, [*keys, *GRID], how).drop(*GRID)


def cut_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_rows: int,
    right_rows: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``GRID`` salt columns to both sides, capping each bucket at about ``left_rows`` and ``right_rows`` rows.

    Each side is hashed on one salt column and replicated across the other, so every matching pair of rows
    shares exactly one bucket. Sampling affects only the number of buckets per key.
    """
    key_hash = xxhash64(*keys)
    hot_keys = _find_hot_keys(left, key_hash, left_rows).selectExpr(
        "_key", "n AS _lines", "1 AS _columns"
    )
    if right_rows:
        hot_keys = hot_keys.union(
            _find_hot_keys(right, key_hash, right_rows).selectExpr("_key", "1", "n")
        )
    salt_counts = checkpoint(
        hot_keys.groupBy("_key").agg(
            F.max("_lines").alias("_lines"), F.max("_columns").alias("_columns")
        )
    )

    def add_salt(rows: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        """Hash each row to one salt value in ``hashed_col`` and replicate it for every value of ``replicated_col``."""
        with_salt_counts = rows.withColumn("_key", key_hash).join(
            broadcast(salt_counts), "_key", "left"
        )
        return with_salt_counts.select(
            *rows.columns,
            pmod(stable_hash(rows), coalesce(f"{hashed_col}s", lit(1))).alias(
                hashed_col
            ),
            expr(
                f"explode(sequence(0, coalesce({replicated_col}s, 1) - 1)) AS {replicated_col}"
            ),
        )

    return add_salt(left, "_line", "_column"), add_salt(right, "_column", "_line")


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, rows_per_bucket: int
) -> DataFrame:
    """Sample for keys with more than about ``rows_per_bucket`` rows, returning each with its salt bucket count ``n``."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_PART / rows_per_bucket)
    sample_counts = (
        rows.select(key_hash.alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .count()
    )
    salt_counts = sample_counts.selectExpr(
        "_key", f"CAST(ceil(count / {fraction * rows_per_bucket}D) AS INT) AS n"
    )
    return salt_counts.filter("n > 1").orderBy(desc("n")).limit(_MAX_HOT_KEYS)


def filter_by_ids(table: DataFrame, id_table: DataFrame) -> DataFrame:
    """Filter ``table`` to the rows whose ``id`` appears in ``id_table``.

    A short id list is pushed down to the scan as an ``IN`` predicate, which skips most of a table sorted by id.
    """
    limit = settings.get_max_in_list_size(table.sparkSession)
    id_rows = id_table.select("id").limit(limit + 1).collect()
    if len(id_rows) <= limit:
        return table.filter(sql_in("id", sorted({row.id for row in id_rows})))
    return lookup_join(table, id_table.select("id").distinct(), "id", "left_semi")
