"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(column: str) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return expr(
        f"CAST(CAST({column} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def to_utc_ntz(column: str) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({column})")


def calendar_date(column: str) -> Column:
    """Cast the column to a date."""
    return expr(f"CAST({column} AS DATE)")


def timestamp_literal(micros: int) -> Column:
    """Build a ``timestamp_ntz`` constant from epoch microseconds, suitable for predicate pushdown."""
    return expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {micros}L")
