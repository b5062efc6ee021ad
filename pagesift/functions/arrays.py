"""Array expressions that process each document's tokens within its row to avoid a shuffle."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    expr,
    get,
    lit,
    sort_array,
    transform,
)


def sql_in(operand: str, values: Iterable[str | int]) -> str:
    """Build the SQL predicate ``operand IN (values)``.

    ``Column.isin`` makes several JVM calls per value, whereas parsing a SQL string takes a single call.
    """
    literals = ", ".join(map(_sql_literal, values))
    return f"{operand} IN ({literals})" if literals else "false"


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return f"{value}L"
    if value.isalnum() or not value:
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used repeatedly or in a loop."""
    return get(transform(array(value), body), 0)


def filter_words(words: Column | str, condition: str) -> Column:
    """Filter the array by a SQL ``condition`` on ``word``, preserving order and duplicates."""
    return call_function("filter", words, expr(f"word -> {condition}"))


def keep_words(words: Column | str, vocabulary: Iterable[str]) -> Column:
    """Keep only the elements in ``vocabulary``."""
    return filter_words(words, sql_in("word", vocabulary))


def remove_words(words: Column | str, vocabulary: Iterable[str]) -> Column:
    """Remove the elements in ``vocabulary``. Unlike ``array_except``, this preserves duplicates."""
    return filter_words(words, f"NOT {sql_in('word', vocabulary)}")


def length(words: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(words), lit(0))


def occurrences(words: Column | str, word: str) -> Column:
    """Count the elements equal to ``word``."""
    return length(keep_words(words, [word]))


def term_counts(words: Column | str) -> Column:
    """Return term frequencies as ``array<struct<term, tf>>``, sorted by term.

    The array is sorted and run-length encoded. Single-element arrays bind intermediate values, as in ``let``.
    """
    run_length_sql = """
        sorted -> transform(
            array(filter(sequence(0, size(sorted)), i -> i > 0 AND NOT sorted[i - 1] <=> get(sorted, i))),
            cuts -> transform(cuts, (cut, n) -> named_struct(
                'term', sorted[cut - 1],
                'tf', CAST(cut - coalesce(get(cuts, n - 1), 0) AS BIGINT)))
        )[0]"""
    return get(
        call_function("transform", array(sort_array(words)), expr(run_length_sql)), 0
    )
