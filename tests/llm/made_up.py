"""Synthetic data and helpers for testing the training-data operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a b c d",
    "12345 !!!",
    "no break spaces\u0085are letters\x00here \U0001f600 日本語",
    "x" * 70_000,
    "again " * 400,
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghé"
) -> list[str]:
    """Generate random words of 1 to 12 letters."""
    return ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_changes: int
) -> list[str]:
    """Return a copy of `words` with `n_changes` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return words


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan needs a Python worker."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
