"""Build token tables, postings and corpus statistics from pages.

Pages have the columns ``id`` and ``content``; a token table has ``id`` and ``words_clean``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    inline_outer,
    octet_length,
    size,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from pagesift import settings
from pagesift.functions import analysis, arrays, bm25
from pagesift.operators.joins import can_broadcast, row_bytes, salted_join
from pagesift.workspace import checkpoint

_TEXT_BYTES_PER_WORD = 8


class InvalidCorpusError(ValueError):
    """Raised when a corpus has an invalid schema, or null or duplicate page ids."""


def analyze(pages: DataFrame, mode: str = analysis.COMPAT) -> DataFrame:
    """Tokenize each page's ``content`` into a new ``words_clean`` column."""
    return pages.withColumn("words_clean", analysis.get_analyzer(mode)("content"))


def repartition_by_word_count(pages: DataFrame) -> DataFrame:
    """Repartition pages to bound the estimated word count per task, regardless of file size or compression."""
    n_bytes = pages.agg(F.sum(octet_length("content"))).first()[0] or 0
    return pages.repartition(
        settings.estimate_task_count(
            pages.sparkSession, n_bytes // _TEXT_BYTES_PER_WORD
        ),
        "id",
    )


def as_token_table(
    df: DataFrame, id_column: str = "id", token_column: str = "words_clean"
) -> DataFrame:
    """Validate the column names and types of a pre-tokenized corpus and convert it to a token table."""
    column_types = {field.name: field.dataType for field in df.schema}
    if not isinstance(column_types.get(id_column), IntegralType):
        raise InvalidCorpusError(
            f"Expected an integer column {id_column!r} in {df.schema.simpleString()}"
        )
    token_type = column_types.get(token_column)
    if not (
        isinstance(token_type, ArrayType)
        and isinstance(token_type.elementType, StringType)
    ):
        raise InvalidCorpusError(
            f"Expected an array<string> column {token_column!r} in {df.schema.simpleString()}"
        )
    return df.select(
        col(id_column).cast("long").alias("id"), col(token_column).alias("words_clean")
    )


def validate_ids(pages: DataFrame) -> None:
    """Raise ``InvalidCorpusError``, with a few examples, if any id is null or duplicated."""
    invalid_ids = pages.groupBy("id").count().filter("id IS NULL OR count > 1").take(5)
    if invalid_ids:
        examples = ", ".join(
            f"id {page_id} on {n} page(s)" for page_id, n in invalid_ids
        )
        raise InvalidCorpusError(
            f"Page ids must be unique and not null, but found {examples}"
        )


def explode_non_null(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per non-null element of ``array_col``, with ``keep_cols`` followed by ``output_col``.

    A plain ``explode`` makes Catalyst infer a filter for non-empty arrays, which would run the
    analyzer a second time. ``explode_outer`` avoids this.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(output_col)).filter(
        f"{output_col} IS NOT NULL"
    )


def explode_term_counts(
    df: DataFrame, counts_col: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Explode an ``arrays.term_counts`` column into rows of ``keep_cols`` followed by ``term`` and ``tf``."""
    return df.select(*keep_cols, inline_outer(counts_col)).filter("term IS NOT NULL")


def postings(token_table: DataFrame, *keep_cols: str) -> DataFrame:
    """Build one ``term, id, tf, dl`` row per distinct word in each page, without a shuffle."""
    with_lengths = token_table.withColumn("dl", arrays.length("words_clean"))
    term_counts = explode_term_counts(
        with_lengths, arrays.term_counts("words_clean"), "id", "dl", *keep_cols
    )
    return term_counts.select("term", "id", "tf", "dl", *keep_cols)


def term_statistics(posting_rows: DataFrame) -> DataFrame:
    """Compute each term's document frequency ``df`` and collection frequency ``cf``."""
    return posting_rows.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("cf")
    )


def with_term_statistics(posting_rows: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Join postings with ``term_stats`` on ``term``, shuffling as few postings as possible.

    If the full vocabulary is too large to broadcast, broadcast just the common terms: those whose share of
    the postings is at least their share of the broadcast threshold. Only the rare terms' postings are shuffled.
    """
    n_bytes, n_postings = term_stats.agg(
        F.sum(row_bytes(term_stats)), F.sum("df")
    ).first()
    if can_broadcast(term_stats, n_bytes or 0):
        return posting_rows.join(broadcast(term_stats), "term")
    bytes_per_posting = (
        settings.get_broadcast_threshold(term_stats.sparkSession) / n_postings
    )
    is_common = row_bytes(term_stats) <= col("df") * bytes_per_posting
    common_stats = broadcast(checkpoint(term_stats.filter(is_common)))
    rare_postings = salted_join(
        posting_rows.join(common_stats, "term", "left_anti"),
        term_stats.filter(~is_common),
        ["term"],
    )
    return posting_rows.join(common_stats, "term").unionByName(rare_postings)


def vocabulary(token_table: DataFrame) -> DataFrame:
    """Return ``term, df, cf, idf`` for every distinct word in the corpus."""
    return term_statistics(postings(token_table)).withColumn(
        "idf", bm25.idf(token_table.count())
    )


def lengths(token_table: DataFrame) -> DataFrame:
    """Count the tokens (``dl``), terms and distinct terms in each page."""
    page_terms = token_table.select(
        "id",
        size("words_clean").alias("dl"),
        analysis.tokens_to_terms("words_clean").alias("terms"),
    )
    return page_terms.selectExpr(
        "id",
        "dl",
        "size(terms) AS n_terms",
        "size(array_distinct(terms)) AS n_distinct",
    )


def summarize_corpus(token_table: DataFrame) -> DataFrame:
    """Compute page count, length and vocabulary statistics for tokens (``compat``) and terms (``standard``).

    Both modes are computed in a single pass. Each page emits its distinct words plus a null sentinel
    that carries its lengths, and partial aggregation reduces the sentinel rows to one per task.
    """
    page_stats = token_table.select(
        size("words_clean").alias("dl"),
        size(analysis.tokens_to_terms("words_clean")).alias("n_terms"),
        expr("array_append(array_distinct(words_clean), NULL) AS words"),
    )
    word_stats = (
        page_stats.selectExpr("dl", "n_terms", "explode_outer(words) AS word")
        .groupBy("word")
        .agg(
            expr("count(*) AS pages"),
            expr("sum(dl) AS tokens"),
            expr("sum(n_terms) AS terms"),
            expr("count_if(dl = 0) AS tokenless"),
            expr("count_if(n_terms = 0) AS termless"),
        )
    )
    totals = word_stats.agg(
        *(
            expr(f"coalesce(sum({c}) FILTER (WHERE word IS NULL), 0) AS {c}")
            for c in word_stats.columns[1:]
        ),
        expr("count(word) AS distinct_tokens"),
        expr("count_if(word != '') AS distinct_terms"),
    )
    by_mode = totals.selectExpr(
        """stack(2, 'compat', pages, tokens, tokenless, distinct_tokens,
                    'standard', pages, terms, termless, distinct_terms)
           AS (mode, n_docs, total_len, n_empty, vocabulary)"""
    )
    return by_mode.selectExpr(
        "mode",
        "n_docs",
        "total_len",
        "try_divide(total_len, n_docs) AS avgdl",
        "n_empty",
        "vocabulary",
    )


def keyword_counts(token_table: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count keyword occurrences per id in one ``cnt_<keyword>`` column per keyword, including zero counts."""
    matches = token_table.select(
        "id", arrays.keep_words("words_clean", keywords).alias("found")
    )
    count_cols = [
        F.sum(arrays.occurrences("found", word)).alias(f"cnt_{word}")
        for word in dict.fromkeys(keywords)
    ]
    return matches.groupBy("id").agg(*count_cols)
