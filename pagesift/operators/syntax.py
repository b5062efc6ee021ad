"""Boolean and wildcard query syntax: ``+required``, ``-forbidden`` and ``prefix*``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    split,
    when,
)

from pagesift.functions import analysis, arrays
from pagesift.functions.bm25 import Bm25
from pagesift.operators import corpus, matching, ranking
from pagesift.operators.index import Index, count_words, build_index_from_counts
from pagesift.operators.joins import lookup_join
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

# A regex tries its alternatives one by one, so beyond this many it is cheaper to index all terms.
_MAX_ALTERNATIVES = 200


def _split_on_whitespace(queries: DataFrame) -> DataFrame:
    """Split queries on whitespace into one row per ``piece``. Each piece yields at most one term."""
    return corpus.explode_non_null(
        queries,
        split("content", analysis.WHITE_SPACE),
        "piece",
        col("id").alias("query_id"),
    )


def parse_boolean_queries(queries: DataFrame) -> QuerySet:
    """Parse queries in which a word may start with ``+`` or ``-``. Forbidden words don't add to the score."""
    words = corpus.explode_non_null(
        _split_on_whitespace(queries),
        analysis.terms("piece"),
        "term",
        "query_id",
        "piece",
    )
    terms = words.repartition("query_id").groupBy("query_id", "term")
    terms = terms.agg(
        expr("count_if(piece NOT LIKE '-%') AS qtf"),
        expr("bool_or(piece LIKE '+%') AS required"),
        expr("bool_or(piece LIKE '-%') AS forbidden"),
    )
    return QuerySet.of(
        terms.withColumn(
            "n_required", count_if("required").over(Window.partitionBy("query_id"))
        )
    )


def search_boolean(
    index: Index, queries: QuerySet, k: int = 10, params: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` pages per query with all required and no forbidden terms, plus ``n_matches``.

    ``queries`` must come from ``parse_boolean_queries``.
    """
    pages = matching.matches(index, queries).groupBy("query_id", "id")
    pages = pages.agg(
        ranking.total_score(index, params).alias("score"),
        expr(
            "count_if(required) = max(n_required) AND NOT bool_or(forbidden) AS accepted"
        ),
    )
    scores = pages.filter("accepted").drop("accepted")
    return ranking.with_match_counts(ranking.top_k_per_query(scores, k), scores)


def parse_wildcard_queries(queries: DataFrame) -> QuerySet:
    """Parse queries with a word ending in ``*`` and drop the rest. Prefix terms are flagged ``is_prefix``."""
    is_prefix = expr("piece LIKE '%*'")
    terms_expr = when(
        is_prefix, analysis.tokens_to_terms(array(analysis.clean("piece")))
    ).otherwise(analysis.terms("piece"))
    words = corpus.explode_non_null(
        _split_on_whitespace(queries),
        terms_expr,
        "term",
        "query_id",
        is_prefix.alias("is_prefix"),
    )
    words = words.repartition("query_id").distinct()
    has_prefix = bool_or("is_prefix").over(Window.partitionBy("query_id"))
    return QuerySet.of(
        words.withColumn("has_prefix", has_prefix)
        .filter("has_prefix")
        .drop("has_prefix")
    )


def _term_lengths(wildcards: QuerySet) -> list[int]:
    """Return the distinct query term lengths. A query set of n bytes has fewer than sqrt(2n) of them."""
    if wildcards.vocabulary is not None:
        return sorted({len(term) for term in wildcards.vocabulary})
    return sorted(
        length
        for (length,) in wildcards.terms.select(F.length("term")).distinct().collect()
    )


def build_wildcard_index(pages: DataFrame, wildcards: QuerySet) -> Index:
    """Index the terms of ``pages`` that start with a term from ``parse_wildcard_queries``."""

    def filter_by_prefix(words: str) -> Column:
        return arrays.filter_words(
            words, f"word RLIKE '^(?:{'|'.join(sorted(wildcards.vocabulary))})'"
        )

    term_filter = (
        filter_by_prefix
        if wildcards.vocabulary and len(wildcards.vocabulary) <= _MAX_ALTERNATIVES
        else None
    )
    term_counts = count_words(
        corpus.analyze(pages, analysis.STANDARD).drop("content"), term_filter
    )
    return build_index_from_counts(checkpoint(term_counts), analysis.STANDARD)


def search_wildcards(
    index: Index, wildcards: QuerySet, k: int = 10, params: Bm25 = Bm25()
) -> DataFrame:
    """Expand each prefix to all index terms that start with it, and rank the pages.

    Terms are deduplicated per query. ``n_expanded`` is the number of terms that a query's prefixes matched.
    Vocabulary terms are truncated to each query term length, which makes the expansion an equi-join.
    """
    lengths = lit(_term_lengths(wildcards)).cast("array<int>")
    term_prefixes = index.term_stats.select("term", explode(lengths).alias("n")).filter(
        "n <= length(term)"
    )
    term_prefixes = term_prefixes.selectExpr("term", "substr(term, 1, n) AS prefix")
    query_prefixes = wildcards.terms.filter("is_prefix").selectExpr(
        "query_id", "term AS prefix"
    )
    prefix_matches = lookup_join(
        term_prefixes, query_prefixes, "prefix", table_bytes=wildcards.n_bytes
    )

    terms = (
        prefix_matches.selectExpr("query_id", "term", "true AS is_prefix")
        .unionByName(wildcards.terms.filter("NOT is_prefix"))
        .groupBy("query_id", "term")
        .agg(expr("bool_or(is_prefix) AS reached"), expr("1L AS qtf"))
    )
    expanded = QuerySet.of(terms)
    expansion_counts = expanded.terms.groupBy("query_id").agg(
        count_if("reached").alias("n_expanded")
    )
    return ranking.top_hits(index, expanded, k, params).join(
        expansion_counts, "query_id"
    )
