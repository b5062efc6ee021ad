"""Estimates from mergeable sketches, whose size doesn't grow with the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
)

from pagesift import settings
from pagesift.operators import corpus
from pagesift.operators.joins import lookup_join, prefilter_by_keys, size_in_bytes
from pagesift.workspace import checkpoint

# HyperLogLog with 2^14 registers has a standard error of 0.8% and counts small sets almost exactly.
_HLL_BITS = 14
_SKETCH_BYTES = 2**_HLL_BITS + 256


def estimate_matches(
    normalized_queries: DataFrame, token_table: DataFrame
) -> DataFrame:
    """Estimate how many pages contain any term of each distinct normalized query, as ``query, n_matches``.

    Builds one HLL sketch of page ids per term and merges the sketches for each query, which avoids
    joining queries to pages.
    """
    terms = checkpoint(
        normalized_queries.selectExpr(
            "query", "explode(array_distinct(split(query, ' '))) AS term"
        )
    )
    page_terms = corpus.explode_non_null(token_table, "words_clean", "term", "id")
    filtered_terms = prefilter_by_keys(
        page_terms, terms.select("term"), size_in_bytes(terms.select("term"))
    )
    sketches = checkpoint(
        filtered_terms.groupBy("term").agg(
            hll_sketch_agg("id", _HLL_BITS).alias("pages")
        )
    )

    # Broadcast-join the most used sketches after the last shuffle. The rest are merged map-side before
    # that shuffle, and their union is read from each query's first row.
    hot_sketches = broadcast(_select_broadcast_sketches(sketches, terms))
    cold_sketches = lookup_join(
        terms, checkpoint(sketches.join(hot_sketches, "term", "left_anti")), "term"
    )
    cold_sketches = cold_sketches.groupBy("query").agg(
        hll_union_agg("pages").alias("others")
    )
    partials = (
        terms.select("query")
        .distinct()
        .join(cold_sketches.hint("merge"), "query", "left")
    )
    partials = partials.selectExpr(
        "*", "explode(array_prepend(array_distinct(split(query, ' ')), NULL)) AS term"
    )
    merged_sketch = hll_union_agg(expr("if(term IS NULL, others, pages)"), True)
    return (
        partials.join(hot_sketches, "term", "left")
        .groupBy("query")
        .agg(hll_sketch_estimate(merged_sketch).alias("n_matches"))
    )


def _select_broadcast_sketches(sketches: DataFrame, terms: DataFrame) -> DataFrame:
    """Select the sketches with the highest shuffle cost, as many as fit the broadcast threshold at full size."""
    sizes = sketches.selectExpr(
        "term", "octet_length(term) + octet_length(pages) AS n_bytes"
    )
    candidates = sizes.filter(f"n_bytes <= {_SKETCH_BYTES}").join(
        terms.groupBy("term").count(), "term"
    )
    max_sketches = (
        settings.get_broadcast_threshold(sketches.sparkSession) // _SKETCH_BYTES
    )
    broadcast_terms = (
        candidates.orderBy(expr("count * n_bytes").desc())
        .limit(max_sketches)
        .select("term")
    )
    return checkpoint(sketches.join(broadcast(broadcast_terms), "term"))


def vocabulary_growth(token_table: DataFrame, period_column: str) -> DataFrame:
    """Return ``n_pages`` and the approximate distinct counts ``period_terms`` and ``total_terms`` per period.

    ``total_terms`` is cumulative. ``period_column`` must have low cardinality, such as months,
    because the sketches are merged in order over an unpartitioned window.
    """
    words = token_table.selectExpr(
        period_column, "posexplode_outer(words_clean) AS (position, term)"
    )
    periods = words.groupBy(period_column).agg(
        expr("count_if(coalesce(position, 0) = 0) AS n_pages"),
        hll_sketch_agg("term", _HLL_BITS).alias("terms"),
    )
    cumulative_sketch = hll_union_agg("terms").over(Window.orderBy(period_column))
    return periods.select(
        period_column,
        "n_pages",
        hll_sketch_estimate("terms").alias("period_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("total_terms"),
    )


def frequent_tokens(token_table: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``token, occurrences, total`` for every token with at least ``min_share`` of all occurrences.

    Uses a frequent-items sketch in a single pass. Counts are off by at most a quarter of that share,
    so a token with less than half of it is never reported.
    """
    max_error = min_share / 4
    # The sketch's error is at most 3.5 / (items tracked) of the total.
    top_k_expr = f"approx_top_k(token, {math.ceil(2 / min_share)}, {math.ceil(3.5 / max_error)}) AS top"
    sketch = corpus.explode_non_null(token_table, "words_clean", "token").selectExpr(
        top_k_expr, "count(*) AS total"
    )
    candidates = sketch.selectExpr("inline(top) AS (token, occurrences)", "total")
    return candidates.filter(f"occurrences >= {min_share - max_error}D * total")


def length_quantiles(
    token_table: DataFrame, group_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``pct, n_pages, dl`` per group, where ``dl`` is an observed page length within 0.01% rank error."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = token_table.groupBy(group_column).agg(
        count("*").alias("n_pages"),
        percentile_approx(size("words_clean"), probabilities, 10_000).alias("dl"),
    )
    exploded = quantiles.withColumn("pct", lit(list(percents))).select(
        group_column, "n_pages", inline(arrays_zip("pct", "dl"))
    )
    return exploded.select(group_column, "pct", "n_pages", "dl")
