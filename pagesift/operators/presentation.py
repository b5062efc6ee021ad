"""Search result presentation: snippets, facets, field collapsing and diversification."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
)

from pagesift.functions import analysis
from pagesift.functions.arrays import let
from pagesift.operators import corpus, ranking
from pagesift.operators.joins import adaptive_join, lookup_join, filter_by_ids
from pagesift.operators.ordering import best_row, quantize_score, top_k_per_group
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint


def extract_snippets(
    hits: DataFrame, pages: DataFrame, queries: QuerySet, width: int = 20
) -> DataFrame:
    """Return ``query_id, id, start_word, snippet``: each hit's best ``width`` words, with matches in ``<b>`` tags.

    The best window has the most distinct query terms, then the most matching words, then the earliest
    start. It must therefore start the page or end on a match, so only those windows are compared.
    """
    hits = checkpoint(hits.select("query_id", "id"))
    normalized = trim(regexp_replace("content", f"{analysis.WHITE_SPACE}+", " "))
    # Cleaning preserves spaces, so both arrays have one element per word.
    texts = filter_by_ids(pages, hits).select(
        "id",
        split(normalized, " ").alias("words"),
        split(analysis.clean(normalized), " ").alias("cleaned"),
    )
    query_terms = queries.terms.groupBy("query_id").agg(
        collect_list("term").alias("terms")
    )
    hit_texts = adaptive_join(
        texts, checkpoint(hits.join(query_terms, "query_id")), "id"
    )

    matches_sql = (
        "filter(sequence(0, size(words) - 1), i -> array_contains(terms, cleaned[i]))"
    )
    windows_sql = f"""transform(found, (last, n) ->
        filter(slice(found, greatest(n + 2 - {width}, 1), least(n + 1, {width})), i -> i > last - {width}))"""
    best_start_sql = f"""array_min(transform({windows_sql}, inside -> named_struct(
        'missing_terms', -size(array_distinct(transform(inside, i -> cleaned[i]))),
        'missing_words', -size(inside),
        'start', greatest(array_max(inside) + 1 - {width}, 0)))).start"""
    snippet_sql = f"""array_join(transform(slice(words, start_word + 1, {width}), (word, i) ->
        if(array_contains(terms, cleaned[start_word + i]), concat('<b>', word, '</b>'), word)), ' ')"""
    best_windows = hit_texts.withColumn("found", expr(matches_sql)).withColumn(
        "start_word", expr(best_start_sql)
    )
    return best_windows.selectExpr(
        "query_id", "id", "start_word", f"{snippet_sql} AS snippet"
    )


def facet_counts(matched_pages: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` categories by page count, from the ``categories`` of all ``matched_pages``."""
    page_categories = matched_pages.select(
        "query_id", explode("categories").alias("category")
    )
    counts = page_categories.groupBy("query_id", "category").agg(
        count("*").alias("n_articles")
    )
    top_categories = top_k_per_group(
        counts, ["query_id"], k, [desc("n_articles"), "category"]
    )
    return top_categories.select("query_id", "rank", "category", "n_articles")


def collapse_hits(scores: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Rank only the top-scoring page for each value of ``group_col``, and count the others as ``n_hidden``.

    Pages with a null value are not collapsed.
    """
    null_key = expr(f"if({group_col} IS NULL, id, NULL)")
    groups = scores.groupBy("query_id", group_col, null_key).agg(
        best_row().alias("best"), expr("count(*) - 1 AS n_hidden")
    )
    return ranking.top_k_per_query(
        groups.select("query_id", "best.id", "best.score", group_col, "n_hidden"), k
    )


def diversify(
    candidates: DataFrame, pages: DataFrame, k: int = 10, novelty: float = 0.3
) -> DataFrame:
    """Select ``k`` of each query's ranked ``candidates`` by maximal marginal relevance (MMR).

    Follows Carbonell and Goldstein (1998): a candidate's score, normalized by the top score, is traded
    off against its maximum Jaccard similarity to any selected page, weighted by ``novelty``.
    Each query's shortlist is held in one row, and each selection is compared only with the remaining candidates.
    """
    candidates = checkpoint(candidates.select("query_id", "id", "score"))
    analyzed = corpus.analyze(filter_by_ids(pages, candidates), analysis.STANDARD)
    term_sets = analyzed.select("id", array_distinct("words_clean").alias("terms"))
    by_query = lookup_join(term_sets, candidates, "id").groupBy("query_id")
    by_query = by_query.agg(
        expr("collect_list(struct(id, score, terms)) AS pool"),
        expr("max(score) AS best"),
    )

    def sort_by_mmr(pool: Column, similarity_fn: Callable[[Column], Column]) -> Column:
        """Sort candidates by marginal relevance (to six decimal places) descending, then by id."""

        def to_entry(page: Column, similarity: Column) -> Column:
            relevance = coalesce(try_divide(page["score"], "best"), lit(0.0))
            sort_key = -quantize_score((1 - novelty) * relevance - novelty * similarity)
            page_fields = (
                page[field].alias(field) for field in ("id", "score", "terms")
            )
            return struct(
                sort_key.alias("loss"), *page_fields, similarity.alias("alike")
            )

        return sort_array(
            transform(
                pool,
                lambda page: let(similarity_fn(page), lambda sim: to_entry(page, sim)),
            )
        )

    def select_next(state: Column, rank: Column) -> Column:
        selected = get(state["waiting"], 0)
        remaining = F.slice(state["waiting"], 2, size(state["waiting"]))
        reranked = sort_by_mmr(
            remaining,
            lambda page: greatest(
                page["alike"], _jaccard(page["terms"], selected["terms"])
            ),
        )
        hit = struct(
            rank.alias("rank"),
            selected["id"].alias("id"),
            selected["score"].alias("score"),
        )
        return struct(
            concat(state["picks"], array(hit)).alias("picks"), reranked.alias("waiting")
        )

    empty_hits = array().cast("array<struct<rank: int, id: bigint, score: double>>")
    initial_state = struct(
        empty_hits.alias("picks"),
        sort_by_mmr(col("pool"), lambda _: lit(0.0)).alias("waiting"),
    )
    final_state = aggregate(
        expr(f"sequence(1, least({k}, size(pool)))"), initial_state, select_next
    )
    return by_query.select("query_id", inline_outer(final_state["picks"]))


def _jaccard(left: Column, right: Column) -> Column:
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )
