"""Rank the pages of an index for a batch of queries.

Each page is fully scored within one task, so only each task's top pages per query are shuffled.
Plain rankings use ``pruning`` to skip pages that cannot reach the top k. ``match_scores`` scores every
match, for rankings that boost, group or filter the pages downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, min_by

from pagesift.functions.analysis import COMPAT
from pagesift.functions.bm25 import Bm25
from pagesift.operators.index import Index
from pagesift.operators.joins import adaptive_join
from pagesift.operators.matching import (
    MATCHES_PER_PAGE,
    match_terms,
    matches,
    pair_matches,
)
from pagesift.operators.ordering import (
    ranking_order,
    collect_in_rank_order,
    quantize_score,
    rank_in_group,
    top_k_per_group,
)
from pagesift.operators.pruning import PrunedSearch
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

# Queries with up to this many target pages are ranked by counting the pages ahead of each; the rest by sorting.
_MAX_COUNTED_TARGETS = 32


def total_score(index: Index, params: Bm25 = Bm25()) -> Column:
    """Return the aggregate expression that scores a query-page pair from its ``matches`` rows."""
    term_score_sum = F.sum(col("weight") * params.sat(index.avgdl))
    return term_score_sum + F.max("base") if index.mode == COMPAT else term_score_sum


def match_scores(
    index: Index, queries: QuerySet, params: Bm25 = Bm25(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``query_id, id, score`` and the ``keep`` columns for each page that contains a query term."""
    return (
        matches(index, queries)
        .groupBy("query_id", "id", *keep)
        .agg(total_score(index, params).alias("score"))
    )


def matching_pages(
    index: Index, queries: QuerySet, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``query_id, id`` and the ``keep`` columns for each page that contains a query term."""
    postings = index.for_queries(queries).postings.select("term", "id", *keep)
    terms = queries.terms.select("query_id", "term")
    pairs = match_terms(
        postings, terms, queries.n_bytes, index.n_docs * MATCHES_PER_PAGE
    )
    return pairs.select("query_id", "id", *keep).distinct()


def top_k_per_query(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id, rank, id, score``, followed by any other columns."""
    hits = top_k_per_group(scores, ["query_id"], k)
    leading_columns = ["query_id", "rank", "id", "score"]
    return hits.select(
        *leading_columns,
        *(column for column in hits.columns if column not in leading_columns),
    )


def with_match_counts(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_matches``, the number of rows that each hit's query has in ``pairs``."""
    counts = pairs.groupBy("query_id").agg(count("*").alias("n_matches"))
    return hits.join(counts, "query_id", "left").withColumn(
        "n_matches", expr("coalesce(n_matches, 0)")
    )


def top_hits(
    index: Index, queries: QuerySet, k: int = 10, params: Bm25 = Bm25()
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for the top ``k`` pages of each query.

    In ``compat`` mode every page has a score, so results are padded to ``k`` with unmatched pages.
    """
    return top_hits_per_setting(index, queries, k, [params]).drop("setting")


def top_matches(
    index: Index,
    queries: QuerySet,
    k: int = 10,
    params: Bm25 = Bm25(),
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``top_hits`` restricted to pages that contain a query term.

    A ``tolerance`` above 0 also prunes pages that could only narrowly reach the top ``k``. Every returned
    score is still exact, and at least ``1 / (1 + tolerance)`` of the true score at its rank.
    """
    search = PrunedSearch(index, queries, [params])
    return top_k_per_query(
        search.scores(search.plan_top(k, tolerance)).drop("setting"), k
    )


def top_hits_per_setting(
    index: Index, queries: QuerySet, k: int, grid: Sequence[Bm25]
) -> DataFrame:
    """Return ``top_hits`` for each parameter set in ``grid``, with its position in the ``setting`` column."""
    keys = ["query_id", "setting"]
    search = PrunedSearch(index, queries, grid)
    plan = search.plan_top(k)
    hits = top_k_per_group(search.scores(plan), keys, k)
    if index.mode == COMPAT:
        candidates = (
            hits.drop("rank")
            .unionByName(_padding_candidates(search, plan, k))
            .repartition(*keys)
        )
        hits = top_k_per_group(
            candidates.groupBy(*keys, "id").agg(F.max("score").alias("score")), keys, k
        )
    return hits.select(*keys, "rank", "id", "score")


def _padding_candidates(search: PrunedSearch, plan: DataFrame, k: int) -> DataFrame:
    """Return pages that can pad a ranking, at the query's base score (0 if it has no known term).

    Unmatched pages tie and ties go to the lowest id, so only the ``k`` lowest ids of the corpus are needed.
    """
    lowest_ids = [
        row.id for row in search.index.pages.select("id").orderBy("id").take(k)
    ]
    zero_scores = search.queries.terms.selectExpr(
        "query_id", f"explode(sequence(0, {len(search.grid) - 1}))", "0D"
    )
    base_scores = plan.selectExpr("query_id", "setting", "base AS score").union(
        zero_scores
    )
    return base_scores.withColumn("id", explode(lit(lowest_ids).cast("array<bigint>")))


def compute_pair_ranks(
    pairs: DataFrame, index: Index, queries: QuerySet, params: Bm25 = Bm25()
) -> DataFrame:
    """Return ``query_id, id, score, rank`` for the distinct ``pairs`` that match, with no rank cutoff.

    Only pages that score at least as high as a query's lowest-scoring pair are considered. Each task counts
    its own pages that outrank a pair, so they are not shuffled unless the query has many pairs.
    """
    targets = pair_matches(pairs, index, queries).groupBy("query_id", "id")
    targets = checkpoint(targets.agg(total_score(index, params).alias("score")))
    needs_sort = (count("*") > _MAX_COUNTED_TARGETS).alias("crowded")
    thresholds = checkpoint(
        targets.groupBy("query_id").agg(F.min("score").alias("least_score"), needs_sort)
    )
    search = PrunedSearch(index, queries, [params])
    plan = search.plan_above(thresholds)
    sort_queries = thresholds.filter("crowded")

    count_targets = checkpoint(targets.join(sort_queries, "query_id", "left_anti"))
    candidates = search.deep_scores(
        checkpoint(plan.join(sort_queries, "query_id", "left_anti"))
    )
    comparisons = adaptive_join(
        candidates.selectExpr("query_id", "id AS rival", "score AS rival_score"),
        count_targets,
        "query_id",
    )
    score_diff = quantize_score("rival_score") - quantize_score("score")
    outranking = comparisons.filter("rival != id").filter(
        (score_diff > 0) | ((score_diff == 0) & (col("rival") < col("id")))
    )
    count_ranks = (
        outranking.select(*count_targets.columns)
        .union(count_targets)
        .groupBy(*count_targets.columns)
        .agg(count("*").alias("rank"))
    )

    sort_ranks = search.deep_scores(
        checkpoint(plan.join(sort_queries, "query_id", "left_semi"))
    ).drop("setting")
    sort_ranks = rank_in_group(
        checkpoint(sort_ranks),
        ["query_id"],
        ranking_order(),
        largest_group=index.n_docs,
    )
    return count_ranks.unionByName(
        sort_ranks.join(targets, ["query_id", "id"], "left_semi")
    )


def collect_hit_lists(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per query, with ``hit_ids`` in rank order and the ``top_score``."""
    return hits.groupBy("query_id").agg(
        collect_in_rank_order("id").alias("hit_ids"),
        min_by("score", "rank").alias("top_score"),
    )
