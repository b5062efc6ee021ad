"""Evaluate rankings against relevance judgments and compare them with each other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, row_number, when

from pagesift.functions.bm25 import Bm25
from pagesift.operators import ranking
from pagesift.operators.index import Index
from pagesift.operators.joins import lookup_join, union_all
from pagesift.operators.ordering import ranking_order
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

RELEVANT = "grade >= 2"
_VALID_GRADE = "grade BETWEEN 0 AND 3"
_DISCOUNTED_GAIN = "(pow(2, grade) - 1) / log2(rank + 1)"


def judged_pairs(
    judgments: DataFrame, queries: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``query_id, id, grade`` with each pair's highest valid grade (0-3), dropping unknown queries and pages."""
    grades = judgments.filter(_VALID_GRADE).groupBy(
        "query_id", col("page_id").alias("id")
    )
    grades = grades.agg(F.max("grade").alias("grade"))
    grades = lookup_join(
        grades, queries.selectExpr("id AS query_id"), "query_id", "left_semi"
    )
    return checkpoint(
        lookup_join(grades, pages.select("id"), "id", "left_semi").select(
            "query_id", "id", "grade"
        )
    )


def _compute_ideal_dcg(grades: DataFrame, k: int) -> DataFrame:
    """Compute ``n_relevant`` and the ideal DCG at ``k`` (``ideal_gain``) for each query with a relevant page.

    The page count per grade determines the ideal ranking, which avoids sorting each query's judgments.
    """
    grade_counts = grades.groupBy("query_id").agg(
        expr(f"count_if({RELEVANT}) AS n_relevant"),
        expr(
            "array(count_if(grade >= 1), count_if(grade >= 2), count_if(grade >= 3)) AS at_least"
        ),
    )
    ideal_ranking = grade_counts.filter("n_relevant > 0").withColumn(
        "rank", expr(f"explode(sequence(1, {k}))")
    )
    ideal_ranking = ideal_ranking.withColumn(
        "grade", expr("size(filter(at_least, n -> n >= rank))")
    )
    return ideal_ranking.groupBy("query_id", "n_relevant").agg(
        expr(f"sum({_DISCOUNTED_GAIN}) AS ideal_gain")
    )


def ranking_metrics(
    hits: DataFrame, grades: DataFrame, run_col: str, run_ids: Sequence, k: int = 10
) -> DataFrame:
    """Compute ``precision, recall, reciprocal_rank, ndcg`` at ``k`` for each query with a relevant page.

    ``hits`` contains several runs per query, identified by the ``run_ids`` values in ``run_col``.
    Unjudged pages count as irrelevant, and a query with no hits scores zero on every metric.
    """
    hit_stats = (
        hits.filter(f"rank <= {k}")
        .join(grades, ["query_id", "id"])
        .groupBy(run_col, "query_id")
    )
    hit_stats = hit_stats.agg(
        expr(f"count_if({RELEVANT}) AS n_found"),
        expr(f"min(rank) FILTER (WHERE {RELEVANT}) AS first_found"),
        expr(f"sum({_DISCOUNTED_GAIN}) AS gain"),
    )
    ideal_dcg = _compute_ideal_dcg(grades, k).withColumn(
        run_col, explode(lit(list(run_ids)))
    )
    return ideal_dcg.join(hit_stats, [run_col, "query_id"], "left").selectExpr(
        run_col,
        "query_id",
        f"coalesce(n_found, 0) / {k} AS precision",
        "coalesce(n_found, 0) / n_relevant AS recall",
        "coalesce(1 / first_found, 0D) AS reciprocal_rank",
        "least(coalesce(gain, 0D) / ideal_gain, 1D) AS ndcg",
    )


def run_grid_search(
    index: Index,
    queries: QuerySet,
    grades: DataFrame,
    grid: Sequence[Bm25],
    k: int = 10,
) -> DataFrame:
    """Evaluate each BM25 setting in ``grid``, returning ``mode, k1, b, n_queries, mean_ndcg, is_best``.

    The best setting has the highest mean NDCG to six decimal places, with ties broken by lowest ``k1``, then ``b``.
    """
    hits = ranking.top_hits_per_setting(index, queries, k, grid)
    metrics = ranking_metrics(hits, grades, "setting", range(len(grid)), k)
    mean_metrics = metrics.groupBy("setting").agg(
        count("*").alias("n_queries"), avg("ndcg").alias("mean_ndcg")
    )
    values_sql = ", ".join(
        f"({i}, '{index.mode}', {params.k1}D, {params.b}D)"
        for i, params in enumerate(grid)
    )
    results = grades.sparkSession.sql(
        f"VALUES {values_sql} AS grid (setting, mode, k1, b)"
    ).join(mean_metrics, "setting", "left")
    rank = row_number().over(
        Window.partitionBy("mode").orderBy(*ranking_order("mean_ndcg", ["k1", "b"]))
    )
    return results.select(
        "mode",
        "k1",
        "b",
        expr("coalesce(n_queries, 0) AS n_queries"),
        "mean_ndcg",
        (rank == 1).alias("is_best"),
    )


def pivot_rankings(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot named rankings to one row per query-page pair, with a ``<name>_rank`` column for each ranking."""
    all_hits = union_all(
        hits.withColumn("run", lit(name)) for name, hits in rankings.items()
    )
    rank_cols = [
        F.min(when(col("run") == name, col("rank"))).alias(f"{name}_rank")
        for name in rankings
    ]
    return all_hits.groupBy("query_id", "id").agg(*rank_cols)


def compare_rankings(
    queries: DataFrame, rankings: Mapping[str, DataFrame], k: int = 10
) -> DataFrame:
    """Compare two named top-``k`` rankings for every ``id`` in ``queries``.

    ``displacement`` is Spearman's footrule distance, using rank ``k + 1`` for a page missing from a ranking.
    """
    run_a, run_b = rankings
    ranks = queries.selectExpr("id AS query_id").join(
        pivot_rankings(rankings), "query_id", "left"
    )
    rank_diff_expr = (
        f"abs(coalesce({run_a}_rank, {k + 1}) - coalesce({run_b}_rank, {k + 1}))"
    )
    return ranks.groupBy("query_id").agg(
        expr(f"int(count({run_a}_rank)) AS n_{run_a}"),
        expr(f"int(count({run_b}_rank)) AS n_{run_b}"),
        expr(f"int(count({run_a}_rank, {run_b}_rank)) AS n_shared"),
        expr(
            f"min(id) FILTER (WHERE {run_a}_rank = 1) = min(id) FILTER (WHERE {run_b}_rank = 1) AS same_first"
        ),
        expr(f"int(sum({rank_diff_expr})) AS displacement"),
    )


def unjudged_pool(rankings: Mapping[str, DataFrame], judgments: DataFrame) -> DataFrame:
    """Return the rows of ``pivot_rankings`` that have no valid relevance judgment yet."""
    judged_keys = (
        judgments.filter(_VALID_GRADE)
        .selectExpr("query_id", "page_id AS id")
        .distinct()
    )
    return pivot_rankings(rankings).join(judged_keys, ["query_id", "id"], "left_anti")
