"""Relevance ranking and calibration models trained on graded query-page pairs.

Both are linear in a small number of features, so Spark aggregates their sufficient statistics and the
driver solves a small linear system for the weights.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, get, inline, lit, struct

from pagesift.operators import matching, ranking
from pagesift.operators.index import Index, index_pages
from pagesift.operators.joins import lookup_join
from pagesift.operators.queries import QuerySet
from pagesift.sources.tables import write_table
from pagesift.workspace import checkpoint, run_concurrently

# Features are SQL expressions over the output of ``add_pair_features`` and ``build_ranking_examples``.
CALIBRATION_FEATURES = ("1D", "score", "ln(1 + m)", "ln(1 + dl)")
RANKING_FEATURES = (
    "score",
    "ln(1 + score)",
    "relative_score",
    "coverage",
    "title_coverage",
    "ln(1 + dl)",
    "double(ns = 0)",
)

Weights = Mapping[str, float]


def linear_score(weights: Weights) -> Column:
    """Return the weighted sum of the features."""
    return F.expr(
        " + ".join(
            f"double('{float(weight)!r}') * ({feature})"
            for feature, weight in weights.items()
        )
    )


def predict_probability(weights: Weights) -> Column:
    """Apply the logistic function to ``linear_score``."""
    return 1 / (1 + exp(-linear_score(weights)))


def save_weights(spark: SparkSession, weights: Weights, path: str | None) -> None:
    """Save a model as a table of ``feature`` and ``weight``."""
    rows = [
        struct(lit(f).alias("feature"), lit(float(w)).alias("weight"))
        for f, w in weights.items()
    ]
    write_table(spark.range(1, numPartitions=1).select(inline(array(*rows))), path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load model weights written by ``save_weights``."""
    return dict(
        spark.read.schema("feature string, weight double").parquet(path).collect()
    )


def add_pair_features(pairs: DataFrame, index: Index, queries: QuerySet) -> DataFrame:
    """Add match features and the columns of ``index.pages`` to each ``query_id, id`` pair.

    ``score`` is 0 for a page that doesn't match. ``relative_score`` normalizes it by the query's total
    weight, ``coverage`` is the fraction of distinct query terms matched, and ``m`` is the query length.
    """
    match_stats = matching.pair_matches(pairs, index, queries).groupBy("query_id", "id")
    match_stats = match_stats.agg(
        ranking.total_score(index).alias("score"), count("*").alias("n_found")
    )
    query_stats = matching.compute_term_weights(index, queries).groupBy("query_id")
    query_stats = query_stats.agg(
        F.sum("qtf").alias("m"),
        count("*").alias("n_asked"),
        F.sum("weight").alias("total_weight"),
    )

    joined = pairs.join(match_stats, ["query_id", "id"], "left")
    joined = lookup_join(
        lookup_join(joined, query_stats, "query_id", "left", queries.weights_bytes),
        index.pages,
        "id",
    )
    pair_features = joined.withColumns(
        {
            "score": F.expr("coalesce(score, 0D)"),
            "m": F.expr("coalesce(m, 0)"),
            "relative_score": F.expr("coalesce(try_divide(score, total_weight), 0D)"),
            "coverage": F.expr("coalesce(n_found / n_asked, 0D)"),
        }
    )
    return checkpoint(pair_features.drop("n_found", "n_asked", "total_weight"))


def build_ranking_examples(
    judgments: DataFrame, pages: DataFrame, queries: QuerySet
) -> DataFrame:
    """Build training examples with ``add_pair_features`` from page ``content``, ``title`` and namespace ``ns``."""
    titles = pages.selectExpr("id", "title AS content")
    content_features, title_features = run_concurrently(
        pages.sparkSession,
        lambda: add_pair_features(
            judgments,
            index_pages(pages.select("id", "content", "ns"), queries=queries),
            queries,
        ),
        lambda: add_pair_features(
            judgments, index_pages(titles, queries=queries), queries
        ),
    )
    return content_features.join(
        title_features.selectExpr("query_id", "id", "coverage AS title_coverage"),
        ["query_id", "id"],
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def fit_cross_validated_ranker(
    examples: DataFrame,
    n_folds: int = 5,
    features: Sequence[str] = RANKING_FEATURES,
    penalty: float = 10.0,
) -> tuple[DataFrame, Weights]:
    """Fit a ranker that orders each query's pages by ``grade``, using pairwise least squares (Pahikkala et al., 2007).

    Returns the examples with their query's ``fold`` and an out-of-fold ``learned_score``, and the weights
    fitted on all folds. The pairwise squared error is derived from within-query covariances, so pairs
    are never materialized and all models are fitted from a single pass over the data.
    """
    columns = [*features, "double(grade)"]
    examples = examples.withColumn("fold", F.expr(f"int(pmod(query_id, {n_folds}))"))
    moments = [
        f"sum(({x}) * ({y})) - sum({x}) * sum({y}) / count(*)"
        for x, y in combinations_with_replacement(columns, 2)
    ]
    query_moments = examples.groupBy("fold", "query_id").agg(
        F.expr(f"array(count(*), {', '.join(moments)}) AS moments")
    )
    fold_moments = (
        query_moments.selectExpr("fold", "posexplode(moments)")
        .groupBy("fold", "pos")
        .sum("col")
    )
    totals = np.zeros((n_folds, 1 + len(moments)))
    for fold, position, value in fold_moments.collect():
        totals[fold, position] = value

    def fit(fold_totals: np.ndarray) -> Weights:
        n_examples, *upper_triangle = fold_totals.sum(axis=0)
        scatter = _to_symmetric_matrix(upper_triangle, len(columns))
        gram, target = scatter[:-1, :-1], scatter[:-1, -1]
        # Scaling the penalty by each feature's variance makes it invariant to feature scale.
        ridge = np.diag(penalty * np.diag(gram) / max(n_examples, 1) + 1e-6)
        return dict(zip(features, np.linalg.solve(gram + ridge, target), strict=True))

    fold_scores = array(
        *(linear_score(fit(np.delete(totals, fold, axis=0))) for fold in range(n_folds))
    )
    return examples.withColumn("learned_score", get(fold_scores, "fold")), fit(totals)


def fit_calibration(
    examples: DataFrame,
    features: Sequence[str] = CALIBRATION_FEATURES,
    penalty: float = 1.0,
    max_iterations: int = 100,
) -> Weights:
    """Fit a logistic regression for ``relevant`` by Newton's method. The first feature is the unpenalized intercept.

    Minimizes the total log loss plus ``penalty / 2`` times the squared L2 norm of the other weights. If all
    examples have the same label, the intercept is infinite and the probability is exactly 0 or 1.
    """
    n_features = len(features)
    n_positive, n_negative = examples.selectExpr(
        "count_if(relevant)", "count_if(NOT relevant)"
    ).first()
    weights = np.zeros(n_features)
    if not (n_positive and n_negative):
        weights[0] = np.inf if n_positive else -np.inf
        return dict(zip(features, weights, strict=True))

    ridge = np.diag([0.0] + [penalty] * (n_features - 1))
    loss_and_derivative_exprs = [
        "greatest(if(relevant, -z, z), 0) + log1p(exp(-abs(z)))",
        *(f"(p - double(relevant)) * ({x})" for x in features),
        *(
            f"p * (1 - p) * ({x}) * ({y})"
            for x, y in combinations_with_replacement(features, 2)
        ),
    ]
    weights[0] = np.log(n_positive / n_negative)
    step, best_loss = np.zeros(n_features), np.inf
    for _ in range(max_iterations):
        trial_weights = weights - step
        scored = examples.withColumn(
            "z", linear_score(dict(zip(features, trial_weights, strict=True)))
        )
        loss, *derivatives = (
            scored.selectExpr("*", "1 / (1 + exp(-z)) AS p")
            .selectExpr(*(f"sum({expr})" for expr in loss_and_derivative_exprs))
            .first()
        )
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            _to_symmetric_matrix(derivatives[n_features:], n_features) + ridge,
            derivatives[:n_features] + ridge @ weights,
        )
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(features, weights - step, strict=True))
