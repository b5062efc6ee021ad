"""Jobs that evaluate and tune ranking against relevance judgments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagesift.functions.bm25 import Bm25
from pagesift.operators import evaluation, ranking
from pagesift.operators.index import Index, prepare_both_modes
from pagesift.operators.joins import union_all
from pagesift.operators.queries import QuerySet
from pagesift.plans.labels import read_judged_pairs
from pagesift.sources.tables import read_articles, read_queries, read_table

GRID = tuple(Bm25(k1, b) for k1 in (1.2, 1.5, 2.0) for b in (0.25, 0.5, 0.75, 1.0))


def _prepare_searches(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[Index, QuerySet]]:
    return prepare_both_modes(
        read_articles(spark, data_dir), read_queries(spark, data_dir)
    )


def _get_top_hits_by_mode(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        mode: ranking.top_hits(*search)
        for mode, search in _prepare_searches(spark, data_dir).items()
    }


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, reciprocal rank and NDCG at k=10 per mode for each query with a relevant article."""
    rankings = _get_top_hits_by_mode(spark, data_dir)
    hits = union_all(
        hits.withColumn("mode", lit(mode)) for mode, hits in rankings.items()
    )
    metrics = evaluation.ranking_metrics(
        hits, read_judged_pairs(spark, data_dir), "mode", list(rankings)
    )
    return metrics.withColumnsRenamed(
        {name: f"{name}_at_10" for name in ("precision", "recall", "ndcg")}
    )


def parameter_sweep(
    spark: SparkSession, data_dir: str, grid: Sequence[Bm25] = GRID
) -> DataFrame:
    """Compute mean NDCG@10 for each ``k1`` and ``b`` setting in both modes, flagging the best per mode."""
    judgments = read_judged_pairs(spark, data_dir)
    return union_all(
        evaluation.run_grid_search(*search, judgments, grid)
        for search in _prepare_searches(spark, data_dir).values()
    )


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ``compat`` and ``standard`` top 10 rankings for each saved query."""
    return evaluation.compare_rankings(
        read_queries(spark, data_dir), _get_top_hits_by_mode(spark, data_dir)
    )


def judgment_pool(spark: SparkSession, data_dir: str, depth: int = 50) -> DataFrame:
    """Return the unjudged matching articles ranked in the top ``depth`` by either mode."""
    rankings = {
        mode: ranking.top_matches(*search, depth)
        for mode, search in _prepare_searches(spark, data_dir).items()
    }
    return evaluation.unjudged_pool(rankings, read_table(spark, data_dir, "judgments"))
