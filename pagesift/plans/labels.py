"""Load relevance labels from a data directory for the evaluation and learning jobs."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.evaluation import judged_pairs
from pagesift.sources.tables import read_table


def read_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest relevance grade for each judged (saved query, article) pair."""
    return judged_pairs(
        *(
            read_table(spark, data_dir, name)
            for name in ("judgments", "saved_queries", "articles")
        )
    )
