"""Multi-field search with BM25F (Robertson, Zaragoza and Taylor, 2004)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagesift.functions.analysis import STANDARD
from pagesift.functions.bm25 import Bm25
from pagesift.operators import corpus, ranking
from pagesift.operators.index import Index, index_pages
from pagesift.operators.joins import union_all
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint


def search_bm25f(
    pages: DataFrame,
    queries: QuerySet,
    boosts: Mapping[str, float],
    k: int = 10,
    params: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top ``k`` pages per query, weighting each text column by its value in ``boosts``.

    Term frequencies are normalized by field length, summed across fields, and saturated once.
    Document frequency counts the pages that contain the term in any field.
    """
    field_postings = []
    for field, boost in boosts.items():
        index = index_pages(
            pages.select("id", col(field).alias("content")), STANDARD, queries
        )
        weighted_tf = boost * col("tf") / params.length_norm(col("dl"), index.avgdl)
        field_postings.append(
            index.postings.select("term", "id", weighted_tf.alias("tf"))
        )

    # The merged term frequencies are already normalized, so rank with length normalization disabled (b=0).
    postings = (
        union_all(field_postings)
        .groupBy("term", "id")
        .agg(F.sum("tf").alias("tf"), lit(0).alias("dl"))
    )
    postings = checkpoint(postings)
    merged_index = Index(
        STANDARD,
        index.pages,
        postings,
        corpus.term_statistics(postings),
        index.n_docs,
        0,
        index.vocabulary,
    )
    return ranking.top_hits(merged_index, queries, k, Bm25(params.k1, b=0.0))
