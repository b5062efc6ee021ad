"""Break down the scores of query-page pairs into per-term contributions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from pagesift.functions.analysis import COMPAT
from pagesift.functions.bm25 import Bm25
from pagesift.operators.index import Index
from pagesift.operators.joins import lookup_join, filter_by_ids
from pagesift.operators.matching import compute_term_weights
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint


def explain_scores(
    pairs: DataFrame, index: Index, queries: QuerySet, params: Bm25 = Bm25()
) -> DataFrame:
    """Return one row per ``query_id, id`` pair and query term, including terms absent from the page.

    Each row has the term's ``qtf, tf, dl, idf, sat`` and its ``term_score``. A pair's term scores sum
    to its total score.
    """
    index = index.for_queries(queries)
    pairs = checkpoint(pairs.select("query_id", "id"))
    page_lengths = checkpoint(filter_by_ids(index.pages.select("id", "dl"), pairs))
    term_counts = checkpoint(
        filter_by_ids(index.postings.select("id", "term", "tf"), pairs)
    )

    breakdown = lookup_join(pairs, page_lengths, "id")
    breakdown = lookup_join(
        breakdown,
        compute_term_weights(index, queries),
        "query_id",
        table_bytes=queries.weights_bytes,
    )
    breakdown = lookup_join(breakdown, term_counts, ["id", "term"], "left")
    breakdown = breakdown.withColumns(
        {
            "sat": coalesce(params.sat(index.avgdl), lit(0.0)),
            "tf": expr("coalesce(tf, 0)"),
        }
    )
    score_expr = "qtf * (idf + sat)" if index.mode == COMPAT else "qtf * idf * sat"
    return breakdown.selectExpr(
        "query_id",
        "id",
        "term",
        "qtf",
        "tf",
        "dl",
        "idf",
        "sat",
        f"{score_expr} AS term_score",
    )
