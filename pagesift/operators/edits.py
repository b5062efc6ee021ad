"""Process the corpus change feed: deduplicate edits, build point-in-time indexes and detect stale pages.

An edit has ``rev_id, page_id, edit_kind, title, content, edited_at``. A page's latest edit is the one
with the greatest ``edited_at``, with ties broken by ``rev_id``, regardless of duplicate or late delivery.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pagesift.functions import analysis
from pagesift.operators import corpus
from pagesift.operators.index import Index, count_words, build_index_from_counts
from pagesift.operators.joins import filter_by_ids
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint


def get_latest_edits(edits: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest edit per page and ``group_cols``, with ``id, edited_at, rev_id, deleted, title, content``.

    Partial aggregation means each task shuffles only one row per group, even for a heavily edited page.
    """
    edit_struct = (
        "struct(edited_at, rev_id, edit_kind = 'delete' AS deleted, title, content)"
    )
    latest = edits.groupBy(col("page_id").alias("id"), *group_cols).agg(
        expr(f"max({edit_struct}) AS edit")
    )
    return latest.select("id", *group_cols, "edit.*")


def indexes_as_of(
    pages: DataFrame,
    edits: DataFrame,
    days: Sequence[date],
    mode: str,
    queries: QuerySet | None = None,
) -> dict[date, Index]:
    """Build a point-in-time index of ``pages`` for each day, applying the edits made before 00:00 that day.

    Each page version is analyzed once and reused for every day on which it was current.
    """
    days = sorted(set(days))
    # A version is valid from the first snapshot day after its edit until the page's next version.
    since_expr = " + ".join(
        ["0", *(f"int(edited_at >= TIMESTAMP_NTZ '{day}')" for day in days)]
    )
    edits_in_range = edits.withColumn("since", expr(since_expr)).filter(
        f"since < {len(days)}"
    )
    until_expr = (
        f"lead(since, 1, {len(days)}) OVER (PARTITION BY id ORDER BY since) AS until"
    )
    edited_versions = get_latest_edits(edits_in_range, "since").selectExpr(
        "id", "deleted", "content", "since", until_expr
    )

    first_edits = edits_in_range.groupBy(col("page_id").alias("id")).agg(
        F.min("since").alias("until")
    )
    vocabulary = queries.vocabulary if queries else None

    def analyze_and_count(versions: DataFrame) -> DataFrame:
        return count_words(corpus.analyze(versions, mode).drop("content"), vocabulary)

    base_versions = analyze_and_count(pages.select("id", "content")).join(
        first_edits, "id", "left"
    )
    base_versions = base_versions.withColumns(
        {"since": lit(0), "until": expr(f"coalesce(until, {len(days)})")}
    )
    versions = checkpoint(
        base_versions.unionByName(
            analyze_and_count(edited_versions.filter("NOT deleted").drop("deleted"))
        )
    )
    return {
        day: build_index_from_counts(
            versions.filter(f"since <= {i} AND {i} < until").drop("since", "until"),
            mode,
            vocabulary,
        )
        for i, day in enumerate(days)
    }


def find_stale_pages(token_table: DataFrame, edits: DataFrame) -> DataFrame:
    """Find pages whose stored tokens differ from their tokens after applying ``edits``.

    ``status`` is ``missing`` (not stored), ``orphan`` (stored but since deleted) or ``stale`` (tokens changed).
    ``n_added`` and ``n_removed`` count the distinct tokens that reindexing would add and remove.
    Only edited pages can differ, so no other page is read.
    """
    current = when(expr("NOT deleted"), analysis.tokens("content"))
    current = checkpoint(get_latest_edits(edits).select("id", current.alias("current")))
    stored = filter_by_ids(token_table, current).selectExpr(
        "id", "words_clean AS stored"
    )
    mismatches = current.join(stored, "id", "left").filter("NOT current <=> stored")
    return mismatches.selectExpr(
        "id",
        "CASE WHEN stored IS NULL THEN 'missing' WHEN current IS NULL THEN 'orphan' ELSE 'stale' END AS status",
        "size(array_except(coalesce(current, array()), coalesce(stored, array()))) AS n_added",
        "size(array_except(coalesce(stored, array()), coalesce(current, array()))) AS n_removed",
    )
