"""Graph operators over wiki markup: links, redirects and categories.

Pages have ``id``, ``title`` and ``content``. Every iteration ends in a reliable checkpoint, so losing
an executor requires recomputing at most one iteration.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    isnull,
    lit,
    size,
)

from pagesift import settings
from pagesift.functions import analysis, arrays, markup
from pagesift.operators import corpus, ranking
from pagesift.operators.index import Index
from pagesift.operators.joins import (
    adaptive_join,
    lookup_join,
    row_bytes,
    size_in_bytes,
)
from pagesift.operators.ordering import best_row
from pagesift.operators.queries import QuerySet
from pagesift.sources.tables import empty_table, write_table
from pagesift.workspace import cached, checkpoint, run_concurrently, release_checkpoints


def _resolve_titles(df: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    """Resolve each row's ``title`` to a ``target`` page id, using the smallest id for duplicate titles."""
    title_lookup = (
        pages.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(F.min("id").alias("target"))
    )
    # Skew detection rereads both sides of the join, so checkpoint them to avoid rescanning the page text.
    df, title_lookup = run_concurrently(
        pages.sparkSession, partial(checkpoint, df), partial(checkpoint, title_lookup)
    )
    return lookup_join(df, title_lookup, "title", how)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``source, target, label`` for every link to another page, including duplicates."""
    links = corpus.explode_non_null(
        pages, markup.links("content"), "inside", col("id").alias("source")
    )
    links = links.withColumns(
        {"title": markup.link_target("inside"), "label": markup.link_label("inside")}
    )
    return (
        _resolve_titles(links.drop("inside"), pages)
        .filter("source != target")
        .select("source", "target", "label")
    )


def link_rank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank (Page et al., 1999) for exactly ``iterations`` and return ``id, importance, n_inlinks``.

    Each iteration propagates importance along the links, with map-side aggregation for skewed targets.
    The remaining mass, from teleportation and dangling pages, is distributed uniformly, so it is a scalar.
    The links are partitioned once and never reshuffled, and only the latest iteration is retained.
    """
    outlinks = (
        extract_page_links(pages)
        .groupBy(col("source").alias("id"))
        .agg(collect_set("target").alias("targets"))
    )
    outlinks = write_table(outlinks)
    n_pages = max(pages.count(), 1)
    n_tasks = settings.estimate_task_count(
        pages.sparkSession, outlinks.agg(F.sum(size("targets"))).first()[0] or 0
    )
    inflow, base_importance = (
        empty_table(pages.sparkSession, "id bigint, amount double"),
        1 / n_pages,
    )

    def with_importance(df: DataFrame) -> DataFrame:
        # An array literal is not inlined by codegen, so the generated code compiles once for all iterations.
        base_col = get(lit([base_importance]), isnull("id").cast("int"))
        return df.join(inflow, "id", "left").withColumn(
            "importance", coalesce("amount", lit(0.0)) + base_col
        )

    with cached(
        outlinks.repartition(n_tasks, "id").sortWithinPartitions("id")
    ) as sources:
        for _ in range(iterations):
            contribs = with_importance(sources).selectExpr(
                f"{damping}D * importance / size(targets) AS flow", "targets"
            )
            by_target = contribs.selectExpr("explode(targets) AS id", "flow").groupBy(
                "id"
            )
            previous, inflow = inflow, checkpoint(
                by_target.agg(F.sum("flow").alias("amount"))
            )
            release_checkpoints(previous)
            base_importance = (
                1 - (inflow.agg(F.sum("amount")).first()[0] or 0)
            ) / n_pages

    inlinks = (
        outlinks.selectExpr("explode(targets) AS id")
        .groupBy("id")
        .agg(count("*").alias("n_inlinks"))
    )
    return (
        with_importance(pages.select("id"))
        .drop("amount")
        .join(inlinks, "id", "left")
        .fillna({"n_inlinks": 0})
    )


def search_with_link_boost(
    index: Index, queries: QuerySet, ranks: DataFrame, k: int = 10
) -> DataFrame:
    """Rank all matching pages by ``text_score + ln(1 + N * importance)``, with ``ranks`` from ``link_rank``."""
    boosts = ranks.selectExpr("id", f"ln(1 + {index.n_docs}D * importance) AS boost")
    index = index.for_queries(queries)
    scores = ranking.match_scores(
        index.with_postings(index.postings.join(boosts, "id")), queries, keep=["boost"]
    )
    boosted = scores.selectExpr(
        "query_id", "id", "score + boost AS score", "score AS text_score"
    )
    return ranking.top_k_per_query(boosted, k)


def build_anchor_index(pages: DataFrame, queries: QuerySet | None = None) -> Index:
    """Index each page by the anchor text of its inbound links instead of its own content.

    The anchor text of a heavily linked page is unbounded, so it is aggregated per term and never
    concatenated. Its total length is stored in the row with a null term.
    """
    vocabulary = queries.vocabulary if queries else None
    labels = extract_page_links(pages).select(
        col("target").alias("id"), analysis.terms("label").alias("words")
    )
    words_col = (
        "words"
        if vocabulary is None
        else arrays.keep_words("words", sorted(vocabulary))
    )
    labels = labels.select(
        "id",
        size("words").alias("n_words"),
        array_append(words_col, lit(None)).alias("terms"),
    )
    counts = labels.selectExpr("id", "n_words", "explode_outer(terms) AS term").groupBy(
        "id", "term"
    )
    counts = checkpoint(counts.agg(expr("sum(if(term IS NULL, n_words, 1)) AS tf")))

    lengths = counts.filter("term IS NULL").selectExpr("id", "tf AS dl")
    total_len, n_bytes = lengths.agg(F.sum("dl"), F.sum(row_bytes(lengths))).first()
    terms = counts.filter("term IS NOT NULL")
    return Index(
        mode=analysis.STANDARD,
        pages=pages.select("id").join(lengths, "id", "left").fillna(0),
        postings=lookup_join(terms, lengths, "id", table_bytes=n_bytes or 0),
        term_stats=corpus.term_statistics(terms),
        n_docs=pages.count(),
        total_len=total_len or 0,
        vocabulary=vocabulary,
    )


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Return ``id, status, final_id, hops`` for every redirect; the status is ``ok``, ``broken`` or ``loop``.

    Uses pointer doubling, so a chain of length n takes log n iterations. Each iteration resolves at
    least one chain while any can still terminate, so those left when progress stops are loops.
    """
    redirects = pages.select(
        "id", markup.redirect_target("content").alias("title")
    ).filter("title IS NOT NULL")
    first_hops = _resolve_titles(redirects, pages, "left")
    chains = checkpoint(
        first_hops.selectExpr("id", "target", "1L AS hops", "target IS NULL AS ended")
    )
    prev_n_unresolved = None
    while True:
        n_unresolved, n_bytes = chains.agg(
            expr("count_if(NOT ended)"), F.sum(row_bytes(chains))
        ).first()
        if n_unresolved in (0, prev_n_unresolved):
            break
        prev_n_unresolved = n_unresolved
        successors = chains.selectExpr(
            "id AS target",
            "target AS next_target",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        extended = lookup_join(
            chains.filter("NOT ended"), successors, "target", "left", n_bytes
        ).selectExpr(
            "id",
            "if(next_hops IS NULL, target, next_target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        previous = chains
        chains = checkpoint(chains.filter("ended").union(extended).hint("rebalance"))
        release_checkpoints(previous)

    status_sql = "CASE WHEN NOT ended THEN 'loop' WHEN target IS NULL THEN 'broken' ELSE 'ok' END"
    return chains.withColumn("status", expr(status_sql)).selectExpr(
        "id",
        "status",
        "if(status = 'ok', target, NULL) AS final_id",
        "if(status = 'ok', int(hops), NULL) AS hops",
    )


def rank_with_redirects(
    scores: DataFrame, redirects: DataFrame, k: int = 10
) -> DataFrame:
    """Rank non-redirect pages by the maximum of their own score and the scores of their redirects.

    ``matched_id`` is the page that produced the score. Broken and looping ``redirects`` are excluded.
    """
    pages = adaptive_join(
        scores, redirects.select("id", "status", "final_id"), "id", "left"
    )
    targets = pages.filter("status IS NULL OR status = 'ok'").withColumn(
        "target", coalesce("final_id", "id")
    )
    targets = targets.groupBy("query_id", "target").agg(best_row().alias("best"))
    target_scores = targets.selectExpr(
        "query_id", "target AS id", "best.score", "best.id AS matched_id"
    )
    return ranking.top_k_per_query(target_scores, k)


def find_pages_in_category(pages: DataFrame, root: str) -> DataFrame:
    """Return ``id, depth`` for pages in category ``root`` or its descendants, at their minimum depth."""
    prefix = markup.CATEGORY_PREFIX
    nodes = pages.withColumn(
        "child",
        expr(f"if(title LIKE '{prefix}%', substr(title, {len(prefix) + 1}), NULL)"),
    )
    memberships = checkpoint(
        corpus.explode_non_null(
            nodes, markup.categories("content"), "category", "id", "child"
        )
    )
    edges = checkpoint(
        memberships.filter("child IS NOT NULL").select("category", "child").distinct()
    )

    # Breadth-first search visits each category once, so it terminates even if the graph has cycles.
    visited = pages.sparkSession.sql(
        "SELECT :root AS category, 0 AS depth", {"root": root}
    )
    depth = 0
    while frontier_bytes := size_in_bytes(
        frontier := visited.filter(f"depth = {depth}")
    ):
        children = lookup_join(edges, frontier, "category", table_bytes=frontier_bytes)
        candidates = visited.union(children.selectExpr("child", "depth + 1"))
        previous = visited
        visited = checkpoint(
            candidates.groupBy("category").agg(F.min("depth").alias("depth"))
        )
        release_checkpoints(previous)
        depth += 1
    return (
        lookup_join(memberships, visited, "category")
        .groupBy("id")
        .agg(F.min("depth").alias("depth"))
    )
