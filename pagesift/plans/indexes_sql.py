"""DuckDB reference queries for the ``indexes`` jobs."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.indexes import FOLD_DAY, INDEX_QUERY
from pagesift.plans.sql_fragments import (
    ARTICLE_POSTINGS,
    ARTICLE_TERMS,
    ARTICLE_TOKENS,
    analyzed,
    terms,
    tokens,
    top_k,
)

BUILD_INVERTED_INDEX = f"SELECT term, id, tf, dl, df FROM {ARTICLE_POSTINGS}"

SEARCH_STORED_INDEX = f"""SELECT rank, id, score, title
    FROM {top_k(sql.scores(ARTICLE_TERMS, sql.single_query_terms(INDEX_QUERY, terms()), k1=1.2, b=0.5), 100)}
    JOIN articles USING (id)"""

VERIFY_INDEX = f"""SELECT 'pages' AS subject, count(*) AS n_checked, 0::BIGINT AS n_faulty FROM articles
    UNION ALL SELECT 'terms', count(*), 0 FROM {sql.term_stats(ARTICLE_TERMS)}
    UNION ALL SELECT 'corpus', 1, 0"""

POSITIONAL_INDEX = f"""SELECT term, id, count(*) AS tf, list(place::INT ORDER BY place) AS positions
    FROM (SELECT id, unnest(words) AS term, unnest(range(len(words))) AS place FROM {ARTICLE_TERMS}) GROUP BY ALL"""

POSTING_BLOCKS = f"""WITH
    cut AS (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY id) - 1) // 128 AS block_no
        FROM {ARTICLE_POSTINGS}),
    coded AS (SELECT *, coalesce(id - lag(id) OVER (PARTITION BY term, block_no ORDER BY id), 0) AS gap FROM cut)
    SELECT term, block_no, min(id) AS first_id, max(id) AS last_id, list(gap ORDER BY id) AS gaps,
        list(tf ORDER BY id) AS tfs, max(sat) AS max_sat
    FROM coded GROUP BY ALL"""

CHAMPION_LISTS = f"SELECT term, rank, id, sat, df FROM {top_k(ARTICLE_POSTINGS, 20, 'term', 'round(sat, 6) DESC, id')}"

APPLY_PAGE_EDITS = f"SELECT *, len({tokens()})::INT AS dl FROM {sql.edited_pages()}"

REFRESH_INDEX = f"""SELECT term, coalesce(b.df, 0) AS df_before, coalesce(a.df, 0) AS df_after,
        coalesce(b.cf, 0) AS cf_before, coalesce(a.cf, 0) AS cf_after
    FROM {sql.term_stats(ARTICLE_TERMS)} b
        FULL JOIN {sql.term_stats(analyzed(sql.edited_pages(), terms()))} a USING (term)
    WHERE df_before != df_after OR cf_before != cf_after"""


def _snapshot_hits(snapshot_no: int, feed: str) -> str:
    # Use a CTE for the pages: in a joined subquery, `rank` would resolve to the hit's rank instead of the edit's.
    scored = sql.scores(analyzed("snapshot_pages", terms()), sql.SAVED_QUERY_TERMS)
    with_counts = (
        f"(SELECT *, count(*) OVER (PARTITION BY query_id) AS n_matches FROM {scored})"
    )
    return f"""(WITH snapshot_pages AS MATERIALIZED {sql.edited_pages(feed)}
        SELECT {snapshot_no} AS snapshot_no, query_id, rank, id, score, n_matches, rev_id
        FROM {top_k(with_counts)} JOIN snapshot_pages USING (id))"""


COMPACT_LIVE_INDEX = f"""{_snapshot_hits(1, f"(FROM page_edits WHERE received_at < '{FOLD_DAY}')")}
    UNION ALL {_snapshot_hits(2, "page_edits")}"""

STALE_INDEX_REPORT = f"""SELECT id,
        CASE WHEN s.words IS NULL THEN 'missing' WHEN c.words IS NULL THEN 'orphan' ELSE 'stale' END AS status,
        coalesce(list_unique(list_filter(c.words, lambda w: NOT list_contains(coalesce(s.words, []), w))), 0)::INT
            AS n_added,
        coalesce(list_unique(list_filter(s.words, lambda w: NOT list_contains(coalesce(c.words, []), w))), 0)::INT
            AS n_removed
    FROM {ARTICLE_TOKENS} s FULL JOIN {analyzed(sql.edited_pages(), tokens())} c USING (id)
    WHERE s.words IS DISTINCT FROM c.words"""
