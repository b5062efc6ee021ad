"""DuckDB reference queries for the final state of the ``streams`` jobs, computed in batch over the full feeds."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.ingestion_sql import json_pages
from pagesift.plans.sql_fragments import analyzed, terms, tokens, top_k
from pagesift.plans.usage_sql import SEARCHES

STREAM_DUMP_INGEST = f"""SELECT file_path, id, title, {tokens()} AS words_clean FROM {json_pages("folder = 'input'")}"""

STREAM_PAGE_UPSERTS = f"""SELECT page_id, rev_id, edit_kind = 'delete' AS deleted,
        CASE WHEN NOT deleted THEN title END AS title, CASE WHEN NOT deleted THEN {tokens()} END AS words_clean
    FROM {top_k("page_edits", 1, "page_id", "edited_at DESC, rev_id DESC")}"""

STREAM_TERM_STATS = (
    f"SELECT * FROM {sql.term_stats(analyzed(sql.edited_pages(), terms()))}"
)

STREAM_QUERY_ALERTS = f"""WITH
    versions AS (SELECT DISTINCT rev_id, page_id, {terms()} AS words FROM page_edits WHERE edit_kind != 'delete')
    SELECT q.id AS query_id, rev_id, page_id,
        len(list_filter(v.words, lambda t: list_contains(q.words, t))) AS occurrences
    FROM {analyzed("saved_queries", terms())} q
        JOIN versions v ON len(q.words) > 0 AND list_has_all(v.words, q.words)"""

STREAM_SEARCH_ANSWERS = f"""WITH
    searches AS MATERIALIZED {SEARCHES},
    forms AS (SELECT DISTINCT query AS id, words FROM searches),
    answers AS (SELECT query_id AS query, list(id ORDER BY rank) AS hit_ids, arg_min(score, rank) AS top_score
        FROM {top_k(sql.scores(sql.ARTICLE_TERMS, sql.query_terms("forms")))} GROUP BY ALL)
    SELECT search_id, coalesce(hit_ids, []) AS hit_ids, top_score
    FROM (SELECT DISTINCT search_id FROM search_log)
        LEFT JOIN searches USING (search_id) LEFT JOIN answers USING (query)"""

STREAM_TRENDING_TERMS = f"""WITH
    daily AS (SELECT search_day, term, count(DISTINCT search_id) AS n_searches
        FROM (SELECT search_id, searched_at::DATE AS search_day, unnest(words) AS term FROM {SEARCHES}) GROUP BY ALL)
    SELECT today.*, coalesce(yesterday.n_searches, 0) AS n_before
    FROM daily today LEFT JOIN daily yesterday
        ON yesterday.term = today.term AND yesterday.search_day = today.search_day - 1
    WHERE today.n_searches >= 3 AND today.n_searches >= 3 * n_before"""

STREAM_SEARCH_SESSIONS = """WITH
    pauses AS (SELECT *, searched_at > lag(searched_at) OVER in_order + INTERVAL 30 MINUTE AS opens
        FROM (SELECT DISTINCT * FROM search_log WHERE user_id IS NOT NULL)
        WINDOW in_order AS (PARTITION BY user_id ORDER BY searched_at, search_id)),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY searched_at, search_id)
        AS session_no
        FROM pauses)
    SELECT user_id, first(search_id ORDER BY searched_at, search_id) AS first_search_id, count(*) AS n_searches,
        count(opened_id) AS n_opened, epoch_us(max(searched_at)) - epoch_us(min(searched_at)) AS duration_us,
        last(opened_id IS NULL ORDER BY searched_at, search_id) AS abandoned
    FROM numbered GROUP BY user_id, session_no"""
