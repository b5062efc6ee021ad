"""DuckDB reference queries for the ``usage`` jobs."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.sql_fragments import (
    ARTICLE_TERMS,
    ARTICLE_TOKENS,
    query_terms,
    scores,
    top_k,
)
from pagesift.plans.statistics_sql import ARTICLE_KEYWORDS

SEARCHES = f"""(SELECT *, array_to_string(words, ' ') AS query
    FROM (SELECT *, {sql.terms()} AS words FROM (SELECT DISTINCT * FROM search_log)) WHERE len(words) > 0)"""

_CORPUS_TERM_STATS = sql.term_stats(ARTICLE_TERMS)
_COVERAGE = f"""(SELECT query, count(df) AS n_known, count(*) AS n_terms
    FROM (SELECT DISTINCT query, unnest(words) AS term FROM {SEARCHES}) LEFT JOIN {_CORPUS_TERM_STATS} USING (term) GROUP BY ALL)"""

RESULT_CACHE = f"""WITH
    popular AS MATERIALIZED (SELECT query AS id, words, count(*) AS n_searches FROM {SEARCHES}
        GROUP BY ALL ORDER BY n_searches DESC, id LIMIT 1000),
    scored AS (SELECT *, count(*) FILTER (matched) OVER (PARTITION BY query_id) AS n_matches
        FROM {scores(ARTICLE_TOKENS, query_terms("popular"), "compat")})
    SELECT p.id AS query, n_searches, coalesce(list(h.id ORDER BY rank) FILTER (rank > 0), []) AS hit_ids,
        arg_min(score, rank) AS top_score, coalesce(max(n_matches), 0) AS n_matches
    FROM popular p LEFT JOIN {top_k("scored")} h ON h.query_id = p.id GROUP BY p.id, n_searches"""

REPLAY_SEARCH_LOG = f"""WITH
    opened AS MATERIALIZED (SELECT query, words, opened_id, count(*) AS n_searches FROM {SEARCHES}
        WHERE opened_id IN (SELECT id FROM articles) GROUP BY ALL),
    forms AS (SELECT DISTINCT query AS id, words FROM opened),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS opened_rank
        FROM {scores(ARTICLE_TERMS, query_terms("forms"))})
    SELECT query, opened_id, n_searches, opened_rank, score
    FROM opened LEFT JOIN ranked ON query_id = query AND id = opened_id"""

PAGE_FINDABILITY = f"""WITH
    forms AS MATERIALIZED (SELECT query AS id, words, count(*) AS n FROM {SEARCHES} GROUP BY ALL),
    scored AS MATERIALIZED {scores(ARTICLE_TERMS, query_terms("forms"))},
    hits AS (SELECT h.id, rank, n FROM {top_k("scored")} h JOIN forms ON forms.id = query_id)
    SELECT id, CASE WHEN count(rank) > 0 THEN 'found' WHEN id IN (SELECT id FROM scored) THEN 'outranked'
            WHEN max(len(words)) > 0 THEN 'unasked' ELSE 'empty' END AS status,
        count(rank) AS n_queries, coalesce(sum(n), 0)::BIGINT AS n_searches, min(rank) AS best_rank
    FROM {ARTICLE_TERMS} LEFT JOIN hits USING (id) GROUP BY id"""

ZERO_HIT_QUERIES = f"""SELECT query, count(*) AS n_searches, count(DISTINCT user_id) AS n_users,
        max(searched_at)::DATE AS last_day
    FROM {SEARCHES} JOIN {_COVERAGE} USING (query) WHERE n_known = 0 GROUP BY query"""

SPELLING_SUGGESTIONS = f"""WITH
    known AS MATERIALIZED {_CORPUS_TERM_STATS},
    typos AS MATERIALIZED (SELECT term, count(DISTINCT search_id) AS n_searches
        FROM (SELECT search_id, unnest(words) AS term FROM {SEARCHES}) ANTI JOIN known USING (term) GROUP BY ALL),
    candidates AS (SELECT t.term, k.term AS suggestion, levenshtein(t.term, k.term)::INT AS distance, df
        FROM typos t CROSS JOIN range(-2, 3) shifts(shift) JOIN known k ON length(k.term) = length(t.term) + shift
        WHERE distance <= CASE WHEN length(t.term) <= 4 THEN 1 ELSE 2 END)
    SELECT term, n_searches, suggestion, distance, df
    FROM typos LEFT JOIN {top_k("candidates", 1, "term", "distance, df DESC, suggestion")} USING (term)"""

DID_YOU_MEAN = f"""WITH
    fixes AS (SELECT term, suggestion, distance FROM ({SPELLING_SUGGESTIONS})),
    typed AS (SELECT query, count(*) AS n_searches, unnest(words) AS term, unnest(range(len(words))) AS place
        FROM {SEARCHES} GROUP BY query, words)
    SELECT query, n_searches, string_agg(coalesce(suggestion, term), ' ' ORDER BY place) AS corrected,
        sum(distance)::BIGINT AS n_edits
    FROM typed LEFT JOIN fixes USING (term) GROUP BY ALL HAVING n_edits > 0"""

QUERY_COMPLETIONS = f"""WITH
    offered AS (SELECT query, count(DISTINCT user_id) AS n_users FROM {SEARCHES} JOIN {_COVERAGE} USING (query)
        WHERE n_known = n_terms GROUP BY query HAVING n_users >= 2),
    typed AS (SELECT query[:n] AS prefix, query, n_users
        FROM (SELECT *, unnest(range(1, length(query) + 1)) AS n FROM offered))
    SELECT prefix, rank, query, n_users FROM {top_k("typed", 5, "prefix", "n_users DESC, query")}"""

RELATED_SEARCHES = f"""WITH
    steps AS (SELECT *, lead(query) OVER later AS next_query, lead(searched_at) OVER later AS next_at
        FROM {SEARCHES} WHERE user_id IS NOT NULL
            WINDOW later AS (PARTITION BY user_id ORDER BY searched_at, search_id)),
    rewordings AS (SELECT query, next_query, count(DISTINCT user_id) AS n_users FROM steps
        WHERE query != next_query AND next_at <= searched_at + INTERVAL 5 MINUTE GROUP BY ALL HAVING n_users >= 2)
    SELECT query, rank, next_query, n_users FROM {top_k("rewordings", 3, "query", "n_users DESC, next_query")}"""

MORE_LIKE_THIS = f"""WITH
    sources AS (SELECT opened_id AS id FROM search_log WHERE opened_id IN (SELECT id FROM articles)
        GROUP BY opened_id ORDER BY count(DISTINCT search_id) DESC, opened_id LIMIT 100),
    own_terms AS (SELECT id AS query_id, term, 1 AS qtf FROM ({ARTICLE_KEYWORDS}) SEMI JOIN sources USING (id)),
    rivals AS (SELECT * FROM {scores(ARTICLE_TERMS, "own_terms")} WHERE id != query_id)
    SELECT query_id AS source_id, rank, id, score FROM {top_k("rivals", 5)}"""
