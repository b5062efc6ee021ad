"""Reference DuckDB SQL for the ``graph`` jobs."""

from pagesift.plans.graph import ROOT_CATEGORY
from pagesift.plans.sql_fragments import (
    CATEGORY_TAGS,
    SAVED_QUERY_TERMS,
    STANDARD_SCORES,
    scores,
    terms,
    top_k,
)

_TITLES = "(SELECT title, min(id) AS target FROM articles GROUP BY title)"
_N = "(SELECT count(*) FROM articles)"

_LINKS = rf"""(SELECT source, target, inside
    FROM (SELECT id AS source, unnest(regexp_extract_all(content, '\[\[([^\[\]]*)\]\]', 1)) AS inside FROM articles)
    JOIN {_TITLES} ON title = regexp_extract(inside, '^[^|#]*')
    WHERE inside NOT LIKE 'Category:%' AND source != target)"""

_ITERATIONS = ", ".join(
    f"""ranks{n + 1} AS MATERIALIZED (
        SELECT id, 0.15 / {_N} + 0.85 * (coalesce(inflow, 0)
            + (SELECT coalesce(sum(importance), 0) FROM ranks{n} ANTI JOIN edges ON id = source) / {_N}) AS importance
        FROM articles LEFT JOIN (SELECT target AS id, sum(importance / n_out) AS inflow
            FROM edges JOIN ranks{n} ON id = source GROUP BY target) USING (id))"""
    for n in range(20)
)

LINK_RANK = f"""WITH
    edges AS MATERIALIZED (SELECT source, target, count(*) OVER (PARTITION BY source) AS n_out
        FROM (SELECT DISTINCT source, target FROM {_LINKS})),
    ranks0 AS (SELECT id, 1 / {_N} AS importance FROM articles), {_ITERATIONS}
    SELECT id, importance, (SELECT count(*) FROM edges WHERE target = id) AS n_inlinks FROM ranks20"""

LINK_BOOSTED_SEARCH = f"""WITH
    boosted AS (SELECT query_id, id, score + ln(1 + {_N} * importance) AS score, s.score AS text_score
        FROM {STANDARD_SCORES} s JOIN ({LINK_RANK}) USING (id))
    SELECT query_id, rank, id, score, text_score FROM {top_k("boosted")}"""

ANCHOR_TEXT_SEARCH = rf"""WITH
    labels AS (SELECT target AS id, regexp_replace(inside, '^[^|]*\|', '') AS label FROM {_LINKS}),
    anchors AS (SELECT id, flatten(list({terms("label")})) AS words
        FROM articles LEFT JOIN labels USING (id) GROUP BY id)
    SELECT query_id, rank, id, score FROM {top_k(scores("anchors", SAVED_QUERY_TERMS))}"""

RESOLVE_REDIRECTS = rf"""WITH RECURSIVE
    redirects AS (SELECT id, target FROM (
            SELECT id, regexp_extract(content, '^(?i:#redirect) *\[\[([^\[\]|#]*)[^\[\]]*\]\]', 1) AS title
                FROM articles
            WHERE regexp_matches(content, '^(?i:#redirect) *\[\[[^\[\]]*\]\]'))
        LEFT JOIN {_TITLES} USING (title)),
    walks(id, path, target) AS (SELECT id, [id], target FROM redirects
        UNION ALL SELECT w.id, list_append(path, r.id), r.target FROM walks w JOIN redirects r ON r.id = w.target
        WHERE NOT list_contains(path, r.id))
    SELECT id, CASE WHEN target IS NULL THEN 'broken' WHEN list_contains(path, target) THEN 'loop'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN target END AS final_id, CASE WHEN status = 'ok' THEN len(path)::INT END AS hops
    FROM {top_k("walks", 1, "id", "len(path) DESC")}"""

REDIRECT_AWARE_SEARCH = f"""WITH
    led AS (SELECT query_id, id, score, coalesce(final_id, id) AS page
        FROM {STANDARD_SCORES} LEFT JOIN ({RESOLVE_REDIRECTS}) USING (id) WHERE coalesce(status, 'ok') = 'ok'),
    credited AS (SELECT query_id, page AS id, score, id AS matched_id FROM {top_k("led", 1, "query_id, page")})
    SELECT query_id, rank, id, score, matched_id FROM {top_k("credited")}"""

CATEGORY_TREE_SEARCH = f"""WITH RECURSIVE
    tags AS MATERIALIZED {CATEGORY_TAGS},
    below(category, depth) AS (SELECT '{ROOT_CATEGORY}', 0
        UNION SELECT title[10:], depth + 1 FROM below JOIN tags USING (category)
        WHERE title LIKE 'Category:%' AND depth < (SELECT count(*) FROM articles WHERE title LIKE 'Category:%')),
    scope AS (SELECT * FROM {STANDARD_SCORES}
        JOIN (SELECT id, min(depth) AS depth FROM tags JOIN below USING (category) GROUP BY id) USING (id))
    SELECT query_id, rank, id, score, depth FROM {top_k("scope")}"""
