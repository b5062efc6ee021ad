"""DuckDB reference queries for the ``search`` jobs."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.search import PAST_DAYS
from pagesift.plans.single_query_sql import TEXT_TABLE
from pagesift.plans.sql_fragments import (
    ARTICLE_POSTINGS,
    ARTICLE_TERMS,
    SAVED_QUERY_TERMS,
    STANDARD_SCORES,
    analyzed,
    query_terms,
    scores,
    terms,
    top_k,
)

_HIT_COLUMNS = "query_id, rank, id, score"
_RAW_QUERY_TOKENS = f"(SELECT id AS query_id, unnest(regexp_split_to_array(content, '{sql.WHITESPACE_PATTERN}')) AS piece FROM saved_queries)"
_TERM_POSITIONS = f"(SELECT id, unnest(words) AS term, unnest(range(len(words)))::INT AS place FROM {ARTICLE_TERMS})"


def _with_match_count(relation: str) -> str:
    return f"(SELECT *, count(*) OVER (PARTITION BY query_id) AS n_matches FROM {relation})"


def _hits_with_analyzer(analyzer_expr: str) -> str:
    scored = scores(
        analyzed("articles", analyzer_expr),
        query_terms(analyzed("saved_queries", analyzer_expr)),
    )
    return f"SELECT {_HIT_COLUMNS} FROM {top_k(scored)}"


BATCH_SEARCH = f"SELECT {_HIT_COLUMNS} FROM {top_k(sql.COMPAT_SCORES)}"

BATCH_SEARCH_STANDARD = (
    f"SELECT {_HIT_COLUMNS}, n_matches FROM {top_k(_with_match_count(STANDARD_SCORES))}"
)

SCORE_BREAKDOWN = f"""SELECT query_id, id, term AS token, qtf, tf, dl, idf, sat, term_score
    FROM {sql.term_scores(sql.ARTICLE_TOKENS, sql.SAVED_QUERY_TOKENS, "compat")}
        SEMI JOIN ({BATCH_SEARCH}) USING (query_id, id)"""

PASSAGE_SEARCH = f"""WITH passages AS (SELECT item_id AS id, text AS content FROM benchmark)
    SELECT query_id AS item_id, rank, id AS doc_id, score
    FROM {top_k(scores(analyzed(TEXT_TABLE, terms()), query_terms(analyzed("passages", terms()))))}"""

BOOLEAN_SEARCH = f"""WITH
    signed AS (SELECT query_id, piece[1] AS sign, unnest({terms("piece")}) AS term FROM {_RAW_QUERY_TOKENS}),
    scoring AS (SELECT query_id, term, count(*) AS qtf FROM signed WHERE sign != '-' GROUP BY ALL),
    accepted AS (SELECT s.* FROM {scores(ARTICLE_TERMS, "scoring")} s JOIN {ARTICLE_TERMS} a USING (id)
        ANTI JOIN signed w ON w.query_id = s.query_id
            AND CASE sign WHEN '+' THEN NOT list_contains(words, term) WHEN '-' THEN list_contains(words, term) END)
    SELECT {_HIT_COLUMNS}, n_matches FROM {top_k(_with_match_count("accepted"))}"""

PREFIX_SEARCH = f"""WITH
    prefixes AS (SELECT query_id, {sql.cleaned("piece")} AS head FROM {_RAW_QUERY_TOKENS} WHERE piece LIKE '%*' AND head != ''),
    reached AS (SELECT DISTINCT query_id, term
        FROM prefixes JOIN {sql.term_stats(ARTICLE_TERMS)} ON starts_with(term, head)),
    plain AS (SELECT query_id, unnest({terms("piece")}) FROM {_RAW_QUERY_TOKENS}
        WHERE piece NOT LIKE '%*' AND query_id IN (SELECT query_id FROM prefixes)),
    expanded AS (SELECT *, 1 AS qtf FROM (FROM reached UNION FROM plain))
    SELECT {_HIT_COLUMNS}, (SELECT count(*) FROM reached WHERE query_id = hits.query_id) AS n_expanded
    FROM {top_k(scores(ARTICLE_TERMS, "expanded"))} hits"""

PHRASE_SEARCH = f"""SELECT q.id AS query_id, a.id, count(*) AS occurrences, min(place) AS first_pos
    FROM {analyzed("saved_queries", terms())} q JOIN {_TERM_POSITIONS} p ON p.term = q.words[1]
        JOIN {ARTICLE_TERMS} a ON a.id = p.id
    WHERE len(q.words) > 1 AND a.words[place + 1 : place + len(q.words)] = q.words GROUP BY ALL"""

PROXIMITY_SEARCH = f"""WITH
    asked AS (SELECT *, count(*) OVER (PARTITION BY query_id) AS n_terms FROM {SAVED_QUERY_TERMS} QUALIFY n_terms > 1),
    found AS MATERIALIZED (SELECT * FROM asked JOIN {_TERM_POSITIONS} USING (term)),
    covers AS (SELECT query_id, id, span::INT AS span, s.place AS start_pos
        FROM found s CROSS JOIN range(1, 11) spans(span) JOIN found e USING (query_id, id)
        WHERE e.place BETWEEN s.place AND s.place + span - 1
        GROUP BY ALL HAVING count(DISTINCT e.term) = max(e.n_terms))
    SELECT query_id, id, span, start_pos FROM {top_k("covers", 1, "query_id, id", "span, start_pos")}"""

FILTERED_SEARCH = f"""WITH eligible AS (SELECT * FROM {STANDARD_SCORES}
        WHERE id IN (SELECT id FROM articles WHERE ns = 0 AND revised_at >= '2024-01-01'))
    SELECT {_HIT_COLUMNS} FROM {top_k("eligible")}"""


def _weighted_field_tf(field: str, boost: int) -> str:
    docs = analyzed("articles", terms(field))
    return f"""SELECT term, id, {boost} * tf / (0.25 + 0.75 * dl / (SELECT avg(len(words)) FROM {docs})) AS x
        FROM {sql.postings(docs)}"""


FIELDED_SEARCH = f"""WITH
    blended AS (SELECT term, id, sum(x) AS w, count(*) OVER (PARTITION BY term) AS df
        FROM ({_weighted_field_tf("title", 3)} UNION ALL {_weighted_field_tf("content", 1)}) GROUP BY term, id),
    scored AS (SELECT query_id, id,
            sum(qtf * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) * 2.5 * w / (w + 1.5)) AS score
        FROM blended JOIN {SAVED_QUERY_TERMS} USING (term) GROUP BY query_id, id)
    SELECT {_HIT_COLUMNS} FROM {top_k("scored")}"""

STEMMED_SEARCH = _hits_with_analyzer(
    f"""list_transform({terms()}, lambda t: CASE WHEN length(t) < 4 THEN t
        WHEN regexp_matches(t, '[^ae]ies$') THEN t[:-4] || 'y'
            WHEN regexp_matches(t, '[^us]s$') THEN t[:-2] ELSE t END)"""
)

MARKUP_AWARE_SEARCH = rf"""WITH RECURSIVE
    peeled(id, text) AS (
        SELECT id, regexp_replace(regexp_replace(content, '(?s)<!--.*?-->', ' ', 'g'), '(?s)<ref>.*?</ref>', ' ', 'g')
        FROM articles
        UNION SELECT id, regexp_replace(text, '[{{][{{][^{{}}]*[}}][}}]', ' ', 'g') FROM peeled),
    parts AS (SELECT id, regexp_extract_all(arg_min(text, length(text)), '\[\[[^\[\]]*\]\]|\[|[^\[]+') AS parts
        FROM peeled GROUP BY id),
    visible AS (SELECT id, array_to_string(list_transform(parts, lambda p: CASE WHEN p LIKE '[[Category:%' THEN ' '
        WHEN p LIKE '[[%' THEN string_split(p[3:-3], '|')[-1] ELSE p END), '') AS content FROM parts)
    SELECT {_HIT_COLUMNS} FROM {top_k(scores(analyzed("visible", terms()), SAVED_QUERY_TERMS))}"""


def _hits_as_of(day: str) -> str:
    pages = sql.edited_pages(
        f"(SELECT * FROM page_edits WHERE edited_at < DATE '{day}')"
    )
    return f"SELECT DATE '{day}' AS as_of, {_HIT_COLUMNS} FROM {top_k(scores(analyzed(pages, terms()), SAVED_QUERY_TERMS))}"


POINT_IN_TIME_SEARCH = " UNION ALL ".join(
    _hits_as_of(day.isoformat()) for day in PAST_DAYS
)

FEEDBACK_SEARCH = f"""WITH
    weights AS (SELECT query_id, term, sum(idf * tf / dl) AS weight
        FROM {top_k(STANDARD_SCORES)} JOIN {ARTICLE_POSTINGS} USING (id) ANTI JOIN {SAVED_QUERY_TERMS} USING (query_id, term)
        GROUP BY ALL),
    telling AS MATERIALIZED {top_k("weights", 5, "query_id", "round(weight, 6) DESC, term")},
    expanded AS (SELECT query_id, term, qtf::DOUBLE AS qtf FROM {SAVED_QUERY_TERMS}
        UNION ALL SELECT query_id, term, 0.5 FROM telling)
    SELECT {_HIT_COLUMNS}, coalesce(added, []) AS added FROM {top_k(scores(ARTICLE_TERMS, "expanded"))}
    LEFT JOIN (SELECT query_id, list(term ORDER BY rank) AS added FROM telling GROUP BY ALL) USING (query_id)"""

SEARCH_FACETS = f"""WITH facets AS (SELECT query_id, category, count(*) AS n_articles
        FROM {STANDARD_SCORES} JOIN {sql.CATEGORY_TAGS} USING (id) GROUP BY ALL)
    SELECT query_id, rank, category, n_articles FROM {top_k("facets", 5, "query_id", "n_articles DESC, category")}"""

SEARCH_SNIPPETS = f"""WITH
    hits AS (SELECT query_id, id, list_filter(regexp_split_to_array(content, '{sql.WHITESPACE_PATTERN}'), lambda w: w != '') AS raw
        FROM {top_k(STANDARD_SCORES)} JOIN articles USING (id)),
    split AS (SELECT query_id, id, len(raw) AS n, unnest(raw) AS word, unnest(range(len(raw)))::INT AS place FROM hits),
    marked AS MATERIALIZED (SELECT s.*, q.term FROM split s
        LEFT JOIN {SAVED_QUERY_TERMS} q ON q.query_id = s.query_id AND q.term = {terms("word")}[1]),
    windows AS (SELECT query_id, id, (place - back)::INT AS start_word, count(DISTINCT term) AS n_terms,
            count(term) AS n_words
        FROM marked CROSS JOIN range(20) steps(back) WHERE place - back BETWEEN 0 AND greatest(n - 20, 0) GROUP BY ALL)
    SELECT query_id, id, start_word,
        string_agg(CASE WHEN term IS NULL THEN word ELSE '<b>' || word || '</b>' END, ' ' ORDER BY place) AS snippet
    FROM {top_k("windows", 1, "query_id, id", "n_terms DESC, n_words DESC, start_word")} JOIN marked USING (query_id, id)
    WHERE place BETWEEN start_word AND start_word + 19 GROUP BY ALL"""

COLLAPSED_SEARCH = f"""WITH
    grouped AS (SELECT *, coalesce('editor ' || editor_id, 'page ' || id) AS author,
            count(*) OVER (PARTITION BY query_id, author) - 1 AS n_hidden
        FROM {STANDARD_SCORES} JOIN (SELECT id, editor_id FROM articles) USING (id)),
    leaders AS (SELECT * EXCLUDE (rank) FROM {top_k("grouped", 1, "query_id, author")})
    SELECT {_HIT_COLUMNS}, editor_id, n_hidden FROM {top_k("leaders")}"""
