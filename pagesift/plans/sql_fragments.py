"""SQL fragments for building the jobs' DuckDB reference queries.

The queries implement the definitions directly and are not optimized, so that the tests have a
reference implementation that shares no logic with the Spark jobs. Each function returns a
scalar expression or a parenthesized subquery.
"""

from pagesift.functions.stop_words import STOP_WORDS

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"
STOP_LIST = ", ".join(f"'{word}'" for word in STOP_WORDS)


def cleaned(text: str) -> str:
    """Return SQL that keeps only ASCII letters and whitespace and lowercases the result."""
    return rf"lower(regexp_replace({text}, '[^a-zA-Z \t\n\x0b\f\r]', '', 'g'))"


def words(text: str) -> str:
    """Return SQL that cleans text and splits it into words, including stop words."""
    trimmed = f"regexp_replace({cleaned(text)}, '{WHITESPACE_PATTERN}+$', '')"
    return f"""CASE WHEN {cleaned(text)} = '' THEN ['']
        WHEN {trimmed} != '' THEN regexp_split_to_array({trimmed}, '{WHITESPACE_PATTERN}') ELSE [] END"""


def tokens(text: str = "content") -> str:
    """Return SQL that tokenizes text and removes stop words, keeping empty tokens."""
    return f"list_filter({words(text)}, lambda w: w NOT IN ({STOP_LIST}))"


def terms(text: str = "content") -> str:
    """Return SQL that tokenizes text and removes stop words and empty tokens."""
    return f"list_filter({words(text)}, lambda w: w NOT IN ('', {STOP_LIST}))"


def analyzed(table: str, words_expr: str) -> str:
    """Return SQL that selects ``id, words`` from a table, computing ``words`` with ``words_expr``."""
    return f"(SELECT id, {words_expr} AS words FROM {table})"


def postings(docs: str) -> str:
    """Return SQL that computes ``term, id, tf, dl`` from ``analyzed`` rows with unique ids."""
    return f"""(SELECT term, id, count(*) AS tf, dl
        FROM (SELECT id, len(words)::INT AS dl, unnest(words) AS term FROM {docs}) GROUP BY ALL)"""


def term_stats(docs: str) -> str:
    """Return SQL that computes ``term, df, cf, idf`` from ``analyzed`` rows with unique ids."""
    return f"""(SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf,
            ln(((SELECT count(*) FROM {docs}) + 1) / (count(*) + 1)) AS idf
        FROM {postings(docs)} GROUP BY term)"""


def query_terms(queries: str) -> str:
    """Return SQL that computes ``query_id, term, qtf`` from ``analyzed`` queries."""
    return f"(SELECT id AS query_id, term, tf AS qtf FROM {postings(queries)})"


def single_query_terms(query: str, words_expr: str) -> str:
    """Return the ``query_terms`` subquery for a single query string."""
    return query_terms(analyzed(f"(SELECT 0 AS id, '{query}' AS content)", words_expr))


def term_scores(
    docs: str, query_term_table: str, mode: str, k1: float = 1.5, b: float = 0.75
) -> str:
    """Return SQL that scores (document, query term) pairs: all pairs in ``compat`` mode, otherwise only matches."""
    if mode == "compat":
        from_clause = "asked CROSS JOIN docs LEFT JOIN held USING (doc, term) LEFT JOIN rarity USING (term)"
        idf = "coalesce(ln((n * m + 1) / (qtf * df + 1)), 0)"
        term_score = "qtf * (idf + sat)"
    else:
        from_clause = "asked JOIN held USING (term) JOIN docs USING (doc) JOIN rarity USING (term)"
        idf = "ln((n + 1) / (df + 1))"
        term_score = "qtf * idf * sat"
    return f"""(WITH
        docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, *, coalesce(len(words), 0)::INT AS dl FROM {docs}),
        asked AS MATERIALIZED (SELECT *, sum(qtf) OVER (PARTITION BY query_id) AS m FROM {query_term_table}),
        held AS (SELECT doc, term, count(*) AS hits FROM (SELECT doc, unnest(words) AS term FROM docs) GROUP BY ALL),
        rarity AS (SELECT term, count(*) AS df FROM held GROUP BY term)
        SELECT query_id, id, term, qtf, coalesce(hits, 0) AS tf, dl, {idf} AS idf,
            coalesce(hits * ({k1}::DOUBLE + 1) / (hits + {k1} * (1 - {b} + {b} * dl / avgdl)), 0) AS sat,
            {term_score} AS term_score
        FROM {from_clause} CROSS JOIN (SELECT count(*) AS n, avg(dl) AS avgdl FROM docs))"""


def scores(
    docs: str,
    query_term_table: str,
    mode: str = "standard",
    k1: float = 1.5,
    b: float = 0.75,
) -> str:
    """Return SQL that aggregates ``term_scores`` into ``query_id, id, score, matched``."""
    return f"""(SELECT query_id, id, sum(term_score) AS score, bool_or(tf > 0) AS matched
        FROM {term_scores(docs, query_term_table, mode, k1, b)} GROUP BY ALL)"""


def top_k(
    table: str,
    k: int = 10,
    partition_by: str = "query_id",
    order_by: str = "round(score, 6) DESC, id",
) -> str:
    """Return SQL that selects the top ``k`` rows of each group with their ``rank``."""
    return f"""(SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank
        FROM {table} QUALIFY rank <= {k})"""


def edited_pages(feed: str = "page_edits") -> str:
    """Return SQL that applies an edit feed to the articles and selects ``id, title, content, rev_id``."""
    return f"""(SELECT id, title, content, NULL::BIGINT AS rev_id FROM articles
            WHERE id NOT IN (SELECT page_id FROM {feed})
        UNION ALL SELECT page_id, title, content, rev_id FROM {top_k(feed, 1, "page_id", "edited_at DESC, rev_id DESC")}
            WHERE edit_kind != 'delete')"""


ARTICLE_TOKENS = analyzed("articles", tokens())
ARTICLE_TERMS = analyzed("articles", terms())
SAVED_QUERY_TOKENS = query_terms(analyzed("saved_queries", tokens()))
SAVED_QUERY_TERMS = query_terms(analyzed("saved_queries", terms()))
COMPAT_SCORES = scores(ARTICLE_TOKENS, SAVED_QUERY_TOKENS, "compat")
STANDARD_SCORES = scores(ARTICLE_TERMS, SAVED_QUERY_TERMS)
ARTICLE_POSTINGS = f"""(SELECT *, 2.5 * tf / (tf + 1.5 * (0.25 + 0.75 * dl / avgdl)) AS sat
    FROM {postings(ARTICLE_TERMS)} JOIN {term_stats(ARTICLE_TERMS)} USING (term)
    CROSS JOIN (SELECT avg(len(words)) AS avgdl FROM {ARTICLE_TERMS}))"""
CATEGORY_TAGS = r"""(SELECT DISTINCT id, title,
    unnest(regexp_extract_all(content, '\[\[Category:([^\[\]|]+)(\|[^\[\]]*)?\]\]', 1)) AS category FROM articles)"""
