"""DuckDB reference queries for the ``statistics`` jobs."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.sql_fragments import (
    ARTICLE_POSTINGS,
    ARTICLE_TERMS,
    ARTICLE_TOKENS,
    SAVED_QUERY_TOKENS,
    terms,
    tokens,
)
from pagesift.plans.statistics import KEYWORDS, MATRIX_QUERY

SPLIT_WORDS = f"SELECT id, {sql.cleaned('content')} AS text, {sql.words('content')} AS words FROM articles"

ANALYZE_CORPUS = (
    f"SELECT id, {tokens()} AS words_clean, {terms()} AS terms FROM articles"
)

DOCUMENT_LENGTHS = f"""SELECT id, len(words_clean)::INT AS dl, len(terms)::INT AS n_terms,
    len(list_distinct(terms))::INT AS n_distinct FROM ({ANALYZE_CORPUS})"""

CORPUS_STATS = " UNION ALL ".join(
    f"""SELECT '{mode}' AS mode, count(*) AS n_docs, coalesce(sum(len(words)), 0)::BIGINT AS total_len,
        avg(len(words)) AS avgdl, count(*) FILTER (len(words) = 0) AS n_empty,
        (SELECT count(*) FROM {sql.term_stats(docs)}) AS vocabulary
    FROM {docs}"""
    for mode, docs in (("compat", ARTICLE_TOKENS), ("standard", ARTICLE_TERMS))
)

VOCABULARY_IDF = (
    f"SELECT term AS token, df, cf, idf FROM {sql.term_stats(ARTICLE_TOKENS)}"
)

QUERY_TERM_IDF = f"""WITH
    asked AS (SELECT *, (sum(qtf) OVER (PARTITION BY query_id))::BIGINT AS m FROM {SAVED_QUERY_TOKENS})
    SELECT query_id, term AS token, qtf, m, coalesce(known.df, 0) AS df,
        coalesce(ln(((SELECT count(*) FROM articles) * m + 1) / (qtf * known.df + 1)), 0) AS idf
    FROM asked LEFT JOIN {sql.term_stats(ARTICLE_TOKENS)} known USING (term)"""

QUERY_TERM_MATRIX = f"""SELECT id, dl, term AS token, qtf, tf
    FROM {sql.term_scores(ARTICLE_TOKENS, sql.single_query_terms(MATRIX_QUERY, tokens()), "compat")}"""

_KEYWORD_SUMS = ", ".join(
    f"coalesce(sum(len(list_filter(words_clean, lambda w: w = '{word}'))), 0)::BIGINT AS cnt_{word}"
    for word in KEYWORDS
)
KEYWORD_COUNTS = (
    f"SELECT id, {_KEYWORD_SUMS} FROM token_lists WHERE id IS NOT NULL GROUP BY id"
)

ARTICLE_KEYWORDS = f"""WITH weighted AS (SELECT id, term, tf * idf AS weight FROM {ARTICLE_POSTINGS})
    SELECT id, rank, term, weight FROM {sql.top_k("weighted", 10, "id", "round(weight, 6) DESC, term")}"""

PHRASE_DICTIONARY = f"""WITH
    neighbours AS (SELECT id, unnest(words[:-2]) AS first_term, unnest(words[2:]) AS second_term
        FROM {ARTICLE_TERMS} WHERE len(words) > 1),
    pairs AS (SELECT first_term, second_term, count(*) AS n, count(DISTINCT id) AS n_articles
        FROM neighbours GROUP BY ALL),
    margins AS (SELECT *, sum(n) OVER () AS t, sum(n) OVER (PARTITION BY first_term) AS l,
        sum(n) OVER (PARTITION BY second_term) AS r FROM pairs)
    SELECT first_term, second_term, n, n_articles, ln(n * t / (l * r)) AS pmi
    FROM margins WHERE n >= 5 AND n * t >= 8 * l * r"""
