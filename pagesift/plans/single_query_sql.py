"""DuckDB reference queries for the ``single_query`` jobs."""

from pagesift.plans.single_query import (
    HITS_QUERY,
    QUERY_TOKENS,
    SCORE_QUERY,
    STORED_CORPUS_QUERY,
    TEXT_TABLE_QUERY,
)
from pagesift.plans.sql_fragments import (
    ARTICLE_TERMS,
    ARTICLE_TOKENS,
    analyzed,
    single_query_terms,
    scores,
    terms,
    tokens,
    top_k,
)

TEXT_TABLE = "(SELECT doc_id AS id, text AS content FROM documents)"


def _compat_scores(query: str) -> str:
    return scores(ARTICLE_TOKENS, single_query_terms(query, tokens()), "compat")


SCORE_CORPUS = f"SELECT id, score FROM {_compat_scores(SCORE_QUERY)}"

SCORE_CORPUS_STANDARD = f"SELECT id, score FROM {scores(ARTICLE_TERMS, single_query_terms(SCORE_QUERY, terms()))}"

SCORE_TOKEN_TABLE = f"""WITH lists AS (SELECT id, words_clean AS words FROM token_lists WHERE id IS NOT NULL)
    SELECT id, score FROM {scores("lists", single_query_terms(" ".join(QUERY_TOKENS), tokens()), "compat")}"""

SEARCH_TEXT_TABLE = " UNION ALL ".join(
    f"""SELECT '{mode}' AS mode, rank, id AS doc_id, score
    FROM {top_k(scores(analyzed(TEXT_TABLE, words_expr), single_query_terms(TEXT_TABLE_QUERY, words_expr), mode))}"""
    for mode, words_expr in (("compat", tokens()), ("standard", terms()))
)

SCORED_HITS = f"SELECT rank, id, score, title, content FROM {top_k(_compat_scores(HITS_QUERY))} JOIN articles USING (id)"

HIT_DOCUMENTS = f"SELECT * FROM articles WHERE id IN (SELECT id FROM {top_k(_compat_scores(HITS_QUERY))})"

SEARCH_STORED_CORPUS = f"""SELECT rank, id, score, title
    FROM {top_k(_compat_scores(STORED_CORPUS_QUERY))} JOIN articles USING (id)"""
