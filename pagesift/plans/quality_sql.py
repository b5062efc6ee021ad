"""DuckDB reference queries for the ``quality`` jobs."""

from pagesift.plans import sql_fragments as sql
from pagesift.plans.quality import GRID
from pagesift.plans.sql_fragments import COMPAT_SCORES, STANDARD_SCORES, top_k

JUDGED_PAIRS = """(SELECT query_id, page_id AS id, max(grade) AS grade FROM judgments
    WHERE grade BETWEEN 0 AND 3 AND query_id IN (SELECT id FROM saved_queries) AND page_id IN (SELECT id FROM articles)
    GROUP BY ALL)"""

_GAIN = "(pow(2, grade) - 1) / log2(rank + 1)"
_LABELS = f"""judged AS MATERIALIZED {JUDGED_PAIRS},
    ideals AS MATERIALIZED (SELECT query_id, count(*) FILTER (grade >= 2) AS n_relevant,
            sum({_GAIN}) FILTER (rank <= 10) AS ideal
        FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS rank FROM judged)
        GROUP BY ALL HAVING n_relevant > 0)"""


def _metrics(scores: str) -> str:
    return f"""(SELECT query_id, count(*) FILTER (grade >= 2) / 10 AS precision_at_10,
            count(*) FILTER (grade >= 2) / n_relevant AS recall_at_10,
            coalesce(1 / min(rank) FILTER (grade >= 2), 0) AS reciprocal_rank,
            coalesce(sum({_GAIN}), 0) / ideal AS ndcg_at_10
        FROM ideals LEFT JOIN {top_k(scores)} USING (query_id) LEFT JOIN judged USING (query_id, id)
        GROUP BY query_id, n_relevant, ideal)"""


EVALUATE_RANKING = f"""WITH {_LABELS}
    SELECT 'compat' AS mode, * FROM {_metrics(COMPAT_SCORES)}
    UNION ALL SELECT 'standard', * FROM {_metrics(STANDARD_SCORES)}"""

_SETTINGS = " UNION ALL ".join(
    f"""SELECT '{mode}' AS mode, {p.k1}::DOUBLE AS k1, {p.b}::DOUBLE AS b, count(*) AS n_queries,
        avg(ndcg_at_10) AS mean_ndcg FROM {_metrics(sql.scores(f"{mode}_docs", f"{mode}_asked", mode, p.k1, p.b))}"""
    for mode in ("compat", "standard")
    for p in GRID
)

PARAMETER_SWEEP = f"""WITH {_LABELS},
    compat_docs AS MATERIALIZED {sql.ARTICLE_TOKENS}, compat_asked AS MATERIALIZED {sql.SAVED_QUERY_TOKENS},
    standard_docs AS MATERIALIZED {sql.ARTICLE_TERMS}, standard_asked AS MATERIALIZED {sql.SAVED_QUERY_TERMS}
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY round(mean_ndcg, 6) DESC, k1, b) = 1 AS is_best
    FROM ({_SETTINGS})"""


def _ranks_in_both_modes(depth: int, compat_filter: str) -> str:
    return f"""(WITH
        c AS MATERIALIZED (SELECT * FROM {top_k(COMPAT_SCORES, depth)} WHERE {compat_filter}),
        s AS MATERIALIZED {top_k(STANDARD_SCORES, depth)}
        SELECT query_id, id, c.rank AS compat_rank, s.rank AS standard_rank FROM c FULL JOIN s USING (query_id, id))"""


COMPARE_MODES = f"""SELECT q.id AS query_id, count(compat_rank)::INT AS n_compat,
        count(standard_rank)::INT AS n_standard,
        count(compat_rank + standard_rank)::INT AS n_shared,
        arg_min(r.id, compat_rank) = arg_min(r.id, standard_rank) AS same_first,
        sum(abs(coalesce(compat_rank, 11) - coalesce(standard_rank, 11)))::INT AS displacement
    FROM saved_queries q LEFT JOIN {_ranks_in_both_modes(10, "true")} r ON r.query_id = q.id GROUP BY q.id"""

JUDGMENT_POOL = f"""SELECT * FROM {_ranks_in_both_modes(50, "matched")} ANTI JOIN {JUDGED_PAIRS} USING (query_id, id)"""
