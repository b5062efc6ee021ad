"""Score a whole corpus against one query.

One pass reduces each page to its length and its query term frequencies. The query's statistics are
aggregated from that, and each page is then scored row by row: there is no join, and no shuffle
unless ids can be duplicated.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
)

from pagesift.functions import arrays
from pagesift.functions.analysis import COMPAT, STANDARD
from pagesift.functions.bm25 import Bm25, query_term_columns
from pagesift.operators import corpus
from pagesift.operators.index import Index, count_words, drop_empty_tokens
from pagesift.operators.joins import filter_by_ids
from pagesift.operators.ordering import top_k
from pagesift.operators.queries import analyze_query
from pagesift.workspace import checkpoint


@dataclass(frozen=True)
class QueryStatistics:
    """Corpus statistics needed to score one query. Adding two gives the statistics of the combined corpus."""

    n_docs: int
    total_len: int
    df: Counter

    @classmethod
    def measure(cls, term_counts: DataFrame) -> "QueryStatistics":
        """Compute the statistics from ``count_words`` output restricted to the query's words."""
        terms = term_counts.selectExpr(
            "dl", "explode(array_append(coalesce(counts.term, array()), NULL)) AS term"
        )
        totals = {
            row[0]: row[1:]
            for row in terms.groupBy("term").agg(F.count("*"), F.sum("dl")).collect()
        }
        n_docs, total_len = totals.pop(None, (0, 0))
        return cls(
            n_docs,
            total_len,
            Counter({term: doc_freq for term, (doc_freq, _) in totals.items()}),
        )

    def __add__(self, other: "QueryStatistics") -> "QueryStatistics":
        return QueryStatistics(
            self.n_docs + other.n_docs,
            self.total_len + other.total_len,
            self.df + other.df,
        )

    def weigh(
        self, spark: SparkSession, words: Sequence[str], mode: str
    ) -> tuple[Column, float]:
        """Return a literal map from each of the query's ``words`` to its weight, and the query's base score."""
        qtf = Counter(words)
        if not qtf:
            return create_map().cast("map<string, double>"), 0.0
        # Catalyst evaluates the formulas on literal rows during planning, so this triggers no Spark job.
        values = ", ".join(
            f"({count}L, {self.df[term]}L, {len(words)}L)"
            for term, count in qtf.items()
        )
        terms = spark.sql(f"VALUES {values} AS query (qtf, df, m)")
        rows = terms.withColumns(query_term_columns(mode, self.n_docs)).collect()
        weights = map_from_arrays(lit(list(qtf)), lit([row.weight for row in rows]))
        return weights, sum(row.base for row in rows)


def page_score(
    spark: SparkSession,
    words: Sequence[str],
    statistics: QueryStatistics,
    mode: str,
    params: Bm25 = Bm25(),
) -> Column:
    """Return an expression that scores a ``count_words`` row for the query ``words``, ignoring other terms."""
    weights, base_score = statistics.weigh(spark, words, mode)
    norm = params.length_norm(
        col("dl"), statistics.total_len / max(statistics.n_docs, 1)
    )

    def add_term_score(acc: Column, entry: Column) -> Column:
        return acc + coalesce(weights[entry["term"]], lit(0.0)) * params.saturate(
            entry["tf"], norm
        )

    return aggregate(coalesce("counts", array()), lit(0.0), add_term_score) + base_score


def score_tokens(
    token_table: DataFrame,
    words: Sequence[str],
    mode: str = COMPAT,
    params: Bm25 = Bm25(),
    unique_ids: bool = False,
) -> DataFrame:
    """Return ``id, score`` for the query ``words``: all pages in ``compat`` mode, otherwise only matches.

    Rows with duplicate ids count as separate documents in the statistics, and their scores are summed.
    Set ``unique_ids`` to skip that shuffle when ids are known to be unique. An empty query returns no rows.
    """
    token_table = token_table.select("id", "words_clean").filter(lit(bool(words)))
    return _score_term_counts(
        checkpoint(count_words(token_table, set(words))),
        words,
        mode,
        params,
        unique_ids,
    )


def _score_term_counts(
    term_counts: DataFrame,
    words: Sequence[str],
    mode: str,
    params: Bm25,
    unique_ids: bool,
) -> DataFrame:
    score_expr = page_score(
        term_counts.sparkSession,
        words,
        QueryStatistics.measure(term_counts),
        mode,
        params,
    )
    candidates = term_counts.filter(
        lit(bool(words)) if mode == COMPAT else size("counts") > 0
    )
    scores = candidates.select("id", score_expr.alias("score"))
    return (
        scores
        if unique_ids
        else scores.groupBy("id").agg(F.sum("score").alias("score"))
    )


def score_both_modes(
    pages: DataFrame, query: str, params: Bm25 = Bm25(), unique_ids: bool = False
) -> dict[str, DataFrame]:
    """Compute ``score`` in both ``compat`` and ``standard`` mode with one pass over the text."""
    words = analyze_query(pages.sparkSession, query)
    token_counts = checkpoint(
        count_words(corpus.analyze(pages).select("id", "words_clean"), {"", *words})
    )
    terms = [word for word in words if word]
    return {
        COMPAT: _score_term_counts(token_counts, words, COMPAT, params, unique_ids),
        STANDARD: _score_term_counts(
            drop_empty_tokens(token_counts), terms, STANDARD, params, unique_ids
        ),
    }


def score(
    pages: DataFrame,
    query: str,
    mode: str = COMPAT,
    params: Bm25 = Bm25(),
    unique_ids: bool = False,
) -> DataFrame:
    """Analyze a raw query string and pages with ``id`` and ``content``, then apply ``score_tokens``."""
    words = analyze_query(pages.sparkSession, query, mode)
    return score_tokens(corpus.analyze(pages, mode), words, mode, params, unique_ids)


def search(
    table: DataFrame,
    query: str,
    k: int = 10,
    mode: str = COMPAT,
    params: Bm25 = Bm25(),
    id_column: str = "id",
    text_column: str = "content",
    unique_ids: bool = False,
) -> DataFrame:
    """Return ``rank``, id and ``score`` for the top ``k`` rows of any table with an id and a text column."""
    pages = table.select(col(id_column).alias("id"), col(text_column).alias("content"))
    return top_k(score(pages, query, mode, params, unique_ids), k).withColumnRenamed(
        "id", id_column
    )


def search_index(
    index: Index, query: str, k: int = 10, params: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` pages of an index like ``search``, reading only the query terms' postings."""
    spark = index.postings.sparkSession
    words = analyze_query(spark, query, index.mode)
    index = index.for_terms(frozenset(words))
    doc_freqs = Counter(dict(index.term_stats.select("term", "df").collect()))
    weights, base_score = QueryStatistics(
        index.n_docs, index.total_len, doc_freqs
    ).weigh(spark, words, index.mode)
    term_scores = index.postings.select(
        "id", (weights[col("term")] * params.sat(index.avgdl)).alias("gain")
    )
    if index.mode == COMPAT and words and max(doc_freqs.values(), default=0) < k:
        # Unmatched pages tie at the base score, so pad the results with the lowest ids.
        term_scores = term_scores.union(
            index.pages.select("id", lit(0.0)).orderBy("id").limit(k)
        )
    return top_k(
        term_scores.groupBy("id").agg((F.sum("gain") + base_score).alias("score")), k
    )


def join_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the columns of ``pages`` onto ``hits``, reading only the pages with a matching id."""
    hits = checkpoint(hits)
    page_columns = [column for column in pages.columns if column != "id"]
    return hits.join(filter_by_ids(pages, hits), "id").select(
        *hits.columns, *page_columns
    )


def term_matrix(token_table: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return ``id, dl, token, qtf, tf`` for every page and distinct query word, including zero counts."""
    matched_tokens = token_table.select(
        "id",
        arrays.length("words_clean").alias("dl"),
        arrays.keep_words("words_clean", words).alias("found"),
    )
    term_structs = [
        struct(lit(word), lit(qtf), arrays.occurrences("found", word))
        for word, qtf in Counter(words).items()
    ]
    return matched_tokens.select(
        "id",
        "dl",
        inline(
            array(*term_structs).cast("array<struct<token:string,qtf:long,tf:long>>")
        ),
    )
