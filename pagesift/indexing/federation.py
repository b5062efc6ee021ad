"""Federated search that ranks separately stored corpora as one by merging only their statistics."""

import operator
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, lit

from pagesift.functions import arrays
from pagesift.functions.analysis import STANDARD
from pagesift.functions.bm25 import Bm25
from pagesift.operators import corpus
from pagesift.operators.index import count_words
from pagesift.operators.joins import union_all
from pagesift.operators.ordering import ranking_order, top_k
from pagesift.operators.queries import analyze_query
from pagesift.operators.scoring import QueryStatistics, page_score
from pagesift.sources.tables import write_table
from pagesift.workspace import run_concurrently

_SCHEMAS = {
    "tokens": "id bigint, words_clean array<string>",
    "term_stats": "term string, df bigint, cf bigint",
    "corpus_stats": "n_docs bigint, total_len bigint",
}


@dataclass(frozen=True)
class FederationMember:
    """A member corpus with its terms and statistics stored under ``root``. Duplicate ids are allowed."""

    spark: SparkSession
    root: str

    def read(self, table: str) -> DataFrame:
        """Read the ``tokens``, ``term_stats`` or ``corpus_stats`` table."""
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.root}/{table}")

    def store(self, pages: DataFrame) -> None:
        """Overwrite the corpus with the terms and statistics of ``pages``."""
        token_table = write_table(
            corpus.analyze(pages, STANDARD).select("id", "words_clean"),
            f"{self.root}/tokens",
        )
        term_stats = corpus.term_statistics(
            corpus.postings(token_table)
        ).sortWithinPartitions("term")
        totals = token_table.selectExpr(
            "count(*) AS n_docs", "coalesce(sum(size(words_clean)), 0) AS total_len"
        )
        run_concurrently(
            self.spark,
            lambda: write_table(term_stats, f"{self.root}/term_stats"),
            lambda: write_table(totals, f"{self.root}/corpus_stats"),
        )

    def statistics(self, query_terms: Sequence[str]) -> QueryStatistics:
        """Load the corpus totals and the document frequencies of ``query_terms``."""
        doc_freqs = (
            self.read("term_stats")
            .filter(arrays.sql_in("term", query_terms))
            .select("term", "df")
            .collect()
        )
        return QueryStatistics(
            *self.read("corpus_stats").first(), Counter(dict(doc_freqs))
        )


def federated_hits(
    members: Mapping[str, FederationMember],
    query: str,
    k: int = 10,
    params: Bm25 = Bm25(),
) -> DataFrame:
    """Return ``rank, member, id, score, local_score`` for the top ``k`` hits across all members.

    ``score`` uses global statistics and is comparable across members; ``local_score`` uses the member's
    own statistics. Pages with the same id in one member are merged into one hit, with their scores summed.
    """
    spark = next(iter(members.values())).spark
    query_terms = analyze_query(spark, query, STANDARD)
    member_stats = run_concurrently(
        spark, *(partial(member.statistics, query_terms) for member in members.values())
    )
    global_score = page_score(
        spark, query_terms, reduce(operator.add, member_stats), STANDARD, params
    )
    has_query_term = arrays_overlap(
        "words_clean", lit(query_terms).cast("array<string>")
    )

    def score_member(name: str, local_stats: QueryStatistics) -> DataFrame:
        matches = members[name].read("tokens").filter(has_query_term)
        local_score = page_score(spark, query_terms, local_stats, STANDARD, params)
        return count_words(matches, set(query_terms)).select(
            lit(name).alias("member"),
            "id",
            global_score.alias("score"),
            local_score.alias("local_score"),
        )

    hits = union_all(map(score_member, members, member_stats)).groupBy("member", "id")
    hits = hits.agg(
        F.sum("score").alias("score"), F.sum("local_score").alias("local_score")
    )
    return top_k(hits, k, ranking_order(ties=["id", "member"]))
