"""Query analysis: convert a single query to a list of tokens, or a table of queries to a ``QuerySet``."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from pagesift import settings
from pagesift.functions import analysis
from pagesift.operators import corpus
from pagesift.operators.joins import can_broadcast, row_bytes, size_in_bytes
from pagesift.workspace import checkpoint

_MAX_LITERAL_TERM_LENGTH = 4096


def analyze_query(
    spark: SparkSession, text: str | None, mode: str = analysis.COMPAT
) -> list[str]:
    """Tokenize a single query with the same expression used to analyze the corpus."""
    # Catalyst evaluates a projection of literal rows during planning, so this does not trigger a job.
    query = spark.sql("VALUES (0)").select(lit(text).cast("string").alias("content"))
    return corpus.analyze(query, mode).collect()[0].words_clean


def with_term_numbers(df: DataFrame, term_ids: DataFrame) -> DataFrame:
    """Replace each ``term`` with its id from ``QuerySet.term_numbers``, dropping rows with unmatched terms."""
    return (
        df.join(broadcast(term_ids), "term")
        .withColumn("term", col("number"))
        .drop("number")
    )


@dataclass(frozen=True)
class QuerySet:
    """The terms of a batch of queries, with size statistics for join planning.

    ``terms`` has one row per ``query_id`` and ``term``, with the query term frequency ``qtf``.
    ``compat`` scoring also needs the query length ``m``. ``vocabulary`` holds the distinct terms
    if there are few enough to use as a scan filter, and is None otherwise.
    """

    terms: DataFrame
    n_rows: int
    n_bytes: int
    vocabulary: frozenset[str] | None

    @classmethod
    def analyze(cls, queries: DataFrame, mode: str) -> "QuerySet":
        """Analyze a table of free-text queries with the columns ``id`` and ``content``."""
        return cls.from_tokens(corpus.analyze(queries, mode))

    @classmethod
    def from_tokens(cls, token_table: DataFrame) -> "QuerySet":
        """Build a query set by counting the terms in a token table."""
        term_counts = corpus.postings(token_table)
        return cls.of(
            term_counts.selectExpr(
                "id AS query_id", "term", "tf AS qtf", "bigint(dl) AS m"
            )
        )

    @classmethod
    def of(cls, terms: DataFrame) -> "QuerySet":
        """Build a query set from terms that are already counted or weighted."""
        terms = checkpoint(terms)
        limit = settings.get_max_in_list_size(terms.sparkSession)
        literal_term = expr(
            f"if(octet_length(term) <= {_MAX_LITERAL_TERM_LENGTH}, term, NULL)"
        )
        head = terms.select(literal_term, row_bytes(terms)).take(limit + 1)
        vocabulary = frozenset(term for term, _ in head)
        n_rows = len(head)
        n_bytes = sum(size for _, size in head)
        if n_rows > limit:
            n_rows, n_bytes = terms.agg(count("*"), F.sum(row_bytes(terms))).first()
            vocabulary = frozenset(
                term
                for (term,) in terms.select(literal_term).distinct().take(limit + 1)
            )
        return cls(
            terms,
            n_rows,
            n_bytes,
            None if len(vocabulary) > limit or None in vocabulary else vocabulary,
        )

    @property
    def weights_bytes(self) -> int:
        """An upper bound on the size of ``terms`` with up to six additional numeric columns."""
        return 2 * self.n_bytes

    def term_numbers(self) -> DataFrame | None:
        """Map each distinct ``term`` to an order-preserving id (``number``), or return None if too large to broadcast."""
        sorted_terms = self.terms.select("term").distinct().orderBy("term")
        term_ids = checkpoint(
            sorted_terms.withColumn("number", monotonically_increasing_id())
        )
        return term_ids if can_broadcast(term_ids, size_in_bytes(term_ids)) else None

    def numbered_by(self, term_ids: DataFrame) -> "QuerySet":
        """Return a copy with dictionary-encoded terms, for searching an index built with the same ``term_ids``."""
        return replace(
            self,
            terms=checkpoint(with_term_numbers(self.terms, term_ids)),
            vocabulary=None,
        )
