"""The inverted index used by all batch searches, and functions to build it from raw pages."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pagesift.functions import analysis, arrays, bm25
from pagesift.operators import corpus
from pagesift.operators.joins import lookup_join, size_in_bytes
from pagesift.operators.queries import QuerySet, with_term_numbers
from pagesift.workspace import checkpoint

WordFilter = Callable[[str], Column]


@dataclass(frozen=True)
class Index:
    """An inverted index over a corpus with unique page ids.

    ``pages`` has ``id, dl`` for every page, ``postings`` has ``term, id, tf, dl`` and ``term_stats``
    has ``term, df, cf``. All counts are exact and independent of any query. If ``vocabulary`` is set,
    postings and term statistics cover only those terms.
    """

    mode: str
    pages: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    n_docs: int
    total_len: int
    vocabulary: frozenset[str] | None = None

    @property
    def avgdl(self) -> float:
        """The average page length, including empty pages."""
        return self.total_len / self.n_docs if self.n_docs else 0.0

    def for_queries(self, queries: QuerySet) -> "Index":
        """Filter the index to the vocabulary of ``queries``."""
        return self.for_terms(queries.vocabulary)

    def for_terms(self, terms: frozenset[str] | None) -> "Index":
        """Filter the index to ``terms`` (None for all terms), with predicate pushdown if the index is stored."""
        if terms == self.vocabulary:
            return self
        if self.vocabulary is not None and (
            terms is None or not terms <= self.vocabulary
        ):
            raise ValueError(
                "This index was built for other queries and lacks some of these terms"
            )
        condition = self._term_filter(sorted(terms))
        postings = self.postings.filter(condition)
        term_stats = self.term_stats.filter(condition)
        return replace(self, postings=postings, term_stats=term_stats, vocabulary=terms)

    def _term_filter(self, terms: list[str]) -> str:
        return arrays.sql_in("term", terms)

    @cached_property
    def _frequencies_bytes(self) -> int:
        if self.vocabulary is None:
            return size_in_bytes(self.term_stats.select("term", "df"))
        return sum(len(term.encode()) + 32 for term in self.vocabulary)

    def with_df(self, rows: DataFrame) -> DataFrame:
        """Add the document frequency ``df`` of each row's ``term``, defaulting to 0 for unknown terms."""
        joined = lookup_join(
            rows,
            self.term_stats.select("term", "df"),
            "term",
            "left",
            self._frequencies_bytes,
        )
        return joined.withColumn("df", expr("coalesce(df, 0)"))

    def weighted_postings(self) -> DataFrame:
        """Return the postings with each term's ``df`` and smoothed ``idf``."""
        postings_with_stats = corpus.with_term_statistics(
            self.postings, self.term_stats.select("term", "df")
        )
        return postings_with_stats.withColumn("idf", bm25.idf(self.n_docs))

    def with_postings(self, postings: DataFrame) -> "Index":
        """Return a copy that uses filtered or annotated ``postings`` but keeps the corpus-wide statistics."""
        return replace(self, postings=postings)


def count_words(
    token_table: DataFrame, word_filter: Collection[str] | WordFilter | None = None
) -> DataFrame:
    """Replace ``words_clean`` with its length ``dl`` and word ``counts``, limiting counts to ``word_filter`` if set."""
    if word_filter is None:
        words_col = "words_clean"
    elif callable(word_filter):
        words_col = word_filter("words_clean")
    else:
        words_col = arrays.keep_words("words_clean", sorted(word_filter))
    word_counts = token_table.withColumns(
        {"dl": arrays.length("words_clean"), "counts": arrays.term_counts(words_col)}
    )
    return word_counts.drop("words_clean")


def drop_empty_tokens(token_counts: DataFrame) -> DataFrame:
    """Remove empty tokens from ``dl`` and ``counts``. The ``count_words`` filter must have included the empty token."""
    return token_counts.withColumns(
        {
            "dl": expr("int(dl - if(get(counts, 0).term = '', counts[0].tf, 0))"),
            "counts": expr("filter(counts, entry -> entry.term != '')"),
        }
    )


def build_index_from_counts(
    word_counts: DataFrame,
    mode: str,
    vocabulary: frozenset[str] | None = None,
    term_numbers: DataFrame | None = None,
) -> Index:
    """Build an index from materialized ``count_words`` output. Extra columns are passed through to the postings."""
    n_docs, total_len = word_counts.agg(count("*"), F.sum("dl")).first()
    pages = word_counts.drop("counts")
    postings = corpus.explode_term_counts(word_counts, "counts", *pages.columns)
    if term_numbers is not None:
        postings = with_term_numbers(postings, term_numbers)
    term_stats = corpus.term_statistics(postings)
    if vocabulary is None:
        term_stats = checkpoint(term_stats)
    return Index(mode, pages, postings, term_stats, n_docs, total_len or 0, vocabulary)


def index_pages(
    pages: DataFrame,
    mode: str = analysis.STANDARD,
    queries: QuerySet | None = None,
    term_numbers: DataFrame | None = None,
) -> Index:
    """Index pages for the current run, reading and analyzing their text once.

    If ``queries`` is given, only their terms are indexed, which takes a few bytes per page. Columns other
    than ``id`` and ``content`` are passed through to the postings for filtering and grouping hits.

    If ``term_numbers`` (from ``QuerySet.term_numbers``) is given, only those terms are indexed, encoded as integers,
    which are cheaper to shuffle and compare than strings. Search such an index with ``QuerySet.numbered_by``.
    """
    vocabulary = queries.vocabulary if queries else None
    word_counts = count_words(corpus.analyze(pages, mode).drop("content"), vocabulary)
    return build_index_from_counts(
        checkpoint(word_counts), mode, vocabulary, term_numbers
    )


def prepare_search(
    pages: DataFrame, queries: DataFrame, mode: str = analysis.STANDARD
) -> tuple[Index, QuerySet]:
    """Analyze a table of queries and index ``pages`` for the query terms."""
    query_set = QuerySet.analyze(queries, mode)
    return index_pages(pages, mode, query_set), query_set


def prepare_both_modes(
    pages: DataFrame, queries: DataFrame
) -> dict[str, tuple[Index, QuerySet]]:
    """Build the ``prepare_search`` result for both ``compat`` and ``standard`` mode in one pass over the text."""
    compat_queries = QuerySet.analyze(queries, analysis.COMPAT)
    if compat_queries.vocabulary is not None:
        compat_queries = replace(
            compat_queries, vocabulary=compat_queries.vocabulary | {""}
        )
    standard_queries = replace(
        compat_queries, terms=compat_queries.terms.filter("term != ''").drop("m")
    )
    token_counts = checkpoint(
        count_words(corpus.analyze(pages).drop("content"), compat_queries.vocabulary)
    )
    term_counts = drop_empty_tokens(token_counts)
    return {
        analysis.COMPAT: (
            build_index_from_counts(
                token_counts, analysis.COMPAT, compat_queries.vocabulary
            ),
            compat_queries,
        ),
        analysis.STANDARD: (
            build_index_from_counts(
                term_counts, analysis.STANDARD, compat_queries.vocabulary
            ),
            standard_queries,
        ),
    }
