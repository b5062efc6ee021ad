"""Positional postings, phrase and proximity search, and collocations.

Positions are 0-based indexes into a page's list of terms, which excludes stop words and numbers. All
functions take token tables, for both queries and pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from pagesift.functions import arrays
from pagesift.operators import corpus
from pagesift.operators.joins import adaptive_join, lookup_join
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

# Space-separated bigram starting at each term; null for the last term.
_BIGRAMS = (
    "transform(words_clean, (word, i) -> concat(word, ' ', get(words_clean, i + 1)))"
)


def build_positional_postings(token_table: DataFrame) -> DataFrame:
    """Return ``term, id, tf, positions``, with all of the term's positions in the page in ascending order."""
    # Sorting each page's array of occurrences groups the positions by term without a shuffle.
    occurrences = token_table.selectExpr(
        "id",
        "sort_array(transform(words_clean, (term, position) -> named_struct('term', term, 'at', position))) AS o",
    )
    boundaries = occurrences.selectExpr(
        "id",
        "o.term AS terms",
        "o.at AS places",
        "filter(sequence(0, size(o)), i -> NOT get(o, i - 1).term <=> get(o, i).term) AS cuts",
    )
    postings_sql = """transform(cuts, (cut, n) -> if(n = 0, NULL, named_struct(
        'term', terms[cut - 1], 'positions', slice(places, cuts[n - 1] + 1, cut - cuts[n - 1]))))"""
    postings = boundaries.selectExpr("id", f"inline_outer({postings_sql})").filter(
        "term IS NOT NULL"
    )
    return postings.selectExpr(
        "term", "id", "bigint(size(positions)) AS tf", "positions"
    )


def find_phrase_matches(token_table: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query_id, id, occurrences, first_pos`` for each page that contains a query's terms consecutively.

    Pages and queries are joined on bigrams, which are far more selective than single terms. A phrase
    matches where all of its bigrams imply the same start position. Queries need at least two terms.
    """
    query_bigrams = queries.selectExpr(
        "id AS query_id",
        "size(words_clean) - 1 AS n_bigrams",
        f"posexplode_outer({_BIGRAMS}) AS (shift, bigram)",
    ).filter("bigram IS NOT NULL")
    page_bigrams = token_table.selectExpr(
        "id", f"posexplode_outer({_BIGRAMS}) AS (position, bigram)"
    )
    matches = adaptive_join(
        page_bigrams, checkpoint(query_bigrams), "bigram"
    ).withColumn("start", expr("position - shift"))
    starts = (
        matches.groupBy("query_id", "id", "start", "n_bigrams")
        .count()
        .filter("count = n_bigrams")
    )
    return starts.groupBy("query_id", "id").agg(
        count("*").alias("occurrences"), F.min("start").alias("first_pos")
    )


def find_proximity_matches(
    token_table: DataFrame, queries: DataFrame, max_span: int = 10
) -> DataFrame:
    """Return ``query_id, id, span, start_pos`` where all of a query's terms occur within ``max_span`` positions.

    Selects the shortest span, breaking ties by earliest start. A minimal span always starts on a
    query term, so only the window following each occurrence of a query term is checked.
    Queries need at least two distinct terms.
    """
    query_terms = queries.selectExpr(
        "id AS query_id", "array_distinct(words_clean) AS terms"
    )
    start_terms = query_terms.filter(
        f"size(terms) BETWEEN 2 AND {max_span}"
    ).withColumn("term", explode("terms"))
    query_set = QuerySet.of(
        start_terms.selectExpr(
            "query_id", "term", "array_remove(terms, term) AS others"
        )
    )

    is_start_sql = (
        "true"
        if query_set.vocabulary is None
        else arrays.sql_in("word", sorted(query_set.vocabulary))
    )
    windows_sql = f"""transform(words_clean, (word, i) -> if({is_start_sql}, named_struct(
        'term', word, 'start_pos', i, 'next_terms', slice(words_clean, i + 2, {max_span - 1})), NULL))"""
    windows = token_table.selectExpr("id", f"inline_outer({windows_sql})")
    matches = lookup_join(
        windows, query_set.terms, "term", table_bytes=query_set.n_bytes
    ).filter(
        "array_contains(next_terms, others[0]) AND size(array_except(others, next_terms)) = 0"
    )
    span_sql = "int(1 + array_max(transform(others, other -> array_position(next_terms, other))))"
    shortest = matches.groupBy("query_id", "id").agg(
        expr(f"min(struct({span_sql} AS span, start_pos)) AS cover")
    )
    return shortest.select("query_id", "id", "cover.*")


def find_collocations(
    token_table: DataFrame, min_count: int = 5, min_lift: int = 8
) -> DataFrame:
    """Find bigrams that occur at least ``min_lift`` times as often as expected by chance.

    Returns ``first_term, second_term``, their count ``n``, the number of pages ``n_articles`` and their
    pointwise mutual information ``pmi``.
    """
    bigrams = token_table.selectExpr(f"array_compact({_BIGRAMS}) AS bigrams")
    counts = corpus.term_statistics(
        corpus.explode_term_counts(bigrams, arrays.term_counts("bigrams"))
    )
    pairs = checkpoint(
        counts.selectExpr(
            "substring_index(term, ' ', 1) AS first_term",
            "substring_index(term, ' ', -1) AS second_term",
            "cf AS n",
            "df AS n_articles",
        )
    )
    unpivoted = pairs.selectExpr(
        "stack(2, first_term, n, 0L, second_term, 0L, n) AS (term, as_first, as_second)"
    )
    marginals = unpivoted.groupBy("term").agg(
        F.sum("as_first").alias("as_first"), F.sum("as_second").alias("as_second")
    )
    marginals = checkpoint(marginals)
    total = marginals.agg(F.sum("as_first")).first()[0] or 0

    frequent_pairs = pairs.filter(f"n >= {min_count}")
    for term_col, count_col in (
        ("first_term", "as_first"),
        ("second_term", "as_second"),
    ):
        frequent_terms = marginals.filter(f"{count_col} >= {min_count}").selectExpr(
            f"term AS {term_col}", count_col
        )
        frequent_pairs = lookup_join(frequent_pairs, frequent_terms, term_col)
    # Use decimals because products of corpus-wide counts can overflow 64-bit integers.
    observed_sql = f"CAST(n AS DECIMAL(18)) * {total}L"
    expected_sql = "CAST(as_first AS DECIMAL(18)) * as_second"
    return frequent_pairs.filter(
        f"{observed_sql} >= {min_lift} * {expected_sql}"
    ).selectExpr(
        "first_term",
        "second_term",
        "n",
        "n_articles",
        f"ln(double({observed_sql}) / double({expected_sql})) AS pmi",
    )
