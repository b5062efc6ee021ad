"""Consistency checks across the tables of a stored index, for example after a copy or restore."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagesift.indexing.stored_index import StoredIndex
from pagesift.operators import corpus
from pagesift.operators.joins import union_all


def _page_digests(postings: DataFrame, output_col: str) -> DataFrame:
    """Return the count and an order-independent hash of each page's postings."""
    return postings.groupBy("id").agg(
        expr(f"array(count(*), bit_xor(xxhash64(term, tf, dl))) AS {output_col}")
    )


def verify(index: StoredIndex) -> DataFrame:
    """Validate the index's pages, terms and corpus statistics, returning ``subject, n_checked, n_faulty``.

    Each page must appear exactly once in both the document and token tables. Its tokens must match its
    text, and its postings must match its tokens. Each term must have exactly one statistics row,
    consistent with its postings. The corpus statistics must match the totals over all pages.
    """
    token_hash_sql = "max(xxhash64(words_clean))"
    documents = corpus.analyze(index.documents, index.mode).groupBy("id")
    documents = documents.agg(
        expr("count(*) AS n_documents"), expr(f"{token_hash_sql} AS analyzed")
    )
    tokens = index.tokens.groupBy("id").agg(
        expr("count(*) = 1 AND every(dl = size(words_clean)) AS listed"),
        expr(f"{token_hash_sql} AS stored"),
    )
    pages = documents.join(tokens, "id", "full").join(
        _page_digests(index.postings, "posted"), "id", "full"
    )
    pages = pages.join(
        _page_digests(corpus.postings(index.tokens), "counted"), "id", "full"
    )
    expected_stats = corpus.term_statistics(index.postings).toDF(
        "term", "true_df", "true_cf"
    )
    stored_stats = index.term_stats.groupBy("term").agg(
        *map(expr, ["count(*) AS n_rows", "max(df) df", "max(cf) cf"])
    )
    terms = stored_stats.join(expected_stats, "term", "full")
    totals = index.pages.selectExpr(
        "count(*) AS n_docs", "coalesce(sum(dl), 0) AS total_len"
    )

    checks = {
        "pages": (
            pages,
            "n_documents = 1 AND listed AND analyzed = stored AND posted <=> counted",
        ),
        "terms": (terms, "n_rows = 1 AND df = true_df AND cf = true_cf"),
        "corpus": (
            totals,
            f"n_docs = {index.n_docs}L AND total_len = {index.total_len}L",
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS subject",
            "count(*) AS n_checked",
            f"count_if(({constraint}) IS NOT TRUE) AS n_faulty",
        )
        for name, (df, constraint) in checks.items()
    )
