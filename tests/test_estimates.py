"""Tests that approximate results stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from pagesift import index_pages, prepare_search, settings, top_hits
from pagesift.learning.related import find_related_pages
from pagesift.operators.ranking import top_k_per_query, match_scores
from pagesift.plans import estimates
from pagesift.plans import sql_fragments as sql
from pagesift.plans.usage_sql import SEARCHES
from pagesift.sources.tables import read_articles, read_queries
from tests import brute_force
from tests.comparison import assert_rows, fetch_sql_rows


def test_top_hits(setup):
    spark, data_dir = setup
    exact = brute_force.rankings(
        brute_force.read(data_dir, "articles"),
        brute_force.read(data_dir, "saved_queries"),
    )
    hits_by_query = defaultdict(list)
    for hit in sorted(estimates.approx_top_hits(spark, data_dir).collect()):
        hits_by_query[hit.query_id].append(hit)
    for query_id, ranking in exact.items():
        assert len({hit.id for hit in hits_by_query[query_id]}) == min(10, len(ranking))
        for hit, (_, exact_score) in zip(
            hits_by_query[query_id], ranking[:10], strict=True
        ):
            assert (
                hit.score == pytest.approx(dict(ranking)[hit.id])
                and hit.score >= exact_score / 1.01 - 1e-6
            )


@pytest.mark.parametrize("k", [1, 10])
def test_pruning_without_tolerance_is_exact(setup, k):
    index, queries = prepare_search(read_articles(*setup), read_queries(*setup))
    assert_rows(
        top_hits(index, queries, k), top_k_per_query(match_scores(index, queries), k)
    )


def test_approx_hits_are_independent_of_broadcast_threshold(spark, sample_dir):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set(settings.BROADCAST_BYTES, 0)
    hits = estimates.approx_top_hits(spark, sample_dir, tolerance=0.3).collect()
    assert_rows(
        estimates.approx_top_hits(no_broadcast_spark, sample_dir, tolerance=0.3), hits
    )
    assert {hit[:3] for hit in hits} != {
        hit[:3] for hit in estimates.approx_top_hits(spark, sample_dir, 0).collect()
    }


def test_hit_counts(setup):
    spark, data_dir = setup
    statement = f"""SELECT query, count(DISTINCT id) FROM (SELECT DISTINCT query, unnest(words) AS term FROM {SEARCHES})
        LEFT JOIN {sql.postings(sql.ARTICLE_TERMS)} USING (term) GROUP BY ALL"""
    exact = dict(fetch_sql_rows(data_dir, statement))
    estimated = estimates.approx_hit_counts(spark, data_dir).collect()
    assert sorted(query for query, _ in estimated) == sorted(exact)
    for query, n in estimated:
        assert abs(n - exact[query]) <= max(2, 0.05 * exact[query]) and (n == 0) == (
            exact[query] == 0
        )


def test_vocabulary_growth(setup):
    spark, data_dir = setup
    statement = f"""SELECT date_trunc('month', revised_at)::DATE AS month, count(*), flatten(list({sql.terms()}))
        FROM articles GROUP BY month ORDER BY month"""
    estimated = sorted(estimates.approx_vocabulary_growth(spark, data_dir).collect())
    seen_terms = set()
    for row, (month, n_articles, terms) in zip(
        estimated, fetch_sql_rows(data_dir, statement), strict=True
    ):
        seen_terms.update(terms)
        assert (row.month_start, row.n_articles) == (month, n_articles)
        assert (row.month_terms, row.total_terms) == pytest.approx(
            (len(set(terms)), len(seen_terms)), rel=0.05
        )


def test_frequent_terms(setup):
    spark, data_dir = setup
    exact = dict(
        fetch_sql_rows(
            data_dir, f"SELECT term, cf FROM {sql.term_stats(sql.ARTICLE_TOKENS)}"
        )
    )
    total = sum(exact.values())
    estimated = estimates.approx_frequent_terms(spark, data_dir).collect()
    assert {token for token, n in exact.items() if n >= 0.002 * total} <= {
        row.token for row in estimated
    }
    for row in estimated:
        assert row.total == total and exact[row.token] >= 0.001 * total
        assert abs(row.occurrences - exact[row.token]) <= 0.0005 * total


def test_length_quantiles(setup):
    spark, data_dir = setup
    lengths_by_ns = dict(
        fetch_sql_rows(
            data_dir, f"SELECT ns, list(len({sql.tokens()})) FROM articles GROUP BY ns"
        )
    )
    rows = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(ns, pct) for ns in lengths_by_ns for pct in estimates.PERCENTS],
    )
    for ns, pct, n_articles, doc_length in rows:
        lengths = np.array(lengths_by_ns[ns])
        assert n_articles == len(lengths) and doc_length in lengths
        assert (
            100 * np.mean(lengths <= doc_length) >= pct - 0.5
            and 100 * np.mean(lengths < doc_length) <= pct + 0.5
        )


def assert_good_neighbours(related, data_dir: str) -> None:
    ids, vectors = brute_force.unit_vectors(brute_force.read(data_dir, "articles"))
    similarities = vectors @ vectors.T
    index_by_id = {page_id: i for i, page_id in enumerate(ids)}
    np.fill_diagonal(similarities, 0)
    neighbours = defaultdict(list)
    for page_id, rank, related_id, similarity in sorted(related.collect()):
        assert (
            0
            < similarity
            == pytest.approx(
                similarities[index_by_id[page_id], index_by_id[related_id]], rel=1e-9
            )
        )
        neighbours[page_id].append((-round(similarity, 6), related_id))
        assert rank == len(neighbours[page_id]) <= 5
    assert all(entries == sorted(set(entries)) for entries in neighbours.values())
    assert (
        -sum(key for entries in neighbours.values() for key, _ in entries)
        >= 0.8 * np.sort(similarities)[:, -5:].sum()
    )


def test_related_articles(setup):
    assert_good_neighbours(estimates.approx_related_articles(*setup), setup[1])


def test_related_pages_falls_back_to_all_terms_when_too_few_matches(spark):
    texts = [
        "weir " * 9 + "mill",
        "weir",
        "mill " + "lock " * 9,
        "lock",
        "pond",
        "ford",
    ]
    index = index_pages(
        spark.createDataFrame(list(enumerate(texts)), "id long, content string")
    )
    assert_rows(
        find_related_pages(index, k=2).filter("id = 0").select("rank", "related_id"),
        [(1, 1), (2, 2)],
    )
