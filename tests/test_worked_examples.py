"""Test jobs on a synthetic four-page wiki against hand-calculated expected rows.

Each page has four terms, so the saturated term frequency is 1 for one occurrence and 10/7 for two.
"""

from datetime import datetime
from math import log, log2

import pytest

from pagesift.plans import graph, quality, search
from tests import odd_wiki
from tests.comparison import assert_rows

TIME = datetime(2025, 3, 3)
SAMPLE_DOCUMENTS = [
    ("Mill", "stone bridge of the stone bridge"),
    ("Stone", "bridge mill weir stone"),
    ("Ferry", "ferry ferries mill weir"),
    ("Lock", "lock gate lock keeper"),
]
# IDF for document frequencies of 1 and 2, and the saturated term frequency for two occurrences.
RARE = log(5 / 2)
SHARED = log(5 / 3)
TWICE = 10 / 7


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *queries: str, pages=SAMPLE_DOCUMENTS, grades=()):
        tables = {
            "articles": [
                (n, title, text, 0, None, TIME)
                for n, (title, text) in enumerate(pages, 1)
            ],
            "saved_queries": list(enumerate(queries)),
            "search_log": [
                (n, None, query, None, TIME, TIME) for n, query in enumerate(queries)
            ],
            "judgments": [(0, page_id, 1, grade) for page_id, grade in grades],
        }
        return job(spark, odd_wiki.write(tmp_path, tables))

    return run_job


def test_boolean_search(run):
    hits = run(search.boolean_search, "+stone mill", "mill -ferry", "-stone")
    assert_rows(
        hits,
        [(0, 1, 2, 2 * SHARED, 2), (0, 2, 1, TWICE * SHARED, 2), (1, 1, 2, SHARED, 1)],
    )


def test_prefix_search(run):
    hits = run(search.prefix_search, "ferr* lock lock", "ferry")
    assert_rows(hits, [(0, 1, 3, 2 * RARE, 2), (0, 2, 4, TWICE * RARE, 2)])


def test_phrase_search(run):
    assert_rows(
        run(search.phrase_search, "stone bridge", "Bridge, stone", "stone"),
        [(0, 1, 2, 0), (1, 1, 1, 1)],
    )


def test_proximity_search(run):
    hits = run(search.proximity_search, "stone bridge", "weir mill")
    assert_rows(hits, [(0, 1, 2, 0), (0, 2, 4, 0), (1, 2, 2, 1), (1, 3, 2, 2)])


def test_fielded_search(run):
    # Three pages contain "mill" in some field. A title match has weight 3, which saturates to 2.5 * 3 / 4.5.
    idf = log(5 / 4)
    assert_rows(
        run(search.fielded_search, "mill"),
        [(0, 1, 1, idf * 5 / 3), (0, 2, 2, idf), (0, 3, 3, idf)],
    )


def test_feedback_search(run):
    expansion_terms = ["ferries", "mill", "weir"]
    assert_rows(
        run(search.feedback_search, "ferry"),
        [
            (0, 1, 3, 1.5 * RARE + SHARED, expansion_terms),
            (0, 2, 2, SHARED, expansion_terms),
        ],
    )


def test_evaluate_ranking(run):
    # Both modes rank page 2 second. Only compat mode also ranks the unmatched pages 3 and 4.
    metrics = run(
        quality.evaluate_ranking, "stone", grades=[(1, 0), (2, 1), (2, 2), (4, 3)]
    )
    dcg_at_2, ideal_dcg = 3 / log2(3), 7 + 3 / log2(3)
    compat_row = ("compat", 0, 0.2, 1.0, 0.5, (dcg_at_2 + 7 / log2(5)) / ideal_dcg)
    assert_rows(
        metrics, [("standard", 0, 0.1, 0.5, 0.5, dcg_at_2 / ideal_dcg), compat_row]
    )


def test_link_rank(run):
    # A links to B, a dangling node. Each iteration maps A's PageRank r to 0.075 + 0.425 * (1 - r), converging to 20/57.
    rank_a = 20 / 57 + (1 / 2 - 20 / 57) * 0.425**20
    ranks = run(
        graph.link_rank,
        pages=[("A", "[[B]] [[B#Top|again]] [[A]] [[C]]"), ("B", "[[Category:A]]")],
    )
    assert_rows(ranks, [(1, rank_a, 0), (2, 1 - rank_a, 1)])


def test_resolve_redirects(run):
    targets = {"A": "B#Part", "B": "End", "C": "Nowhere", "D": "E", "E": "E"}
    pages = [
        *((title, f"#redirect [[{target}]]") for title, target in targets.items()),
        ("End", "mill"),
    ]
    unresolved = [
        (3, "broken", None, None),
        (4, "loop", None, None),
        (5, "loop", None, None),
    ]
    assert_rows(
        run(graph.resolve_redirects, pages=pages),
        [(1, "ok", 6, 2), (2, "ok", 6, 1), *unresolved],
    )
