"""Tests that spelling correction filters out most non-matching vocabulary signatures before the shuffle."""

from itertools import product

import pytest

from pagesift.operators import joins, spelling
from tests.comparison import assert_rows


@pytest.fixture
def term_stats(cramped_spark):
    """Return term statistics for two real words and 1,000 synthetic ones."""
    words = [
        "lantern",
        "orchard",
        *("quix" + "".join(suffix) for suffix in product("bfgjkmpvwz", repeat=3)),
    ]
    return cramped_spark.createDataFrame(
        [(word, 1) for word in words], "term string, df long"
    )


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the row count of the left side of each shuffle join."""
    counts, salt = [], joins.cut_hot_keys
    monkeypatch.setattr(
        joins,
        "cut_hot_keys",
        lambda left, *args: counts.append(left.count()) or salt(left, *args),
    )
    return counts


def test_suggestions_shuffle_few_signatures(cramped_spark, term_stats, shuffled):
    typos = cramped_spark.sql("VALUES ('lanten'), ('ocrhard'), ('qzi') AS typos (term)")
    expected = [
        ("lanten", "lantern", 1, 1),
        ("ocrhard", "orchard", 2, 1),
        ("qzi", None, None, None),
    ]
    assert_rows(spelling.suggest_corrections(typos, term_stats), expected)
    assert sum(shuffled) < 3000


def test_query_correction_shuffles_few_signatures(cramped_spark, term_stats, shuffled):
    corrected = spelling.correct_queries(
        cramped_spark.sql("SELECT 'lanten ocrhard' AS query"), term_stats
    )
    assert_rows(corrected, [("lanten ocrhard", "lantern orchard", 3)])
    assert sum(shuffled) < 3000
