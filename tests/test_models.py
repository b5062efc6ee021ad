"""Tests for learned models using held-out accuracy, optimality conditions and synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pagesift import analyze
from pagesift.learning import relevance
from pagesift.learning.shards import ShardModel, split_into_shards
from pagesift.plans import estimates, ingestion, search
from pagesift.plans.quality_sql import JUDGED_PAIRS
from pagesift.plans.sql_fragments import STANDARD_SCORES
from pagesift.sources.tables import read_articles
from tests import odd_wiki
from tests.comparison import assert_rows

SCORED_PAIRS = f"{JUDGED_PAIRS} LEFT JOIN {STANDARD_SCORES} USING (query_id, id)"
TOPICS = ("boat", "farm", "star", "coin")


def accuracy(rows, score_col: str) -> float:
    by_query = defaultdict(list)
    for row in rows:
        by_query[row.query_id].append(row)
    pairs = (pair for group in by_query.values() for pair in combinations(group, 2))
    agreement = [
        np.sign((a.grade - b.grade) * (a[score_col] - b[score_col]))
        for a, b in pairs
        if a.grade != b.grade
    ]
    return (1 + np.mean(agreement)) / 2


def test_cross_validation_does_not_leak_held_out_grades(spark):
    examples = spark.range(200).selectExpr(
        "id % 10 AS query_id", "id", "id % 7D AS x", "id % 7 DIV 2 AS grade"
    )
    flipped = examples.withColumn(
        "grade", expr("if(query_id % 5 = 2, 3 - grade, grade)")
    )
    before, after = (
        relevance.fit_cross_validated_ranker(df, features=["x"])[0].drop("grade")
        for df in (examples, flipped)
    )
    assert_rows(after.filter("fold = 2"), before.filter("fold = 2"))
    assert after.filter("fold = 3 AND x > 0").intersect(before).isEmpty()


@pytest.mark.parametrize("label", [True, False])
def test_calibration_with_single_label(spark, label):
    examples = spark.range(3).selectExpr(
        "double(id) AS score", "2 AS m", "id AS dl", f"{label} AS relevant"
    )
    assert_rows(
        examples.select(
            relevance.predict_probability(relevance.fit_calibration(examples))
        ),
        [(float(label),)] * 3,
    )


def test_large_near_duplicate_cluster_is_split_across_shards(
    spark, small_dir, tmp_path
):
    near_dupes = spark.range(-600, 0).selectExpr(
        "id", "repeat('zeppelin hangar ', 30) || repeat('q', 2 + pmod(id, 6))"
    )
    token_table = analyze(read_articles(spark, small_dir).union(near_dupes), "standard")
    stored = split_into_shards(token_table, str(tmp_path), max_iterations=2)
    shard_sizes = Counter(row.shard for row in stored.dropna().collect())
    assert max(shard_sizes.values()) <= shard_sizes.total() / 2
    assert (
        stored.filter("id < 0").select("words_clean", "shard").distinct().count() == 6
    )
    assigned = ShardModel.load(spark, f"{tmp_path}/model").assign(token_table)
    assert_rows(assigned.select("id", "shard"), stored.select("id", "shard"))


@pytest.fixture(scope="module")
def topical_dir(tmp_path_factory) -> str:
    """Write a corpus where page n uses only synthetic words from topic n % 4. One page adds the rare term ``skiff``."""
    rng = random.Random(0)
    topic_words = {
        topic: [topic + "".join(suffix) for suffix in product("bcdf", "aeiou")]
        for topic in TOPICS
    }
    texts = [
        " ".join(rng.choices(topic_words[TOPICS[n % 4]], k=30)) for n in range(400)
    ]
    texts[0] += " skiff"
    articles = [
        (n, None, text, 0, None, datetime(2025, 1, 1))
        for n, text in enumerate([*texts, None, "the"])
    ]
    queries = [(0, "skiff"), (1, "farmba farmdu"), (2, "zzyzzq"), (3, None)]
    return odd_wiki.write(
        tmp_path_factory.mktemp("topics"),
        {"articles": articles, "saved_queries": queries},
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_top_hits,
        estimates.approx_hit_counts,
        estimates.approx_vocabulary_growth,
        estimates.approx_frequent_terms,
        estimates.approx_length_quantiles,
        estimates.approx_related_articles,
        ingestion.export_json_dumps,
        search.unicode_search,
        search.diversify_results,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
