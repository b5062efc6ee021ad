"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from pagesift.llm import jobs, jobs_sql, setsketch
from pagesift.llm.components import connected_components
from pagesift.llm.near_duplicates import (
    _assign_cross_component_tiles,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pagesift.llm.words import mix64
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    table,
    split_words,
)


def shingles(text: str | None) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def least_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations((doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        >= threshold
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in least_reachable(shingle_sets, edges).items()
    ]


@pytest.mark.parametrize(
    ("session", "threshold", "block_size"),
    [("spark", "0.8", 2**18), ("cramped_spark", "0.85", 5000)],
)
def test_matches_brute_force_on_dense_clusters_and_chains(
    request, session, threshold, block_size
):
    rng = random.Random(2)
    base_words = generate_words(rng, 140)
    chain_words = generate_words(rng, 500)
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 7)]
    texts += [
        base_words[:60] + generate_words(rng, rng.randint(3, 30)) for _ in range(60)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(base_words).upper(),
        "É b",
        "é b",
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    groups = find_near_duplicate_groups(
        table(request.getfixturevalue(session), rows), float(threshold), 5, block_size
    )
    assert_rows(groups, brute_force_clusters(rows, Fraction(threshold)))


def test_threshold_is_inclusive_and_edge_case_ids_and_extra_columns_are_preserved(
    spark,
):
    words = [f"w{n}" for n in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(words[16:])
    rows = [
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
        (4, "twice over"),
        (4, "twice over"),
        (5, None),
    ]
    docs = table(
        spark,
        [("x", 0, 0, *row) for row in rows],
        "id string, kept int, home int, doc_id int, text string",
    )
    deduplicated = drop_near_duplicates(docs, 0.85)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated, [("x", 0, 0, *row) for row in rows if row[0] != 2])


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1050)),
        (7, 7),
        (5000, 5000),
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])


def sketch_range(start: int, end: int) -> np.ndarray:
    return setsketch.compute_set_sketches(
        mix64(np.arange(start, end) + 1), np.array([0, end - start])
    )


def test_merged_sketches_equal_sketch_of_union():
    assert (
        setsketch.merge(sketch_range(0, 700), sketch_range(400, 900))
        == sketch_range(0, 900)
    ).all()


@pytest.mark.parametrize("n_own", [20, 100, 300])
def test_joint_estimate_is_accurate_and_never_excludes_true_similarity(n_own):
    true_similarity = 1 - 2 * n_own / 1000
    size = 1000 - n_own
    pairs = [
        (
            sketch_range(start, start + size)[0],
            sketch_range(start + n_own, start + 1000),
        )
        for start in range(0, 200_000, 1000)
    ]
    estimates = [
        setsketch.JointEstimate(left, size, right, np.array([size]))
        for left, right in pairs
    ]
    errors = (
        np.array([estimate.similarity[0] for estimate in estimates]) - true_similarity
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.035
    assert all(estimate.may_reach(true_similarity)[0] for estimate in estimates)
    assert not any(
        estimate.may_reach(true_similarity + 0.3)[0] for estimate in estimates
    )


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.group_near_duplicates(spark, sample_dir),
        sample_dir,
        jobs_sql.GROUP_NEAR_DUPLICATES,
    )


def test_large_component_is_paired_with_singletons_without_being_replicated(spark):
    docs = spark.range(1020).selectExpr(
        "id", "if(id < 1000, 0, id) AS component", "component AS home"
    )
    docs = docs.selectExpr("*", "1 AS centrality", "1 AS weight")
    assignments = _assign_cross_component_tiles(
        docs, docs.selectExpr("id", "explode(array(1L, 2L, 3L)) AS bucket"), 100
    ).collect()
    large_component = [row for row in assignments if row.id < 1000]
    assert sorted(row.id for row in large_component) == list(range(1000))
    for singleton_id in range(1000, 1020):
        assert {(row.tile, row.guest) for row in large_component} <= {
            (row.tile, not row.guest) for row in assignments if row.id == singleton_id
        }
