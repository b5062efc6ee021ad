"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pytest

from pagesift.llm import jobs
from pagesift.llm.decontamination import HammingIndex, MatchConfig, find_contamination
from tests.comparison import assert_rows, fetch_sql_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def weighted_shingles(words: list[str]) -> Counter:
    weights = Counter()
    for shingle in zip(words, words[1:], words[2:], strict=False):
        weights[shingle] += len("".join(shingle).encode())
    return weights


def best_similarity(doc: list[str], item: list[str]) -> float:
    item_shingles = weighted_shingles(item)
    windows = (
        weighted_shingles(doc[start : start + len(item)])
        for start in range(max(len(doc) - len(item), 0) + 1)
    )
    return max(
        (item_shingles & window).total() / (item_shingles | window).total()
        for window in windows
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(4)
    items = [generate_words(rng, rng.randint(12, 60)) for _ in range(7)] + [
        generate_words(rng, 5) * 4
    ]
    docs = [items[0][:-2], items[1] + items[2]]
    for _ in range(150):
        item = replace_random_words(rng, rng.choice(items), rng.randint(0, 6))
        docs.append(
            generate_words(rng, rng.randint(0, 20))
            + item
            + generate_words(rng, rng.randint(0, 20))
        )
    similarities = [
        (d, i, best_similarity(doc, item))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    return docs, items, [row for row in similarities if row[2] >= 0.5]


def matches(spark, docs, items, **options) -> list[tuple]:
    docs = table(spark, enumerate(map(" ".join, docs)))
    items = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = find_contamination(docs, items, **options).collect()
    return [
        (row.doc_id, match.item_id, match.similarity)
        for row in rows
        for match in row.matches
    ]


def test_max_radius_matches_brute_force_with_partitioned_benchmark(
    either_spark, planted
):
    docs, items, expected = planted
    assert_rows(
        matches(
            either_spark,
            docs,
            items,
            matching=MatchConfig(radius=64, n_blocks=64),
            part_bytes=4000,
        ),
        expected,
    )


def test_default_radius_has_high_recall_and_no_false_positives(spark, planted):
    docs, items, expected = planted
    actual = {row[:2] for row in matches(spark, docs, items)}
    assert (
        {row[:2] for row in expected if row[2] >= 0.7}
        <= actual
        <= {row[:2] for row in expected}
    )
    assert len(actual) >= 0.97 * len(expected)


def test_hamming_index_returns_exactly_the_fingerprints_within_radius():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 20, replace=False))
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    query_idx, match_idx, _ = HammingIndex(fingerprints, radius=17, n_blocks=6).search(
        queries
    )
    assert np.array_equal(
        [query_idx, match_idx],
        np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= 17),
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    # Synthetic benchmark data.
    question = "Which river flows past the Élysée, and where does it end?"
    items = table(
        spark,
        [(5, question), (4, question), (None, "two words"), (6, None), (7, "?!")],
        ITEMS_SCHEMA,
    )
    leaks = [
        question.upper().replace(" ", "!! "),
        "filler " * 200_000 + question,
        "just two words here",
    ]
    rows = [(None, text, "x", 1) for text in [*leaks, leaks[0], *EDGE_CASE_TEXTS]]
    result = find_contamination(
        table(spark, rows, "doc_id int, text string, matches string, key_1 int"), items
    )
    assert result.columns == ["doc_id", "text", "matches", "key_1", "contaminated"]
    actual = [
        (row.text, row.contaminated, [match[:2] for match in row.matches])
        for row in result.collect()
    ]
    expected = dict(zip(leaks, [[(4, 0)], [(4, 200_000)], [(None, 1)]], strict=True))
    assert_rows(
        actual, [(row[1], row[1] in leaks, expected.get(row[1], [])) for row in rows]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b c")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, "a", False, [])]


def test_job_flags_all_verbatim_leaks_and_few_other_documents(spark, sample_dir):
    flagged = {
        row.doc_id
        for row in jobs.flag_benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    verbatim = fetch_sql_rows(
        sample_dir,
        "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert (
        verbatim
        and {doc_id for (doc_id,) in verbatim} <= flagged
        and len(flagged) <= 1.3 * len(verbatim)
    )
