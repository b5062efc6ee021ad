"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from pagesift.llm import jobs, jobs_sql
from pagesift.llm.substrings import CountMinSketch, remove_repeated_passages
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_words,
    table,
    split_words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(words),
                sorted(removed_positions),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 2**23), (13, 30_000), (1, 2**23)]
)
def test_matches_brute_force_regardless_of_block_size(spark, window, block_bytes):
    rng = random.Random(1)
    passages = [generate_words(rng, n) for n in (12, 13, 14, 60, 200)]
    texts = [
        " ".join(
            word
            for _ in range(3)
            for word in generate_words(rng, rng.randint(0, 9)) + rng.choice(passages)
        )
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(passages[3]),
        " ".join(generate_words(rng, 200_000) + passages[4]),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, "only here " * 9),
        (rows[2][0], texts[3]),
    ]

    result = remove_repeated_passages(table(spark, rows), window, block_bytes).collect()
    removed_positions = [
        [i for span in row.removed for i in range(span[0], span[0] + span[1])]
        for row in result
    ]
    actual = [
        (row.doc_id, row.n_words, positions, split_words(row.text))
        for row, positions in zip(result, removed_positions, strict=True)
    ]
    assert_rows(actual, brute_force(rows, window))
    assert [row.n_removed for row in result] == list(map(len, removed_positions))
    assert not Counter(
        (row.doc_id, row.text) for row in result if not row.n_removed
    ) - Counter(rows)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c", "x", 7, 7, 7),
        (2, " keep\n\na  b\tc this\na b c", "y", 8, 8, 8),
    ]
    docs = table(
        spark,
        rows,
        "doc_id int, text string, `odd.name` string, block int, row int, n_words int",
    )
    result = remove_repeated_passages(docs, window=3)
    assert result.columns == [*docs.columns, "n_removed", "removed"]
    assert_rows(
        result.drop("removed"),
        [(1, "a b c", "x", 7, 7, 3, 0), (2, " keep\n\nthis\n", "y", 8, 8, 8, 6)],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    hashes = (
        np.random.default_rng(0).choice(2**32, 50_000, replace=False).astype(np.uint32)
    )
    sketch = CountMinSketch(len(hashes))
    for batch in (hashes[:30_000], hashes[29_000:], np.repeat(np.uint32(5), 2)):
        sketch.merge(np.sort(batch))
    assert (sketch.estimate(np.append(hashes[29_000:30_000], np.uint32(5))) == 2).all()
    assert np.mean(sketch.estimate(hashes[:29_000]) > 1) < 0.02


def test_job_matches_sql_and_plan_has_single_file_scan(spark, sample_dir):
    result = jobs.deduplicate_passages(spark, sample_dir)
    assert_matches_sql(result, sample_dir, jobs_sql.DEDUPLICATE_PASSAGES)
    assert get_physical_plan(result).count("FileScan") == 1
