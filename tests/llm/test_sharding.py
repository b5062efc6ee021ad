"""Tests for shard balance, rebalancing and slot map versioning."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from pagesift.llm import jobs
from pagesift.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.comparison import assert_rows
from tests.llm.made_up import generate_words, table


@pytest.fixture(scope="module")
def docs(spark):
    """Return skewed documents: one hot text makes up a third of the rows, and all other texts appear twice."""
    rng = random.Random(6)
    texts = [
        " ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(2000)
    ] * 2 + ["hot text " * 15] * 2000
    return table(spark, enumerate(texts))


def imbalance(rows, n_shards: int) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(n_shards))
    return max(
        abs(size * n_shards / shard_sizes.total() - 1) for size in shard_sizes.values()
    )


def test_shard_sizes_are_balanced_and_only_hot_key_spans_shards(docs):
    rows = assign_shards(docs, plan_shards(docs, 8)).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert imbalance(rows, 8) <= 0.01
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text " * 15
    ]


@pytest.mark.parametrize(("n_shards", "least_share"), [(8, 0), (9, 1 / 9), (6, 2 / 8)])
def test_rebalance_data_movement_is_near_minimal(docs, n_shards, least_share):
    initial_map = plan_shards(docs, 8)
    rebalanced_map = rebalance(docs, initial_map, n_shards)
    before, after = (
        assign_shards(docs, slot_map).collect()
        for slot_map in (initial_map, rebalanced_map)
    )
    moved_bytes = sum(
        old.size
        for old, new in zip(before, after, strict=True)
        if old.shard != new.shard
    )
    assert rebalanced_map.version == 2 and imbalance(after, n_shards) <= 0.01
    assert moved_bytes <= 1.1 * least_share * sum(row.size for row in before)


def test_slot_map_versions_are_persisted_and_never_overwritten(spark, tmp_path):
    root = str(tmp_path)
    slot_maps = [SlotMap(1, 2, (0, 1, 1), (-(2**63),)), SlotMap(2, 3, (0, 1, 2))]
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, root)
    for slot_map in slot_maps:
        slot_map.save(spark, root)
    assert [SlotMap.load(spark, root, 1), SlotMap.load(spark, root)] == slot_maps
    with pytest.raises(FileExistsError):
        slot_maps[0].save(spark, root)


def test_write_shards_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path
):
    rows = [
        (None, None, "x", 1),
        (1, "", "x", 2),
        (2, "é" * 100_000, "x", 3),
        (3, "a", "x", 4),
        (3, "a", "x", 4),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, shard string, text_hash int")
    slot_map = plan_shards(docs, 3)
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    assigned = assign_shards(docs, slot_map)
    assert [(row.text_hash, row.size) for row in assigned.collect()] == [
        (1, 1),
        (2, 1),
        (3, 200_001),
        (4, 2),
        (4, 2),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned.columns), assigned
    )


def test_empty_table_produces_uniform_slot_map(spark):
    assert Counter(plan_shards(table(spark, []), 8).owners) == dict.fromkeys(
        range(8), 512
    )


def test_job_numbers_shard_rows_contiguously_and_reuses_slot_map(
    spark, sample_dir, tmp_path
):
    rows, rerun_rows = (
        jobs.shard_documents(spark, sample_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    texts = [
        (row.doc_id, row.text.encode())
        for row in jobs.read_input(spark, sample_dir, "documents").collect()
    ]
    assert_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    expected_slots = [
        (shard, slot)
        for shard, n in Counter(row.shard for row in rows).items()
        for slot in range(n)
    ]
    assert_rows([(row.shard, row.slot) for row in rows], expected_slots)
    assert imbalance(rows, 8) <= 0.01
    assert_rows(rerun_rows, [(*row[:-1], 2) for row in rows])
