"""Tests that Python workers release freed memory to the OS after each task."""

from pathlib import Path

import pyarrow as pa
import pytest

from pagesift.llm import memory
from pagesift.llm.substrings import remove_repeated_passages
from pagesift.llm.tokens import default_tokenizer_path, tokenize_into_pieces


def resident_megabytes() -> float:
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
        / 1024
    )


def test_fragmented_heap_memory_is_released_when_task_ends():
    live_buffers, rss_samples = [], []

    def fragment_heap(batches):
        live_buffers.extend([b"x" * 50_000 + bytes(n % 2) for n in range(2000)][19::20])
        rss_samples.append(resident_megabytes())
        yield from batches

    assert list(memory.with_memory_release(fragment_heap)(iter([1, 2]))) == [1, 2]
    assert resident_megabytes() < rss_samples[0] - 50


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: tokenize_into_pieces(docs, default_tokenizer_path()),
        remove_repeated_passages,
    ],
)
def test_operator_tasks_release_memory(spark, tmp_path, monkeypatch, operator):
    monkeypatch.setattr(
        memory, "return_freed_memory", lambda: (tmp_path / "returned").touch()
    )
    assert operator(
        spark.sql("SELECT 1L AS doc_id, repeat('lantern orchard ', 20000) AS text")
    ).collect()
    assert (tmp_path / "returned").exists()


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    texts = spark.range(100, numPartitions=1).selectExpr("rpad(id, 1000, 'x') AS text")

    def get_max_batch_size() -> int:
        sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n long",
        )
        return max(row.n for row in sizes.collect())

    with memory.small_batches(spark, 10_000):
        assert get_max_batch_size() <= 11
    assert get_max_batch_size() == 100
