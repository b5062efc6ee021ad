"""Tests that corpus read and write tasks are sized by bytes and that term counts are computed once."""

from datetime import datetime

from pagesift.functions import arrays
from pagesift.indexing.live_corpus import LiveCorpus
from pagesift.plans import indexes
from pagesift.sources.batches import BatchTables
from pagesift.sources.dump_folders import read_dump_folder
from pagesift.sources.tables import SCHEMAS
from tests.comparison import assert_rows


def test_small_dump_files_are_coalesced_into_few_partitions(spark, tmp_path):
    (tmp_path / "input").mkdir()
    for n in range(1000):
        (tmp_path / "input" / f"{n}.json").write_text("{}" if n else "")
    dump_files = read_dump_folder(spark, str(tmp_path), "input")
    assert (
        dump_files.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    )
    assert_rows(dump_files.groupBy("body").count(), [("", 1), ("{}", 999)])


def test_positional_index_splits_single_input_file_into_bounded_partitions(
    cramped_spark, tmp_path
):
    articles = cramped_spark.range(200, numPartitions=1).selectExpr(
        "id", "'lantern orchard harbour ferries' content"
    )
    articles.write.parquet(f"{tmp_path}/articles.parquet")
    stored = indexes.positional_index(cramped_spark, str(tmp_path))
    rows_per_file = [
        count for _, count in stored.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 800 and max(rows_per_file) <= 200


def test_new_live_corpus_derives_term_stats_from_postings(spark, tmp_path, monkeypatch):
    is_first = iter([True])
    original = arrays.term_counts
    # Every term_counts call after the first receives an empty token array.
    monkeypatch.setattr(
        arrays,
        "term_counts",
        lambda w: original(arrays.filter_words(w, str(next(is_first, False)))),
    )
    pages = spark.sql(
        "VALUES (1L, 'A', 'mill  mill pier'), (2L, 'B', 'mill'), (3L, 'C', NULL) t (id, title, content)"
    )
    assert_rows(
        LiveCorpus.open_or_create(pages, str(tmp_path)).term_stats(),
        [("mill", 2, 3), ("pier", 1, 1)],
    )


def test_edited_pages_are_scanned_once_on_compaction_and_not_on_snapshot_read(
    either_spark, tmp_path, monkeypatch
):
    rows = [
        (1, "A", "mill"),
        (2, "B", "weir"),
        (3, "C", None),
        (3, "C", None),
        (None, "D", "lock"),
    ]
    pages = either_spark.createDataFrame(rows, "id long, title string, content string")
    edits = [
        (7, 1, "put", "A", "pier"),
        (7, 1, "put", "A", "pier"),
        (8, 2, "delete", None, None),
    ]
    timestamp = datetime(2025, 3, 3)
    live = LiveCorpus.open_or_create(pages, f"{tmp_path}/live")
    live.apply(
        either_spark.createDataFrame(
            [(*edit, timestamp, timestamp) for edit in edits], SCHEMAS["page_edits"]
        )
    )
    tables_read, read = [], BatchTables.read
    monkeypatch.setattr(
        BatchTables,
        "read",
        lambda tables, name: tables_read.append(name) or read(tables, name),
    )

    compacted = live.compact(f"{tmp_path}/folded")
    expected = [
        (1, "pier", 7, 1),
        (3, None, None, 0),
        (3, None, None, 0),
        (None, "lock", None, 1),
    ]
    assert_rows(compacted.documents().drop("title"), expected)
    # One read finds the edited pages and the other copies the table.
    assert tables_read.count("tokens") == 2
    assert_rows(compacted.versions(), live.versions())
    assert_rows(compacted.index().postings, live.index().postings)
