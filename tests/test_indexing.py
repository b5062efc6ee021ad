"""Tests for stored indexes, live corpora, segments and resumable builds."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import raise_error, reverse, transform

from pagesift import (
    InvalidCorpusError,
    LiveCorpus,
    QuerySet,
    build_index,
    index_pages,
    load_index,
    search,
    top_hits,
)
from pagesift.functions import clock
from pagesift.indexing import segments, verification
from pagesift.indexing.live_corpus import SnapshotStore
from pagesift.indexing.resumable import ResumableBuild
from pagesift.operators.corpus import analyze
from pagesift.operators.scoring import search_index
from pagesift.plans import ingestion_sql
from pagesift.plans.indexes import posting_blocks
from pagesift.plans.sql_fragments import edited_pages
from pagesift.sources import dumps
from pagesift.sources.batches import BatchTables
from pagesift.sources.tables import SCHEMAS, read_articles, read_queries, read_table
from tests.comparison import assert_rows, fetch_sql_rows
from tests.odd_wiki import json_dump

EDITS_SCHEMA = SCHEMAS["page_edits"]
POSTING_COLUMNS = ("term", "id", "tf", "dl")


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, title string, content string")


def assert_same_index(actual, expected):
    assert (actual.n_docs, actual.total_len) == (expected.n_docs, expected.total_len)
    assert_rows(
        actual.postings.select(*POSTING_COLUMNS),
        expected.postings.select(*POSTING_COLUMNS),
    )
    assert_rows(actual.term_stats.select("term", "df", "cf"), expected.term_stats)


@pytest.mark.parametrize("mode", ["compat", "unicode"])
def test_stored_index_search_matches_raw_text_search(
    either_spark, odd_dir, tmp_path, mode
):
    articles = read_articles(either_spark, odd_dir, "title")
    query = "Café 1904 οδος salt"
    build_index(articles, str(tmp_path), mode)
    hits = load_index(either_spark, str(tmp_path)).search(query, k=25)
    assert_rows(hits.select("rank", "id", "score"), search(articles, query, 25, mode))


@pytest.mark.parametrize("query", ["salt marsh", "zzyzzq", "the", ""])
def test_index_search_pads_results_with_unmatched_pages(spark, odd_dir, query):
    articles = read_articles(spark, odd_dir)
    assert_rows(
        search_index(index_pages(articles, "compat"), query), search(articles, query)
    )


def test_large_index_is_bucketed_and_can_be_overwritten(
    spark, cramped_spark, sample_dir, tmp_path
):
    index = build_index(
        read_articles(cramped_spark, sample_dir, "title"), str(tmp_path)
    )
    assert len(list(tmp_path.glob("postings/bucket=*"))) == index.n_buckets > 1
    hits = (
        load_index(spark, str(tmp_path))
        .search("river stone bridge")
        .select("rank", "id", "score")
    )
    assert_rows(
        hits,
        search(read_articles(spark, sample_dir), "river stone bridge", mode="standard"),
    )

    rebuilt = build_index(
        pages(spark, (1, "T", "weir weir"), (2, None, None)), str(tmp_path)
    )
    assert_rows(rebuilt.postings.select(*POSTING_COLUMNS), [("weir", 1, 2, 2)])
    assert (rebuilt.n_docs, rebuilt.avgdl) == (2, 1.0)


@pytest.mark.parametrize("second_id", [1, None])
def test_duplicate_or_null_ids_leave_existing_index_intact(spark, tmp_path, second_id):
    build_index(pages(spark, (5, "T", "mill")), str(tmp_path))
    with pytest.raises(InvalidCorpusError):
        build_index(pages(spark, (1, "T", "a"), (second_id, "T", "b")), str(tmp_path))
    assert load_index(spark, str(tmp_path)).n_docs == 1


def test_incomplete_index_cannot_be_loaded(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(tmp_path))
    valid_pages = pages(spark, (5, "T", "mill"))
    build_index(valid_pages, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        build_index(
            valid_pages.withColumn("title", raise_error("disk full").cast("string")),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(tmp_path))


def test_verification_detects_tables_from_different_builds(spark, tmp_path):
    build_index(
        pages(spark, (1, "T", "mill weir"), (2, "T", "weir"), (3, "T", None)),
        f"{tmp_path}/new",
    )
    old_index = build_index(
        pages(spark, (1, "T", "mill weir"), (4, "T", "lock")), f"{tmp_path}/old"
    )
    old_index.postings.write.parquet(f"{tmp_path}/new/postings", "overwrite")
    report = verification.verify(load_index(spark, f"{tmp_path}/new"))
    assert_rows(report, [("pages", 4, 2), ("terms", 3, 2), ("corpus", 1, 0)])


@pytest.mark.parametrize(
    ("table", "damage", "faults"),
    [
        ("documents", lambda df: df.union(df), (2, 0)),
        ("documents", lambda df: df.replace("weir", "lock"), (1, 0)),
        (
            "tokens",
            lambda df: df.withColumn("words_clean", transform("words_clean", reverse)),
            (2, 0),
        ),
        ("term_stats", lambda df: df.union(df), (0, 2)),
    ],
)
def test_verification_detects_duplicate_rows_and_mismatched_tokens(
    spark, tmp_path, table, damage, faults
):
    index = build_index(
        pages(spark, (1, "T", "mill weir"), (2, "T", "weir")), str(tmp_path)
    )
    report = verification.verify(
        replace(index, **{table: damage(getattr(index, table))})
    )
    assert_rows(
        report, [("pages", 2, faults[0]), ("terms", 2, faults[1]), ("corpus", 1, 0)]
    )


def test_posting_blocks_are_written_in_sorted_order(cramped_spark, odd_dir, tmp_path):
    posting_blocks(cramped_spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("part-*"))
    keys = [
        row
        for file in files
        for row in cramped_spark.read.parquet(str(file))
        .select("term", "block_no")
        .collect()
    ]
    assert len(files) > 1 and keys == sorted(keys) and ("river", 1) in keys


def test_live_corpus_matches_full_rebuild(spark, odd_dir, tmp_path):
    live = LiveCorpus.open_or_create(
        read_table(spark, odd_dir, "articles"), f"{tmp_path}/live"
    )
    edits = read_table(spark, odd_dir, "page_edits")
    for batch_filter in (
        "edited_at >= '2025-03-08'",
        "rev_id % 2 = 0",
        "true",
        "rev_id % 3 = 0",
    ):
        live.apply(edits.filter(batch_filter))
    assert spark.read.parquet(f"{tmp_path}/live/tokens/batch=4").isEmpty()

    final = pages(
        spark,
        *fetch_sql_rows(odd_dir, f"SELECT id, title, content FROM {edited_pages()}"),
    )
    rebuilt = index_pages(final.drop("title"))
    queries = QuerySet.analyze(read_queries(spark, odd_dir), "standard")
    assert_rows(top_hits(live.index(), queries), top_hits(rebuilt, queries))
    for corpus in (live, live.compact(f"{tmp_path}/compact")):
        assert_rows(corpus.documents().select(final.columns), final)
        assert_rows(
            corpus.tokens().select("id", "words_clean"),
            analyze(final).select("id", "words_clean"),
        )
        assert_same_index(corpus.index(), rebuilt)


def test_backfill_matches_daily_batches(spark, odd_dir, tmp_path):
    articles = read_table(spark, odd_dir, "articles")
    edits = read_table(spark, odd_dir, "page_edits")
    received_date = clock.calendar_date("received_at")
    LiveCorpus.open_or_create(articles, f"{tmp_path}/backlog").apply(
        edits, batch_by=received_date
    )
    for (batch_date,) in sorted(edits.select(received_date).distinct().collect()):
        LiveCorpus.open_or_create(articles, f"{tmp_path}/daily").apply(
            edits.filter(received_date == batch_date)
        )
    for table in ("documents", "tokens", "postings", "term_stats", "corpus_stats"):
        assert_rows(
            *(
                spark.read.parquet(f"{tmp_path}/{name}/{table}")
                for name in ("backlog", "daily")
            )
        )


def test_late_edit_does_not_restore_deleted_page_after_compaction(spark, tmp_path):
    def make_edit(rev_id: int, kind: str, hour: int):
        timestamp = datetime(2025, 3, 3, hour)
        return spark.createDataFrame(
            [(rev_id, 1, kind, "T", "weir", timestamp, timestamp)], EDITS_SCHEMA
        )

    live = LiveCorpus.open_or_create(pages(spark, (1, "T", "mill")), f"{tmp_path}/live")
    live.apply(make_edit(1, "delete", 12))
    compacted = live.compact(f"{tmp_path}/compact")
    compacted.apply(make_edit(2, "put", 11))
    assert compacted.documents().isEmpty() and compacted.term_stats().isEmpty()
    with pytest.raises(FileExistsError):
        compacted.compact(f"{tmp_path}/live")


def test_snapshot_switch_is_atomic_and_old_snapshot_rejects_edits(
    spark, tmp_path, monkeypatch
):
    snapshots = SnapshotStore(spark, str(tmp_path))
    ts = datetime(2025, 3, 3)
    snapshots.start(pages(spark, (1, "T", "mill")))
    old_snapshot = snapshots.current()
    edit = spark.createDataFrame([(7, 1, "put", "T", "weir", ts, ts)], EDITS_SCHEMA)
    old_snapshot.apply(edit)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTables, "record", lambda tables, batches: 1 / 0)
        snapshots.fold(1)
    assert snapshots.latest() == 0

    snapshots.fold(1)
    snapshot_files = set(tmp_path.glob("snapshot=1/**/part-*"))
    snapshots.fold(1)
    assert snapshots.latest() == 1 and snapshot_files == set(
        tmp_path.glob("snapshot=1/**/part-*")
    )
    assert_rows(snapshots.current().documents(), [(1, "T", "weir", 7, 1)])
    with pytest.raises(FileNotFoundError, match="later snapshot"):
        old_snapshot.apply(edit)


def test_uncommitted_batches_are_ignored_and_overwritten(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path), {"rows": "id bigint"})
    tables.stage(
        [0, 1], rows=spark.createDataFrame([(10, 0), (20, 1)], "id long, batch long")
    )
    assert tables.read("rows").isEmpty()
    tables.stage([0, 1], rows=spark.createDataFrame([(11, 0)], "id long, batch long"))
    tables.record([0, 1])
    assert_rows(tables.read("rows"), [(11, 0)])


def test_batches_are_compacted_into_few_directories(spark, tmp_path):
    tables = BatchTables(
        spark, str(tmp_path), {"rows": "id bigint", "unused": "id bigint"}, fan_in=3
    )
    tables.stage(
        range(29),
        rows=spark.range(29, numPartitions=1)
        .filter("id % 5 > 0")
        .selectExpr("id", "id AS batch"),
    )
    for n_batches, n_dirs in [(4, 1), (9, 4), (10, 1), (28, 1), (29, 2)]:
        tables.record(range(tables.n_finished(), n_batches))
        assert_rows(tables.read("rows"), [(n, n) for n in range(n_batches) if n % 5])
        assert (
            len({file.rpartition("/")[0] for file in tables.read("rows").inputFiles()})
            == n_dirs
        )


def test_segments_can_be_written_in_any_order(spark, odd_dir, tmp_path):
    records = dumps.parse_json_dumps(
        read_table(spark, odd_dir, "dump_files").filter("folder LIKE 'input%'")
    )
    for date_filter in ("arrived_at >= '2025-03-04'", "arrived_at < '2025-03-05'"):
        segments.write_segments(records.filter(date_filter), f"{tmp_path}/segments")
    merged = segments.merge_segments(spark, f"{tmp_path}/segments", f"{tmp_path}/index")
    latest_pages = dumps.get_latest_versions(
        dumps.select_valid_pages(records, "arrived_at", "file_path")
    )
    assert_same_index(merged, index_pages(latest_pages.select("id", "content")))


@pytest.mark.parametrize("n_finished", [0, 3])
def test_resumed_build_skips_committed_days(spark, odd_dir, tmp_path, n_finished):
    dump_files = read_table(spark, odd_dir, "dump_files").filter("folder = 'input'")
    build = ResumableBuild(spark, str(tmp_path))
    assert not build.run(dump_files, max_days=n_finished)
    committed_files = set(tmp_path.glob("tokens/*/part-*"))
    build.stage(dump_files, build.pending(dump_files)[:2])
    with pytest.raises(RuntimeError, match="not finished"):
        build.read("tokens")

    resumed = ResumableBuild(spark, str(tmp_path))
    assert resumed.run(dump_files, days_per_job=3)
    assert committed_files <= set(tmp_path.glob("tokens/*/part-*"))
    assert_rows(
        resumed.progress(), fetch_sql_rows(odd_dir, ingestion_sql.RESUME_INDEX_BUILD)
    )
    assert_rows(
        resumed.read("documents"),
        dumps.select_valid_pages(dumps.parse_json_dumps(dump_files)),
    )


def test_late_arriving_file_for_committed_day_is_ingested(spark, tmp_path):
    rows = [
        (f"input/{n}", "input", datetime(2025, 3, 3, n), json_dump([(n, "T", "mill")]))
        for n in (1, 2)
    ]
    build = ResumableBuild(spark, str(tmp_path))
    for n_arrived in (1, 2, 2):
        assert build.run(spark.createDataFrame(rows[:n_arrived], SCHEMAS["dump_files"]))
    assert_rows(build.read("documents"), [(1, "T", "mill"), (2, "T", "mill")])
    assert_rows(build.progress(), [(date(2025, 3, 3), 2, 0, 2, 2)])
