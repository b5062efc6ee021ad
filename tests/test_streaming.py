"""Tests for streaming jobs with out-of-order events, duplicates across batches and crashes."""

import os
from datetime import datetime, timedelta
from math import log

import pytest
from pyspark.errors import StreamingQueryException

from pagesift import LiveCorpus, QuerySet, build_index, index_pages, settings
from pagesift.plans import streams_sql
from pagesift.sources.batches import BatchTables
from pagesift.sources.tables import SCHEMAS, read_articles, read_queries, read_table
from pagesift.streaming.pages import DumpIngest, PageEditConsumer, QueryAlerts
from pagesift.streaming.searches import SearchAnswers, SearchSessions, TrendingTerms
from tests.comparison import assert_rows, fetch_sql_rows
from tests.odd_wiki import json_dump


@pytest.fixture
def deliver_badly(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job in overlapping, out-of-order batches, injecting a crash before and after a commit."""
    original_record = BatchTables.record

    def crash_pre_commit(tables, batches):
        raise RuntimeError("power cut")

    def crash_post_commit(tables, batches):
        original_record(tables, batches)
        raise RuntimeError("power cut")

    def replay_events(table: str, job_factory):
        events = read_table(spark, odd_dir, table)
        input_dir = f"{tmp_path}/inbox"
        for buckets, crash in (
            ("0, 1", None),
            ("1, 2, 3", crash_pre_commit),
            ("0, 3, 4", crash_post_commit),
        ):
            events.filter(
                f"pmod(hash({events.columns[0]}), 5) IN ({buckets})"
            ).write.parquet(input_dir, "append")
            stream = spark.readStream.schema(events.schema).parquet(input_dir)
            if crash:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(BatchTables, "record", crash)
                    job_factory().catch_up(stream)
            job_factory().catch_up(stream)
        return job_factory()

    return replay_events


def test_page_edit_consumer(spark, odd_dir, tmp_path, deliver_badly):
    LiveCorpus.open_or_create(read_table(spark, odd_dir, "articles"), str(tmp_path))
    job = deliver_badly("page_edits", lambda: PageEditConsumer(spark, str(tmp_path)))
    assert_rows(
        job.corpus.vocabulary(), fetch_sql_rows(odd_dir, streams_sql.STREAM_TERM_STATS)
    )
    edited = (
        job.corpus.versions()
        .filter("rev_id IS NOT NULL")
        .join(job.corpus.documents(), ["id", "rev_id"], "left")
    )
    expected = fetch_sql_rows(odd_dir, streams_sql.STREAM_PAGE_UPSERTS)
    assert_rows(
        edited.select("id", "rev_id", "deleted", "title", "words_clean"), expected
    )


def test_query_alerts(spark, odd_dir, tmp_path, deliver_badly):
    queries = QuerySet.analyze(read_queries(spark, odd_dir), "standard")
    job = deliver_badly(
        "page_edits", lambda: QueryAlerts(spark, str(tmp_path), queries)
    )
    assert_rows(job.alerts(), fetch_sql_rows(odd_dir, streams_sql.STREAM_QUERY_ALERTS))


def test_search_answers(spark, odd_dir, tmp_path, deliver_badly):
    index = index_pages(read_articles(spark, odd_dir))
    job = deliver_badly(
        "search_log", lambda: SearchAnswers(spark, str(tmp_path), index)
    )
    assert_rows(
        job.answers(), fetch_sql_rows(odd_dir, streams_sql.STREAM_SEARCH_ANSWERS)
    )


@pytest.mark.parametrize(
    "n_unknown_words", [0, 30], ids=["terms_listed", "terms_joined"]
)
def test_micro_batch_scans_postings_once(
    spark, tmp_path, stored_plans, n_unknown_words
):
    session = spark.newSession()
    ts = datetime(2025, 3, 3)
    session.conf.set(settings.BROADCAST_BYTES, "20000")
    pages = [(1, "A", "mill"), (2, "B", "weir"), (3, "C", None), (4, "D", "lock gate")]
    index = build_index(
        session.createDataFrame(pages, "id long, title string, content string"),
        f"{tmp_path}/index",
    )
    unknown_words = " ".join("z" * (n + 2) for n in range(n_unknown_words))
    requests = [
        (1, "mill"),
        (1, "mill"),
        (2, None),
        (3, "the"),
        (4, "weir mill"),
        (5, unknown_words),
    ]
    batch = session.createDataFrame(
        [(n, None, text, None, ts, ts) for n, text in requests], SCHEMAS["search_log"]
    )

    job = SearchAnswers(session, str(tmp_path), index)
    job.process(batch, 0)
    plans = stored_plans()
    assert (
        plans.count("ReadSchema: struct<term:string,id:bigint")
        + plans.count("struct<term:string,tf:bigint")
        == 1
    )
    assert "ShuffledHashJoin" not in plans
    empty_results = [(n, [], None) for n in (2, 3, 5)]
    assert_rows(
        job.answers(), [(1, [1], log(5 / 2)), (4, [1, 2], log(5 / 2)), *empty_results]
    )


def test_trending_terms(spark, odd_dir, tmp_path, deliver_badly):
    job = deliver_badly("search_log", lambda: TrendingTerms(spark, str(tmp_path)))
    assert_rows(
        job.trending(), fetch_sql_rows(odd_dir, streams_sql.STREAM_TRENDING_TERMS)
    )


def test_search_sessions(spark, odd_dir, tmp_path, deliver_badly):
    job = deliver_badly("search_log", lambda: SearchSessions(spark, str(tmp_path)))
    assert_rows(
        job.sessions(), fetch_sql_rows(odd_dir, streams_sql.STREAM_SEARCH_SESSIONS)
    )


def test_late_search_merges_two_sessions(spark, tmp_path):
    def make_searches(*minutes: int):
        start = datetime(2025, 3, 9, 1, 45)
        rows = [
            (minute, 1, None, None, start + timedelta(minutes=minute), start)
            for minute in minutes
        ]
        return spark.createDataFrame(rows, SCHEMAS["search_log"])

    job = SearchSessions(spark, str(tmp_path))
    job.process(make_searches(0, 60), 0)
    assert job.sessions().count() == 2
    job.process(make_searches(30), 1)
    assert_rows(job.sessions(), [(1, 0, 3, 0, 3_600_000_000, True)])


def test_small_batches_are_compacted_and_release_checkpoints(
    spark, tmp_path, count_checkpoints
):
    (tmp_path / "input").mkdir()
    for n in range(19):
        (tmp_path / f"input/{n}.json").write_text(
            json_dump([(n, "T", "mill")]) if n % 3 else ""
        )
    job = DumpIngest(spark, f"{tmp_path}/corpus", str(tmp_path), "input")
    job.catch_up(job.stream(files_per_batch=1))
    assert (
        job.tables.n_finished(),
        job.pages().count(),
        job.tables.read("quarantine").count(),
    ) == (19, 12, 7)
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in job.tables.read("documents").inputFiles()
            }
        )
        == 4
    )
    assert count_checkpoints() == 0


def test_running_dump_stream_ingests_old_files_and_quarantines_malformed_files(
    spark, tmp_path
):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "new.json").write_text(json_dump([(1, "T", "mill")]))
    (input_dir / "empty.json").touch()
    job = DumpIngest(spark, f"{tmp_path}/corpus", str(tmp_path), "input")
    query = job.start(job.stream(files_per_batch=1))
    try:
        query.processAllAvailable()
        # The truncated file is synthetic test data.
        for name, body in (
            ("old.json", json_dump([(1, "T", None)])),
            ("cut.json", "{"),
        ):
            (tmp_path / name).write_text(body)
            os.utime(tmp_path / name, (10**9, 10**9))
            (tmp_path / name).rename(input_dir / name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.pages(),
        [
            ("input/new.json", 1, "T", "mill", ["mill"]),
            ("input/old.json", 1, "T", None, []),
        ],
    )
    assert_rows(
        job.tables.read("quarantine").select("file_path"),
        [("input/cut.json",), ("input/empty.json",)],
    )
