"""Tests for performance on large and skewed data: skew joins, distributed ranking and efficient query plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from pagesift import (
    QuerySet,
    analyze,
    build_index,
    index_pages,
    prepare_search,
    search,
    settings,
    top_hits,
    workspace,
)
from pagesift.functions.bm25 import Bm25
from pagesift.operators import corpus, joins, links
from pagesift.operators.ordering import rank_in_group
from pagesift.operators.pruning import PrunedSearch
from pagesift.plans import estimates, statistics
from pagesift.sources import dumps
from pagesift.sources.tables import read_articles, read_queries, read_table, write_table
from tests.comparison import assert_rows


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, n: int, name: str) -> DataFrame:
    """Create a DataFrame where half of the rows have key 0 and some have a null key."""
    return spark.range(n).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id END AS key",
        f"id AS {name}",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(either_spark, how):
    left = make_skewed_df(either_spark, 200, "a")
    right = make_skewed_df(either_spark, 30, "b")
    assert_rows(
        joins.lookup_join(left, right, "key", how), left.join(right, "key", how)
    )


def test_hot_keys_are_salted_on_both_sides(spark):
    sides = joins.cut_hot_keys(
        make_skewed_df(spark, 20_000, "a"),
        make_skewed_df(spark, 1000, "b"),
        ["key"],
        500,
        100,
    )
    max_group_sizes = [
        side.groupBy("key", *joins.GRID).count().agg(F.max("count")).first()[0]
        for side in sides
    ]
    assert max_group_sizes[0] < 1000 and max_group_sizes[1] < 200


def test_large_table_is_not_broadcast(cramped_spark, plan):
    joined = joins.lookup_join(
        make_skewed_df(cramped_spark, 200, "a"),
        make_skewed_df(cramped_spark, 30, "b"),
        "key",
    )
    assert "SortMergeJoin" in plan(joined)


def test_large_vocabulary_broadcasts_only_frequent_terms(spark, small_dir):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, 20_000)
    index = index_pages(read_articles(session, small_dir))
    joined = corpus.with_term_statistics(index.postings, index.term_stats)
    assert_rows(joined, index.postings.join(index.term_stats, "term"))
    assert (
        settings.get_broadcast_threshold(spark)
        > joins.size_in_bytes(index.term_stats)
        > 20_000
    )


def test_size_estimate_includes_strings_nested_in_arrays_and_structs(spark):
    df = spark.range(10).selectExpr(
        "array(struct(repeat('é', 500), id), NULL) AS nested", "string(NULL) AS nothing"
    )
    assert 10_000 < joins.size_in_bytes(df) < 12_000


def test_rank_in_group_matches_window_row_number(cramped_spark):
    df = make_skewed_df(cramped_spark, 1000, "a").dropna()
    expected = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("a")))
    )
    assert_rows(rank_in_group(df, ["key"], [desc("a")]), expected)


@pytest.mark.parametrize(
    "job",
    [
        statistics.analyze_corpus,
        statistics.document_lengths,
        statistics.corpus_stats,
        statistics.vocabulary_idf,
        statistics.query_term_matrix,
        estimates.approx_frequent_terms,
        estimates.approx_vocabulary_growth,
    ],
)
def test_text_is_analyzed_once_in_jvm(spark, odd_dir, plan, job):
    plan_text = plan(job(spark, odd_dir))
    assert plan_text.count("lower(regexp_replace(") == 1
    assert "Python" not in plan_text and "title" not in plan_text


def test_postings_require_no_shuffle(spark, odd_dir, plan):
    assert "Exchange" not in plan(
        corpus.postings(analyze(read_articles(spark, odd_dir)))
    )


@pytest.mark.parametrize(
    ("parse", "call"),
    [(dumps.parse_json_dumps, "from_json("), (dumps.parse_xml_dumps, "from_xml(")],
)
def test_dumps_are_parsed_once(spark, odd_dir, plan, parse, call):
    assert (
        plan(
            dumps.select_valid_pages(parse(read_table(spark, odd_dir, "dump_files")))
        ).count(call)
        == 1
    )


def test_single_query_search_avoids_shuffle_join_and_sort(spark, odd_dir, plan):
    plan_text = plan(
        search(read_articles(spark, odd_dir), "stone bridge", unique_ids=True)
    )
    assert "TakeOrderedAndProject" in plan_text and not re.search(
        "Exchange|Join|Sort", plan_text
    )


def test_batch_search_applies_partial_top_k_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        top_hits(
            *prepare_search(
                read_articles(spark, sample_dir), read_queries(spark, sample_dir)
            )
        )
    )
    assert "row_number(), 10, Partial" in plan_text
    assert not re.search(
        r"hashpartitioning\(query_id#\d+L, id#|NestedLoop|Cartesian|Python", plan_text
    )


def test_large_batch_search_avoids_python_udfs_and_cross_joins(
    cramped_spark, odd_dir, plan
):
    text = plan(
        top_hits(
            *prepare_search(
                read_articles(cramped_spark, odd_dir),
                read_queries(cramped_spark, odd_dir),
            )
        )
    )
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", text)


def test_pruning_skips_most_postings_of_frequent_term(spark, sample_dir):
    queries = spark.sql(
        "VALUES (1, 'river'), (2, 'river observatory') AS queries (id, content)"
    )
    index, queries = prepare_search(read_articles(spark, sample_dir), queries)
    matches = index.postings.join(
        PrunedSearch(index, queries, [Bm25()]).plan_top(10), "term"
    ).filter("term = 'river'")
    assert (
        20
        * matches.filter(
            col("weight") * Bm25().sat(index.avgdl) >= col("needed")
        ).count()
        < matches.count()
    )


def test_task_count_scales_with_rows_not_cores(spark):
    assert [settings.estimate_task_count(spark, 10**n) for n in (2, 6, 9, 12)] == [
        1,
        4,
        1000,
        1_000_000,
    ]


def test_large_query_set_with_small_vocabulary_keeps_term_filter(spark):
    queries = QuerySet.analyze(
        spark.range(12_000).selectExpr("id", "'stone bridge' AS content"), "standard"
    )
    assert (queries.n_rows, queries.vocabulary) == (24_000, {"stone", "bridge"})


def test_link_rank_releases_intermediate_checkpoints(spark, odd_dir, count_checkpoints):
    links.link_rank(read_articles(spark, odd_dir, "title"), iterations=6).collect()
    assert count_checkpoints() == 3


def test_only_checkpoints_created_inside_scope_are_released(
    spark, tmp_path, count_checkpoints
):
    outer_checkpoint = workspace.checkpoint(spark.range(3))
    stored = write_table(spark.range(2), str(tmp_path))
    with workspace.temporary_checkpoints():
        workspace.run_concurrently(
            spark, lambda: workspace.checkpoint(outer_checkpoint)
        )
        workspace.release_checkpoints(stored, outer_checkpoint.filter("true"))
        assert count_checkpoints() == 2
    assert (count_checkpoints(), outer_checkpoint.count(), stored.count()) == (1, 3, 2)


def test_stored_index_uses_predicate_pushdown(spark, odd_dir, tmp_path, plan):
    index = build_index(read_table(spark, odd_dir, "articles"), str(tmp_path))
    queries = QuerySet.analyze(
        spark.sql("SELECT 1 AS id, 'stone bridge' AS content"), "standard"
    )
    assert re.search(
        r"PushedFilters: .*In\(term, \[bridge,stone\]\)",
        plan(index.for_queries(queries).postings),
    )
    assert re.search(r"PushedFilters: .*In\(id, ", plan(index.search("stone bridge")))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(workspace.CHECKPOINT_DIR) in workspace.new_scratch_path(
        spark, "anything"
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
