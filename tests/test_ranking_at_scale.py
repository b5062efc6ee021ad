"""Tests that joined (query term, posting) pairs are processed within their task, without a shuffle."""

import re

import pytest

from pagesift import prepare_search, top_hits
from pagesift.functions.bm25 import Bm25
from pagesift.operators import joins, ranking
from pagesift.operators.pruning import PrunedSearch
from pagesift.sources.tables import read_articles, read_queries
from tests.comparison import assert_rows

PAGE_SORT_MERGE_JOIN_PATTERN = r"SortMergeJoin \[id#\d+L\]"


def prepare_saved_query_search(spark, data_dir: str):
    return prepare_search(read_articles(spark, data_dir), read_queries(spark, data_dir))


def test_queries_above_broadcast_threshold_are_joined_by_page_block(
    spark, cramped_spark, small_dir, capsys
):
    hits = top_hits(*prepare_saved_query_search(cramped_spark, small_dir))
    hits.explain()
    plan = capsys.readouterr().out
    assert re.search(r"ShuffledHashJoin \[block#\d+, term#", plan)
    assert not re.search(r"hashpartitioning\((id|block)#", plan)
    assert_rows(hits, top_hits(*prepare_saved_query_search(spark, small_dir)))


def test_lookup_join_supports_large_table_with_only_array_and_double_columns(
    cramped_spark,
):
    requests = cramped_spark.sql(
        "VALUES (1, array('mill')), (2, array('pier')) AS requests (id, words)"
    )
    rankings = cramped_spark.sql(
        "SELECT array('mill') AS words, array(7L) AS hit_ids, 0.5D AS top_score"
    )
    assert_rows(
        joins.lookup_join(requests, rankings, "words"), [(["mill"], 1, [7], 0.5)]
    )


def test_pair_ranks_are_computed_without_sort_merge_join(
    either_spark, small_dir, capsys
):
    index, queries = prepare_saved_query_search(either_spark, small_dir)
    ranked_pairs = ranking.top_k_per_query(
        ranking.match_scores(index, queries), 15
    ).filter("rank IN (2, 15)")
    ranks = ranking.compute_pair_ranks(ranked_pairs, index, queries)
    ranks.explain()
    assert not re.search(PAGE_SORT_MERGE_JOIN_PATTERN, capsys.readouterr().out)
    assert_rows(ranks.select(ranked_pairs.columns), ranked_pairs)


def test_parameter_grid_is_scored_without_case_branch_per_setting(
    spark, small_dir, capsys
):
    (index, queries), grid = prepare_saved_query_search(spark, small_dir), [
        Bm25(),
        Bm25(1.2, 0.25),
        Bm25(2.0, 1.0),
    ]
    hits = ranking.top_hits_per_setting(index, queries, 10, grid)
    hits.explain()
    assert "WHEN (setting" not in capsys.readouterr().out
    expected = ranking.top_k_per_query(ranking.match_scores(index, queries, grid[2]))
    assert_rows(hits.filter("setting = 2").drop("setting"), expected)


def test_deep_scores_return_each_matching_page_once(cramped_spark, small_dir):
    index, queries = prepare_saved_query_search(cramped_spark, small_dir)
    search = PrunedSearch(index, queries, [Bm25()])
    plan = search.plan_above(
        queries.terms.selectExpr("query_id", "0D AS least_score").distinct()
    )
    assert_rows(
        search.deep_scores(plan).drop("setting"), ranking.match_scores(index, queries)
    )
