"""Tests that scores match values derived from the formulas and are consistent across implementations."""

import pytest

from pagesift import (
    Bm25,
    InvalidCorpusError,
    QuerySet,
    index_pages,
    prepare_search,
    top_hits,
)
from pagesift.operators import corpus
from pagesift.operators.explain import explain_scores
from pagesift.operators.scoring import score, score_tokens, search
from pagesift.plans.search import diversify_results, unicode_search
from pagesift.plans.single_query import score_token_table, search_text_table
from pagesift.sources.tables import read_articles, read_queries, read_table
from tests import brute_force
from tests.comparison import assert_rows

CORPORA = {
    "twins": ["the document text", "the document text"],
    "tools": [
        "hi heard spark think spark beautiful",
        "java java spark spark nosql sql",
        "logistic regression models neat spark",
    ],
    "rarity": [
        "common common common pad",
        "rare pad pad pad",
        *["common pad pad pad"] * 2,
        "pad pad pad pad",
    ],
    "blanks": ["alpha\n\nbeta", "alpha beta", "the of", "1837"],
    "wordless": ["the of", None],
}

# (corpus name, query, expected ranking in compat mode, expected ranking in standard mode)
RANKINGS = [
    ("twins", "document", {1: 1.0, 2: 1.0}, {1: 0.0, 2: 0.0}),
    (
        "tools",
        "spark java wow",
        {2: 5.329852, 1: 3.927790, 3: 3.581629},
        {2: 0.971835, 1: 0.0, 3: 0.0},
    ),
    ("tools", "java", {2: 2.095209, 1: 0.693147, 3: 0.693147}, {2: 0.971835}),
    ("tools", "java java", {2: 4.498719, 1: 1.694596, 3: 1.694596}, {2: 1.943670}),
    ("tools", "wow", {1: 0.0, 2: 0.0, 3: 0.0}, {}),
    ("tools", "the of and", {}, {}),
    (
        "rarity",
        "common rare",
        {1: 4.383016, 2: 3.716349, 3: 3.716349, 4: 3.716349, 5: 2.716349},
        {2: 1.098612, 1: 0.675775, 3: 0.405465, 4: 0.405465},
    ),
    (
        "blanks",
        "alpha",
        {2: 1.380391, 1: 1.200481, 3: 0.510826, 4: 0.510826},
        {1: 0.352294, 2: 0.352294},
    ),
    ("blanks", "1837", {4: 1.687296, 1: 1.200481, 2: 0.510826, 3: 0.510826}, {}),
    ("wordless", "alpha", {1: 0.0, 2: 0.0}, {}),
]


def make_text_df(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents, 1)), "id long, content string"
    )


@pytest.mark.parametrize(("name", "query", "compat", "standard"), RANKINGS)
def test_known_rankings(spark, name, query, compat, standard):
    for mode, expected in (("compat", compat), ("standard", standard)):
        hits = search(make_text_df(spark, CORPORA[name]), query, mode=mode).collect()
        assert [(hit.id, round(hit.score, 6)) for hit in hits] == list(expected.items())
        assert [hit.rank for hit in hits] == list(range(1, len(hits) + 1))


def test_known_ranking_of_sample_documents(spark, small_dir):
    hits = search_text_table(spark, small_dir).filter("rank IN (1, 2, 10)")
    compat = [
        ("compat", 31, 12.606855),
        ("compat", 58, 12.423533),
        ("compat", 194, 11.971331),
    ]
    standard = [
        ("standard", 31, 6.059586),
        ("standard", 131, 5.405692),
        ("standard", 78, 3.591736),
    ]
    assert_rows(hits.selectExpr("mode", "doc_id", "round(score, 6)"), compat + standard)


def test_rows_with_duplicate_ids_are_scored_separately_then_summed(spark):
    token_lists = [["a", "b"], ["a"], ["b", None], None]
    unique_df = spark.createDataFrame(
        list(enumerate(token_lists)), "id long, words_clean array<string>"
    )
    duplicate_df = spark.createDataFrame(
        list(zip([1, 1, 2**32 + 1, 1], token_lists, strict=True)), unique_df.schema
    )
    by_id = dict(score_tokens(unique_df, ["a", "b"]).collect())
    assert_rows(
        score_tokens(duplicate_df, ["a", "b"]),
        [(1, by_id[0] + by_id[1] + by_id[3]), (2**32 + 1, by_id[2])],
    )


def test_scores_are_independent_of_partitioning_and_term_order(spark, odd_dir):
    articles = read_articles(spark, odd_dir)
    assert_rows(
        score(articles.repartition(13), "mill river stone"),
        score(articles.coalesce(1), "Stone mill river"),
    )


@pytest.mark.parametrize("mode", ["compat", "standard"])
def test_batch_search_matches_single_query_search(either_spark, odd_dir, mode):
    articles = read_articles(either_spark, odd_dir)
    query = "salt 1904 observatory salt"
    params = Bm25(k1=0.9, b=1.0)
    batch = top_hits(
        *prepare_search(articles, make_text_df(either_spark, [query]), mode),
        k=2000,
        params=params
    )
    assert_rows(batch.drop("query_id"), search(articles, query, 2000, mode, params))


def test_term_scores_sum_to_standard_score(spark, odd_dir):
    index, queries = prepare_search(
        read_articles(spark, odd_dir), read_queries(spark, odd_dir)
    )
    hits = top_hits(index, queries)
    assert_rows(
        explain_scores(hits, index, queries)
        .groupBy("query_id", "id")
        .sum("term_score"),
        hits.drop("rank"),
    )


def test_partial_index_rejects_unindexed_queries(spark):
    indexed, unindexed = (
        QuerySet.analyze(make_text_df(spark, [text]), "standard")
        for text in ("java", "spark")
    )
    with pytest.raises(ValueError, match="other queries"):
        top_hits(
            index_pages(make_text_df(spark, CORPORA["tools"]), queries=indexed),
            unindexed,
        )


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="BM25"):
        Bm25(b=1.5)
    with pytest.raises(ValueError, match="at least 1"):
        search(make_text_df(spark, ["a"]), "a", k=0)
    for schema in (
        "id string, words_clean array<string>",
        "id long, words_clean array<int>",
        "id long, words string",
    ):
        with pytest.raises(InvalidCorpusError):
            corpus.as_token_table(spark.createDataFrame([], schema))


def test_token_lists_with_null_id_are_quarantined(spark, odd_dir, tmp_path):
    score_token_table(spark, odd_dir, output=str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        read_table(spark, odd_dir, "token_lists").filter("id IS NULL"),
    )


def test_unicode_search(setup):
    spark, data_dir = setup
    pages = brute_force.read(data_dir, "articles", brute_force.unicode_terms)
    queries = brute_force.read(data_dir, "saved_queries", brute_force.unicode_terms)
    rankings = brute_force.rankings(pages, queries).items()
    expected = [
        (query, rank, *hit)
        for query, hits in rankings
        for rank, hit in enumerate(hits[:10], 1)
    ]
    assert_rows(unicode_search(spark, data_dir), expected)


def test_diversified_results_match_brute_force_mmr(setup):
    spark, data_dir = setup
    pages = brute_force.read(data_dir, "articles")
    terms = {page: set(words) for page, words in pages.items()}
    expected = []
    for query, hits in brute_force.rankings(
        pages, brute_force.read(data_dir, "saved_queries")
    ).items():
        candidates, selected = dict(hits[:30]), []
        max_score = max(candidates.values(), default=0)
        while candidates and len(selected) < 10:
            max_sim = {
                a: max(
                    (
                        len(terms[a] & terms[b]) / len(terms[a] | terms[b])
                        for b in selected
                    ),
                    default=0,
                )
                for a in candidates
            }
            _, best_id = min(
                (
                    -round(
                        0.7 * (candidates[a] / max_score if max_score else 0)
                        - 0.3 * max_sim[a],
                        6,
                    ),
                    a,
                )
                for a in candidates
            )
            selected.append(best_id)
            expected.append((query, len(selected), best_id, candidates.pop(best_id)))
    assert_rows(diversify_results(spark, data_dir), expected)
