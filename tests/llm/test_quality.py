"""Tests for quality metrics against a Python reference, and for policies and ablations on hand-computed cases."""

import random
from collections import Counter

import pytest

from pagesift.llm import jobs, jobs_sql
from pagesift.llm.quality import (
    BASE_POLICY,
    RULES,
    WEB_POLICY,
    Policy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    runs_python,
    table,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = "The old ferry crosses the river twice a day, and most people on board know each other by name."


def measure(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_without_shuffle_or_python_udfs(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "#é\t",
        "\x85",
        " \n",
        "<\U0001f600> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "".join(texts) * 10]),
        (None, "a a a a a a"),
        (0, texts[0]),
    ]
    docs = table(
        spark,
        [(*row, 1, "x") for row in rows],
        "doc_id bigint, text string, words int, n_words string",
    )
    metrics = compute_quality_metrics(docs.coalesce(1))
    assert_rows(
        metrics.select(*BASE_COLUMNS),
        [(doc_id, *measure(text)) for doc_id, text in rows],
    )
    assert not runs_python(metrics) and "Exchange" not in get_physical_plan(metrics)


def test_each_rule_sets_its_own_bit(spark):
    # Synthetic examples of low-quality and abusive text.
    words = CLEAN_TEXT.split()
    failing_texts = {
        "too_few_words": "Too short.",
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "repeated_lines": f"menu\nmenu\n{CLEAN_TEXT}\nmenu",
        "many_symbols": CLEAN_TEXT.replace(" ", "# "),
        "odd_word_length": " ".join(word * 6 for word in words),
        "few_letters": " ".join(f"{word}{n:06d}" for n, word in enumerate(words)),
        "mostly_capitals": CLEAN_TEXT.upper(),
        "mostly_bullets": "\n".join(f"- {word}" for word in words),
        "cut_off_lines": "...\n".join(words),
        "blocked_words": f"You STUPID idiot! {CLEAN_TEXT}",
    }
    rows = [
        *failing_texts.items(),
        ("clean", f"{CLEAN_TEXT} An oxymoron, a closer look, a jerky ride."),
    ]
    result = apply_policy(
        compute_quality_metrics(table(spark, rows, "doc_id string, text string"))
    )
    expected = [(rule, 1 << bit, [rule], False) for bit, rule in enumerate(RULES)]
    assert_rows(
        result.select("doc_id", "failed_bits", "failed_rules", "kept"),
        [*expected, ("clean", 0, [], True)],
    )


def test_policies_and_ablations_need_only_failure_bitmask_and_word_count(spark):
    metrics = table(
        spark,
        [(0, 1), (1, 10), (1, 20), (3, 100), (4, 1000), (5, 10_000)],
        "failed_bits long, n_words long",
    )
    assert [row.kept for row in apply_policy(metrics, BASE_POLICY).collect()] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert all(row.kept for row in apply_policy(metrics, Policy(9, ())).collect())
    assert_rows(
        compute_rule_ablations(metrics, BASE_POLICY).filter("n_failed > 0"),
        [
            ("too_few_words", True, 4, 3, 10_030),
            ("repeated_phrases", True, 1, 0, 0),
            ("repeated_lines", False, 2, 1, 1000),
        ],
    )
    with pytest.raises(ValueError, match="typo"):
        Policy(4, ("typo",))


def test_empty_table_and_empty_blocklist(spark):
    metrics = compute_quality_metrics(table(spark, []), blocked_words=[])
    assert (
        apply_policy(metrics, WEB_POLICY).collect()
        == compute_rule_ablations(metrics).collect()
        == []
    )


def test_job_matches_sql_and_keeps_documents_labelled_high_quality(spark, sample_dir):
    result = jobs.evaluate_quality(spark, sample_dir)
    assert_matches_sql(
        result.select(*BASE_COLUMNS, "base_failed"),
        sample_dir,
        jobs_sql.BASE_MEASUREMENTS,
    )
    high_quality_docs = result.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).filter("quality = 1 AND toxic = 0")
    assert (
        high_quality_docs.filter("NOT base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        >= 0.97
    )
    assert result.filter("kept AND base_failed").isEmpty()
    n_recovered = sum(
        row.n_docs_changed
        for row in jobs.ablate_quality_rules(spark, sample_dir).collect()
    )
    assert n_recovered == result.filter("bit_count(failed_bits) = 1").count()
