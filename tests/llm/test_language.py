"""Tests for language identification, covering held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pagesift.llm import jobs
from pagesift.llm.language import fit_language_model, identify_languages
from tests.llm.made_up import get_physical_plan, generate_words, table

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages with overlapping alphabets, so that short texts are ambiguous.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "абвгдежз"}


def generate_examples(
    seed: int, n_per_lang: int, n_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, " ".join(generate_words(rng, n_words, letters)))
        for lang, letters in ALPHABETS.items()
        for _ in range(n_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(
            spark,
            [*generate_examples(0, 150, 200), (None, "abc"), ("dd", None), ("dd", "1")],
            LABELLED_SCHEMA,
        )
    )


def test_job_held_out_accuracy(spark, sample_dir):
    rows = jobs.predict_languages(spark, sample_dir).join(
        jobs.read_input(spark, sample_dir, "documents"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    labels, texts = zip(*generate_examples(1, 700, 2), strict=True)
    predictions = model.predict(pa.array(texts), 0.8).to_pylist()
    correct = np.array(
        [
            row["lang_pred"] == label
            for row, label in zip(predictions, labels, strict=True)
        ]
    )
    scores, rejected = (
        np.array([row[name] for row in predictions]) for name in ("score", "rejected")
    )
    assert abs(scores.mean() - correct.mean()) < 0.05
    assert correct[~rejected].mean() > 0.97 > correct[rejected].mean()


def test_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        "12 + 3 ́",
        "ΑΒΓ δεζ ηθι",
        "АБВ ГДЕ ЖЗА",
        "abab baba " * 20 + "ijij jiji " * 30_000,
    ]
    docs = table(
        spark,
        [(text, "old", 1, 2) for text in texts * 2],
        "text string, score string, row int, found int",
    )
    result = identify_languages(docs, model)
    rows = result.collect()
    assert (
        result.columns == [*docs.columns, "lang_pred", "rejected"]
        and rows[:6] == rows[6:]
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert rows[3].rejected and rows[3].lang_pred in ALPHABETS
    assert [(row.lang_pred, row.rejected) for row in rows[4:6]] == [
        ("cc", False),
        ("bb", False),
    ]
    assert (
        get_physical_plan(result.filter("NOT rejected")).count("ArrowEvalPython") == 1
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [*generate_examples(2, 40, 20), ("rare", "zzz yyy")]
    model_a, model_b = (
        fit_language_model(table(spark, r, LABELLED_SCHEMA), max_rows=8)
        for r in (rows, rows[::-1] * 2)
    )
    assert model_a.languages == (*ALPHABETS, "rare") and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )
    assert model_a.embeddings[-1].sum() < 8 * 20 * 13 * 4


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "words")]), model).collect() == [
        (1, "words", "und", 0.0, True)
    ]
    assert identify_languages(table(spark, []), model).collect() == []
