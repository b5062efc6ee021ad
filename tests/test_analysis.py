"""Tests for analyzers, markup handling and other column functions."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, lower, regexp_replace

from pagesift.functions import analysis, arrays, clock, markup
from pagesift.functions.stop_words import STOP_WORDS
from tests import brute_force

TOKENIZATION_CASES = {
    "The Victorian era": ["victorian", "era"],
    "spark Spark SPARK!": ["spark", "spark", "spark"],
    "well-known e-mail": ["wellknown", "email"],
    "Don't stop": ["dont", "stop"],
    "Café naïve": ["caf", "nave"],
    "born in 1837 here": ["born", ""],
    " lead": ["", "lead"],
    "trail \t": ["trail"],
    "x\n\ny\tz": ["x", "", "y", "z"],
    "x\fy\x0bz": ["x", "y", "z"],
    "x\u00a0y": ["xy"],
    "": [""],
    "1837": [""],
    " \t ": [],
    "18 37": [],
    "the of and": [],
    None: [],
}


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def test_tokens_and_terms(spark):
    assert evaluate(spark, analysis.tokens, TOKENIZATION_CASES) == list(
        TOKENIZATION_CASES.values()
    )
    assert evaluate(spark, analysis.terms, TOKENIZATION_CASES) == [
        [word for word in words if word] for words in TOKENIZATION_CASES.values()
    ]


def test_stop_words_match_spark_defaults(spark):
    assert list(STOP_WORDS) == sorted(
        w for w in StopWordsRemover.loadDefaultStopWords("english") if "'" not in w
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("aAiIsTx \t\n\x0b\f\r1'é\u00a0İ", max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_tokens_match_spark_ml(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "content string")
    df = df.withColumn("text", lower(regexp_replace("content", r"[^a-zA-Z\s]", "")))
    df = Tokenizer(inputCol="text", outputCol="words").transform(df)
    df = StopWordsRemover(inputCol="words", outputCol="expected").transform(df)
    assert df.filter(analysis.tokens("content") != col("expected")).collect() == []


def test_stems(spark):
    text = "ferries ferry ties ies aies zeies stones bus virus glass toes gas thes"
    expected = "ferry ferry ty ies aie zeie stone bus virus glass toe gas the"
    assert evaluate(spark, analysis.stems, [text]) == [expected.split()]


def test_unicode_terms(spark):
    texts = [
        "Caf\u00e9 Cafe\u0301 half-moon",
        "ΟΔΟΣ İstanbul ﬁord ½ ２０２４",
        "don't THE 東京 река ٣ 𝐁old 😀x ß",
        "",
        None,
    ]
    assert evaluate(spark, analysis.unicode_terms, texts) == [
        brute_force.unicode_terms(text) for text in texts
    ]
    assert brute_force.unicode_terms(texts[0]) == ["cafe", "cafe", "half", "moon"]


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError, match="Unknown mode"):
        analysis.get_analyzer("fuzzy")


def test_term_counts(spark):
    inputs = [[], [""], ["b", "a", "", "b", "é", "b"], ["x"] * 1000]
    assert evaluate(spark, arrays.term_counts, inputs, "array<string>") == [
        sorted(Counter(x).items()) for x in inputs
    ]


def test_keep_words_handles_special_characters(spark):
    words = ["it's", "a\\b", "${spark.app.name}", "') OR true OR ('", "", "é", "a b"]
    assert evaluate(
        spark,
        lambda c: arrays.keep_words(c, words),
        [[*words, "other", None]],
        "array<string>",
    ) == [words]


def test_visible_text(spark):
    cases = {
        "a" + "{{x" * 40 + "}}" * 40 + "b": "a b",
        "a<!-- <ref> -->b<ref>\n{{c</ref>d}}": "a b d}}",
        "[[Page|old|new]] [[Page#Part]] [[Category:X|key]].": "new Page#Part  .",
        "[[a [[Category:X]] b]]": "[[a   b]]",
        "[[a{{t}}|b{{u}}]] {{open <!-- open": "b  {{open <!-- open",
        None: None,
    }
    assert evaluate(spark, markup.visible_text, cases) == list(cases.values())


def test_clock_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    times = [dst_gap_time, datetime(1969, 12, 31, 23, 59, 59, 999999)]
    assert evaluate(spark, clock.epoch_micros, times, "timestamp_ntz") == [
        1741487400000001,
        -1,
    ]
    df = spark.sql("SELECT timestamp_micros(1741487400000001) AS instant")
    assert df.select(
        clock.to_utc_ntz("instant"), clock.timestamp_literal(1741487400000001)
    ).first() == (times[0], times[0])
