"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import random

import corpus_pipeline
from pagesift.llm.jobs import SCHEMAS
from pagesift.sources.tables import write_table
from tests.comparison import assert_rows
from tests.llm.made_up import replace_random_words, generate_words, table

ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    words = {
        n: generate_words(rng, 150, ["abcdef", "uvwxyz"][n % 2]) for n in range(60)
    }
    benchmark_words = generate_words(rng, 30, "abcdef")
    unique_words = generate_words(rng, 100, "abcdef")
    words |= {
        100: ["12", "34"],
        102: words[0],
        104: replace_random_words(rng, words[2], 1),
    }
    words |= {
        106: words[4][:60] + unique_words,
        108: words[6][20:80],
        110: generate_words(rng, 90, "abcdef") + benchmark_words,
    }
    texts = {n: " ".join(text) for n, text in words.items()} | {112: None}
    rows = {
        n: (n, text, ["aa", "zz"][n % 2], None, len(text or ""), "x", 1, 2)
        for n, text in texts.items()
    }
    docs = table(
        spark,
        rows.values(),
        f"{SCHEMAS['documents']}, rejected string, row int, `n.removed` int",
    )
    table(spark, [(0, " ".join(benchmark_words))], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    dropped_ids_by_stage = [(100, 112), (102, 104), (108,), (110,)]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        result = write_table(stage(spark, docs, str(tmp_path)))
        rows = {n: row for n, row in rows.items() if n not in dropped_ids}
        if name == "substring_dedup":
            rows[106] = (
                106,
                " ".join(unique_words),
                "aa",
                None,
                len(" ".join(unique_words)),
                "x",
                1,
                2,
            )
        assert result.dtypes == docs.dtypes
        assert_rows(docs := result, rows.values())
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    } == rows.keys()


def test_pipeline_handles_empty_tables_and_writes_each_stage(spark, tmp_path):
    table(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages")).collect()
        == []
    )
    assert {stage_dir.name for stage_dir in (tmp_path / "stages").iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
