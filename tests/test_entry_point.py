"""End-to-end tests for the search job, from dump files to result files."""

import json
from pathlib import Path

import pytest

from pagesift import CorpusStore, InvalidCorpusError, cli, search
from pagesift.plans import catalog
from pagesift.sources.dump_folders import read_dump_folder
from pagesift.sources.tables import read_articles
from tests.comparison import assert_rows
from tests.odd_wiki import json_dump

PAGES = [
    (2**32 + 7, "Bridge", "stone bridge"),
    (7, "Stone", "the ferry"),
    (8, None, None),
    (7, "Again", "stone"),
]


@pytest.fixture
def root(tmp_path) -> Path:
    # The empty and truncated files are synthetic test data.
    files = {"input/a": json_dump(PAGES, indent=1), "input2/b": json_dump(PAGES[2:3])}
    files |= {"input/empty": "", "input/cut": "{"}
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    return tmp_path


def parts(root: Path, folder: str) -> list[Path]:
    return sorted((root / "output" / folder).glob("part-*"))


def lines(root: Path, folder: str) -> list[dict]:
    return [
        json.loads(line)
        for part in parts(root, folder)
        for line in part.read_text().splitlines()
    ]


def test_build_writes_corpus_and_results(spark, root):
    hits = (
        cli.run(spark, f"{root}/", preprocess=True, query="stone")
        .orderBy("rank")
        .collect()
    )

    assert [hit.id for hit in hits] == [7, 2**32 + 7, 8]
    assert len(parts(root, "scores")) == 1
    assert lines(root, "scores") == [{"_1": hit.id, "_2": hit.score} for hit in hits]
    for folder in ("idTitleTextDB", "output"):
        assert_rows(
            [
                (page["id"], page.get("title"), page.get("content"))
                for page in lines(root, folder)
            ],
            PAGES,
        )
    assert {"id": 8, "words_clean": []} in lines(root, "wikidb")
    assert {entry["file_path"] for entry in lines(root, "quarantine")} == {
        "input/empty",
        "input/cut",
    }


def test_search_reuses_corpus_and_rebuild_overwrites_it(spark, root):
    cli.run(spark, str(root), preprocess=True, partitions=2, query="stone")
    corpus_files = parts(root, "wikidb") + parts(root, "idTitleTextDB")
    (root / "input/a").write_text(json_dump([(99, "New", "bridge")]))

    assert cli.run(spark, str(root), query="bridge").count() == 3
    assert parts(root, "wikidb") + parts(root, "idTitleTextDB") == corpus_files
    assert (
        cli.run(spark, str(root), query="the").collect()
        == lines(root, "scores")
        == lines(root, "output")
        == []
    )
    assert_rows(cli.run(spark, str(root), corpus=2, preprocess=True), [(1, 8, 0.0)])


def test_results_are_independent_of_partition_count(spark, root):
    store, results = CorpusStore(spark, str(root)), []
    for partitions in (None, 1, 48):
        counts = store.build(read_dump_folder(spark, str(root), "input"), partitions)
        assert (counts.n_files, counts.n_bad_files, counts.n_pages) == (3, 2, 4)
        results.append(store.search("stone ferry").collect())
    assert_rows(results[1], results[0])
    assert_rows(results[2], results[0])


def test_stored_tokens_can_be_searched_in_standard_mode(spark, odd_dir, tmp_path):
    articles = read_articles(spark, odd_dir, "title")
    store = CorpusStore(spark, str(tmp_path))
    store.store(articles)
    assert_rows(
        store.search("mill 1904", mode="standard"),
        search(articles, "mill 1904", mode="standard"),
    )


def test_unreadable_dumps_do_not_overwrite_valid_corpus(spark, root, caplog):
    hits = cli.run(
        spark, str(root), preprocess=True, partitions=None, query="stone"
    ).collect()
    assert [
        record.levelname for record in caplog.records if "(2 bad)" in record.message
    ] == ["WARNING"]
    (root / "input/a").write_text("no dump")
    with pytest.raises(InvalidCorpusError, match="is kept"):
        cli.run(spark, str(root), preprocess=True)
    assert_rows(cli.run(spark, str(root), query="stone"), hits)


def test_search_rejects_partially_written_corpus(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path))
    pages = spark.sql("SELECT 1L AS id, 'T' AS title, 'mill' AS content")
    store.store(pages)
    with pytest.raises(Exception, match="disk full"):
        store.store(
            pages.selectExpr(
                "id", "string(raise_error('disk full')) AS title", "content"
            )
        )
    with pytest.raises(FileNotFoundError, match="did not finish"):
        store.search("mill")
    store.store(pages)
    assert store.search("mill").count() == 1


def test_search_fails_without_corpus(spark, root):
    with pytest.raises(FileNotFoundError, match="preprocessing first"):
        cli.run(spark, str(root), query="stone")


@pytest.mark.parametrize(
    "options",
    [
        {"corpus": 1},
        {"corpus": 4},
        {"preprocess": "true"},
        {"partitions": 0},
        {"size": 1},
    ],
)
def test_run_rejects_invalid_options(spark, root, options):
    with pytest.raises((ValueError, TypeError)):
        cli.run(spark, str(root), **options)


@pytest.mark.parametrize(
    "argument", ["-i=1", "-p=yes", "-c=0", "-c=many", "-x=1", "stray"]
)
def test_cli_rejects_invalid_arguments(argument):
    with pytest.raises(SystemExit):
        cli.parse_options(["-f=/wiki", argument])


def test_cli_defaults():
    defaults = {
        "root": "/wiki",
        "corpus": None,
        "preprocess": False,
        "partitions": 6,
        "query": "",
    }
    assert (
        cli.parse_options(["-f=/wiki"])
        == cli.parse_options(["--root", "/wiki", "-q="])
        == defaults
    )
    assert cli.parse_options(["-f=/wiki", "-c=auto"]) == defaults | {"partitions": None}


def test_cli_prints_hits(spark, root, capsys):
    cli.main([f"-f={root}", "-p=true", "-i=2", "-c=3", "-q=-stone bridge"])
    assert capsys.readouterr().out == "1\t8\t0.000000\n"


def test_catalog_cli_runs_job_by_name(spark, odd_dir, tmp_path):
    catalog.main(["scored_hits", odd_dir, "--query=salt marsh", f"--result={tmp_path}"])
    assert (
        spark.read.parquet(str(tmp_path))
        .filter("rank = 1")
        .first()
        .content.startswith("salt marsh")
    )
    with pytest.raises(SystemExit):
        catalog.main(["link_rank", odd_dir, "--query=salt"])


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text
        for name, job in catalog.JOBS.items()
    )
