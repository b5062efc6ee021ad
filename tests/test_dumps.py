"""Tests for dump file parsing. The corrupt files are synthetic test data."""

import bz2
import gzip
import json
from itertools import accumulate, product

import pytest

from pagesift.indexing import ingest
from pagesift.plans import ingestion
from pagesift.sources import dumps
from pagesift.sources.dump_folders import (
    export_dump_files,
    original_path,
    read_dump_folder,
)
from pagesift.sources.tables import read_table
from pagesift.sources.xml_exports import read_xml_export
from tests.comparison import assert_rows
from tests.odd_wiki import json_dump, xml_dump

VALID_JSON_DUMP = json_dump([(1, "T", "text")])
VALID_RECORDS = [(1, "T", "text", None)]
UNREADABLE_RECORDS = [(None, None, None, dumps.UNREADABLE_FILE)]
NO_PAGES_RECORDS = [(None, None, None, dumps.NO_PAGES)]
MALFORMED_RECORDS = [(None, None, None, dumps.MALFORMED_PAGE)]

JSON_FILES = {
    VALID_JSON_DUMP: VALID_RECORDS,
    f"\ufeff \n{VALID_JSON_DUMP}\n": VALID_RECORDS,
    json_dump([(2**63 - 1, " é😀\n", ""), (None, "T", None)]): [
        (2**63 - 1, " é😀\n", "", None),
        (None, "T", None, dumps.MISSING_ID),
    ],
    '{"corrupt": 1, "mediawiki": {"page": [{"ID": 2, "Title": "x", "id": 1, "more": [{}]}]}}': [
        (1, None, None, None)
    ],
    json_dump([(1, "T", "old")], "__text"): [(1, "T", None, None)],
    "{}": NO_PAGES_RECORDS,
    '{"mediawiki": {"page": null}}': NO_PAGES_RECORDS,
    json_dump([]): NO_PAGES_RECORDS,
    "": UNREADABLE_RECORDS,
    "null": UNREADABLE_RECORDS,
    "17": UNREADABLE_RECORDS,
    VALID_JSON_DUMP[:-1]: UNREADABLE_RECORDS,
    VALID_JSON_DUMP + VALID_JSON_DUMP: UNREADABLE_RECORDS,
    f"{VALID_JSON_DUMP},{VALID_JSON_DUMP}": UNREADABLE_RECORDS,
    VALID_JSON_DUMP + "]}": UNREADABLE_RECORDS,
    VALID_JSON_DUMP + '], "x": [1': UNREADABLE_RECORDS,
    f'1], "dumps": [{VALID_JSON_DUMP}': UNREADABLE_RECORDS,
    VALID_JSON_DUMP + ', {"seal": ""}], "x": [1': UNREADABLE_RECORDS,
    json_dump([(1, {"nested": "T"}, "text")]): UNREADABLE_RECORDS,
    json_dump([(1, "T", ["text"])]): UNREADABLE_RECORDS,
    json_dump([(1, "[]", '{"a": 1}')]): [(1, "[]", '{"a": 1}', None)],
    f"[{VALID_JSON_DUMP}]": UNREADABLE_RECORDS,
    VALID_JSON_DUMP.replace('"', "'"): UNREADABLE_RECORDS,
    '{"mediawiki": {"page": {"id": 1}}}': UNREADABLE_RECORDS,
    '{"mediawiki": []}': UNREADABLE_RECORDS,
    '{"mediawiki": {"page": [{"id": 1}, 2]}}': UNREADABLE_RECORDS,
    '{"mediawiki": {"page": [{"id": 1, "revision": {"text": "flat"}}, {"id": 2}]}}': UNREADABLE_RECORDS,
    json_dump([(1, "T", "x"), ("2", "T", "x")]): UNREADABLE_RECORDS,
    json_dump([(1.5, "T", "x")]): UNREADABLE_RECORDS,
    json_dump([(2**63, "T", "x"), (1, "T", "x")]): UNREADABLE_RECORDS,
}

XML_PAGE = "<page><title>T</title><id>1</id><revision><id>9</id><text>text</text></revision></page>"
XML_FILES = {
    f'<?xml version="1.0"?>\n<mediawiki xmlns="urn:example"><pages/>{XML_PAGE * 2}</mediawiki>': VALID_RECORDS
    * 2,
    '<page kind="a"><id> 4294967297 </id><title/><revision><text xml:space="preserve"> a\n&amp;lt;&#233; </text>'
    "</revision></page >": [(2**32 + 1, "", " a\n&lt;é ", None)],
    "<page><id>1</id><revision><text><![CDATA[</page> & <page>]]></text></revision></page>": [
        (1, None, "</page> & <page>", None)
    ],
    f"<page><id>1</id><revision><text>{'&lt;b&gt; ' * 40_000}</text></revision>{'<x/>' * 40_000}</page>": [
        (1, None, "<b> " * 40_000, None)
    ],
    f"<!-- {XML_PAGE} -->{XML_PAGE}": VALID_RECORDS,
    XML_PAGE.replace("<id>1", "<extra><page>3<page/></page></extra><id>1")
    * 2: VALID_RECORDS
    * 2,
    XML_PAGE + XML_PAGE[:-3]: VALID_RECORDS + MALFORMED_RECORDS,
    XML_PAGE[:20] + XML_PAGE: MALFORMED_RECORDS + VALID_RECORDS,
    XML_PAGE.replace("text<", "a & b<")
    + XML_PAGE: [(1, "T", None, dumps.MALFORMED_PAGE), *VALID_RECORDS],
    XML_PAGE.replace("<id>1</id>", ""): [(None, "T", "text", dumps.MISSING_ID)],
    XML_PAGE.replace(">1<", ">1.5<"): [(None, "T", "text", dumps.MISSING_ID)],
    "<page/>": [(None, None, None, dumps.MISSING_ID)],
    "<mediawiki/>": NO_PAGES_RECORDS,
    "": NO_PAGES_RECORDS,
}


def parse_files(spark, parse, bodies) -> list[list[tuple]]:
    records = parse(
        spark.createDataFrame(list(enumerate(bodies)), "file long, body string")
    )
    records_by_file = [[] for _ in bodies]
    for file_index, _, *record in sorted(records.collect(), key=lambda row: row[:2]):
        records_by_file[file_index].append(tuple(record))
    return records_by_file


def test_json_files(spark):
    assert (
        dict(
            zip(
                JSON_FILES,
                parse_files(spark, dumps.parse_json_dumps, JSON_FILES),
                strict=True,
            )
        )
        == JSON_FILES
    )


def test_falls_back_to_legacy_text_field(spark):
    bodies = [
        VALID_JSON_DUMP.replace(
            '"content": "text"', f'"content": {value}, "__text": "old"'
        )
        for value in ('""', "null")
    ]
    records = parse_files(
        spark, lambda files: dumps.parse_json_dumps(files, legacy=True), bodies
    )
    assert records == [[(1, "T", "", None)], [(1, "T", "old", None)]]


def test_xml_files(spark):
    assert parse_files(spark, dumps.parse_xml_dumps, XML_FILES) == list(
        XML_FILES.values()
    )


def test_dump_files_round_trip(spark, odd_dir, tmp_path):
    dump_files = read_table(spark, odd_dir, "dump_files")
    root = tmp_path / "my wiki"
    export_dump_files(dump_files, str(root), ["input"])
    actual = read_dump_folder(spark, str(root), "input").select(
        original_path("file_path"), "folder", "body"
    )
    assert_rows(actual, dump_files.where("folder = 'input'").drop("arrived_at"))
    assert [path.name for path in root.iterdir()] == ["input"]


def test_parses_page_exceeding_default_json_string_limit(spark):
    dump_files = spark.range(1).selectExpr(
        f"replace('{json_dump([(1, 'T', '#')])}', '#', repeat(id, 21000000)) body"
    )
    assert (
        dumps.parse_json_dumps(dump_files).selectExpr("length(content)").first()[0]
        == 21_000_000
    )


def test_parsed_pages_are_independent_of_compression_and_encoding(spark, tmp_path):
    body = json_dump([(1, " é😀\n", "mill weir")], ensure_ascii=False)
    folder = tmp_path / "input"
    compressors = {"none": bytes, "gzip": gzip.compress, "bzip2": bz2.compress}
    expected = []
    folder.mkdir()
    encodings = ["UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE"]
    for compression, encoding, bom in product(compressors, encodings, ["\ufeff", ""]):
        (folder / f"{len(expected)}").write_bytes(
            compressors[compression]((bom + body).encode(encoding))
        )
        expected.append(
            (
                f"input/{len(expected)}",
                compression,
                encoding,
                1,
                " é😀\n",
                "mill weir",
                2,
            )
        )
    corrupt_files = [
        gzip.compress(body.encode())[:-9],
        b"BZh9 and no more",
        body.encode("UTF-16")[:-1],
        gzip.compress(b""),
    ]
    for n, content in enumerate(corrupt_files):
        (folder / f"damaged{n}").write_bytes(content)

    assert_rows(
        ingest.store_dump_folders(
            spark, str(tmp_path), ["input"], f"{tmp_path}/corpus"
        ),
        expected,
    )
    assert spark.read.parquet(
        f"{tmp_path}/corpus/pages/part=quarantine"
    ).count() == len(corrupt_files)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/corpus/tokens"),
        [(1, ["mill", "weir"])] * len(expected),
    )


@pytest.mark.parametrize(
    "extra",
    [
        "",
        "<!-- <page><id>0</id></page> -->",
        "<x><![CDATA[<page>]]></x>",
        "<extra><page>3</page></extra>",
    ],
)
def test_reads_xml_export_pages_and_splits_only_when_safe(spark, tmp_path, extra):
    pages = [
        (2**40 + n, [None, "", " T "][n % 3], f"\r\n</page> &nbsp; é{n}" * (n % 50))
        for n in range(600)
    ]
    (tmp_path / "export.xml").write_text(
        xml_dump(pages).replace("<revision>", f"{extra}<revision>", 1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    records = read_xml_export(session, str(tmp_path / "export.xml"))
    assert_rows(
        records.select("id", "title", "content", "problem"),
        [(*page, None) for page in pages],
    )
    assert (records.selectExpr("spark_partition_id()").distinct().count() > 5) == (
        not extra
    )


def test_json_export_round_trips_articles_and_overwrites_previous_export(
    either_spark, odd_dir, tmp_path
):
    ingestion.export_json_dumps(either_spark, odd_dir, 900, str(tmp_path))
    exported = sorted(
        ingestion.export_json_dumps(
            either_spark, odd_dir, 2000, str(tmp_path)
        ).collect()
    )
    articles = sorted(
        read_table(either_spark, odd_dir, "articles")
        .select("id", "title", "content")
        .collect()
    )
    files = read_dump_folder(either_spark, str(tmp_path), "input")
    assert_rows(dumps.select_valid_pages(dumps.parse_json_dumps(files)), articles)
    assert_rows(files.select("body"), [(file.body,) for file in exported])

    sizes = (
        100 + len(f"{title or ''}{content or ''}".encode())
        for _, title, content in articles
    )
    expected = [
        (start // 2000, page.id)
        for start, page in zip(accumulate(sizes, initial=0), articles, strict=False)
    ]
    ids_by_file = {
        file.file_no: [
            page["id"] for page in json.loads(file.body)["mediawiki"]["page"]
        ]
        for file in exported
    }
    assert [
        (file_no, page_id)
        for file_no in ids_by_file
        for page_id in ids_by_file[file_no]
    ] == expected
    assert [file[:4] for file in exported] == [
        (file_no, len(ids), ids[0], ids[-1]) for file_no, ids in ids_by_file.items()
    ]
    assert {json.loads(file.body)["mediawiki"]["version"] for file in exported} == {0.1}


def test_missing_dump_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no dump folder"):
        read_dump_folder(spark, str(tmp_path), "input")


def test_ingest_counts_reconcile_with_audit(spark, odd_dir, small_dir, tmp_path):
    ingestion.ingest_json_dumps(spark, small_dir, str(tmp_path))
    ingested = ingestion.ingest_json_dumps(spark, odd_dir, str(tmp_path))
    audit = ingestion.validate_dumps(spark, odd_dir, str(tmp_path)).toPandas().sum()
    quarantine = spark.read.parquet(f"{tmp_path}/pages/part=quarantine")

    assert ingested.count() == audit.n_pages - audit.n_null_ids
    expected = [
        (dumps.MISSING_ID, audit.n_null_ids),
        (dumps.UNREADABLE_FILE, audit.n_bad_files),
    ]
    assert_rows(quarantine.groupBy("problem").count(), expected)
    bad_files = quarantine.where(f"problem = '{dumps.UNREADABLE_FILE}'").select(
        "file_path"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad_files").select("file_path"), bad_files
    )
    assert (
        spark.read.parquet(f"{tmp_path}/repeated_ids").count() == audit.n_repeated_ids
    )
