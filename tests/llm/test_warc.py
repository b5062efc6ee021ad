"""Tests for WARC round trips, records nested in payloads and corrupt files."""

import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from pagesift.llm import jobs
from pagesift.llm.warc import extract_page_id, read_archives, write_archives
from pagesift.llm.warc_format import encode_record
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table

PAGES_SCHEMA = jobs.SCHEMAS["pages"]


def record(record_id: str, block: bytes, compress: bool = False) -> bytes:
    return encode_record(
        f"WARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\n".encode(),
        block,
        compress,
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(("compress", "split_bytes"), [(False, 9000), (True, 2**25)])
def test_round_trip_with_revisits(spark, tmp_path, compress, split_bytes):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        record("inner", b"text").decode() * 400,
    ]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[5],
        (None, None, "a b c d"),
        (-1, "http://a.test/\r\nWARC-Type: forged", "own"),
    ]
    pages = table(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{PAGES_SCHEMA}, digest int, payload int",
    ).coalesce(2)
    output_dir = str(tmp_path / "with space")
    assert sum(
        row.n_records
        for row in write_archives(pages, output_dir, compress, 4).collect()
    ) == len(rows)

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_id = next(row[0] for row in rows if row[2] == html)
        fields = (
            ("revisit", first_id, b"")
            if len(payload) >= 4 and first_id != page_id
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                (url or "about:blank").replace("\r\n", "%0D%0A"),
                f"sha1:{digest(payload)}",
                *fields,
            )
        )
    records = read_archives(spark, output_dir, split_bytes)
    id_col = extract_page_id(records.record_id)
    original_id_col = extract_page_id(records.refers_to)
    assert_rows(
        records.select(
            id_col, "url", "payload_digest", "record_type", original_id_col, "payload"
        ),
        expected,
    )


def test_ignores_records_nested_in_payloads(spark, tmp_path):
    # The last nested record shares its trailing blank line with the outer record, so a real record follows it.
    nested = (record("decoy", b"x" * 300) * 12)[:-4]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record(f"plain{n}", nested * (n % 2)) for n in range(6))
    )
    members = [
        gzip.compress(record(f"stored{n}", record("decoy", b"x", True) * 30), 0)
        for n in range(3)
    ]
    (tmp_path / "stored.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "solid.warc.gz").write_bytes(
        gzip.compress(record("solid0", nested) + record("solid1", b""))
    )
    (tmp_path / "empty.warc").touch()
    expected = [
        (f"{name}{n}",)
        for name, count in [("plain", 6), ("stored", 3), ("solid", 2)]
        for n in range(count)
    ]
    assert_rows(
        read_archives(spark, str(tmp_path), split_bytes=1000).select("record_id"),
        expected,
    )


def test_reports_corrupt_records(spark, tmp_path):
    # Deliberately corrupted archives.
    plain = record("good", b"text")
    gzipped = record("good", b"text", True)
    (tmp_path / "cut.warc").write_bytes(plain + plain[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(gzipped + gzipped[:-3])
    (tmp_path / "junk.warc").write_bytes(b"junk" + plain)
    actual = read_archives(spark, str(tmp_path), 60, strict=False).selectExpr(
        "offset", "record_id", "problem IS NULL"
    )
    corrupt_rows = [(offset, None, False) for offset in (0, len(plain), len(gzipped))]
    assert_rows(
        actual,
        [
            (0, "good", True),
            (0, "good", True),
            (len(gzipped), "good", True),
            *corrupt_rows,
        ],
    )
    with pytest.raises(PythonException, match="at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_writes_standard_warc_and_rejects_overwrite(spark, tmp_path):
    pages = table(
        spark,
        [(1, "http://a.test/", "é", datetime(2025, 3, 9, 2, 30))],
        f"{PAGES_SCHEMA}, fetched_at timestamp_ntz",
    )
    write_archives(pages, str(tmp_path))
    (archive_path,) = tmp_path.iterdir()
    header, block = gzip.decompress(archive_path.read_bytes()).split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-03-09T02:30:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        "é\r\n\r\n".encode()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_archive_job_lists_every_page(spark, sample_dir, tmp_path):
    pages = jobs.read_input(spark, sample_dir, "pages").collect()
    rows = [*pages, (-2, None, None), (-1, None, ""), (10**12, None, pages[0].html)]
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    original_ids = {-1: -2, 10**12: pages[0].page_id}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows(jobs.archive_pages(spark, str(tmp_path)), expected)
