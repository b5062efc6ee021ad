"""Write pages as WARC archives with revisit records, and read archives of any size in parallel splits.

Within a split, a real record is indistinguishable from the same bytes inside a payload, such as a nested
archive. Each split therefore lists *candidate* records, each with the offset of its successor. The real
records are those reachable by following successors from the start of the file. Pointer jumping finds them,
first within each split and then across splits, in a number of steps logarithmic in the chain length.

Tasks open files through PyArrow, so the directory must be on a supported file system (local, HDFS, S3, GCS).
"""

import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    sha1,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagesift.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    BadRecordError,
    encode_record,
    read_next_records,
)
from pagesift.operators.joins import lookup_join
from pagesift.sources import files
from pagesift.workspace import checkpoint, release_checkpoints

# Maps output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = f"""path string, offset bigint, {", ".join(f"{name} string" for name in _FIELD_COLUMNS)},
    http_header string, payload binary, problem string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**22


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    # Every 10 hex digits convert to 8 base-32 digits. ``conv`` uses a different alphabet from RFC 4648.
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id generated by ``write_archives``; return null for other ids."""
    return regexp_extract(record_id, r"^<urn:pagesift:(-?\d+):", 1).try_cast("long")


def _warc_date(pages: DataFrame) -> Column:
    """Format the fetch time in UTC. A ``fetched_at`` without a time zone is assumed to be UTC."""
    to_utc = "timestampadd(SECOND, unix_seconds({}), TIMESTAMP_NTZ'1970-01-01')".format
    expr_by_type = {"timestamp_ntz": "fetched_at", "timestamp": to_utc("fetched_at")}
    time_expr = f"coalesce({expr_by_type.get(dict(pages.dtypes).get('fetched_at'), 'NULL')}, {to_utc('now()')})"
    return expr(f"replace(left(CAST({time_expr} AS STRING), 19), ' ', 'T') || 'Z'")


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the WARC header ``fields`` and content ``block`` for each page."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        expr(
            r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS url"
        ),
        _warc_date(pages).alias("date"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    digest_groups = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        digest_groups.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = lookup_join(hashed_pages, checkpoint(originals), "digest", "left")

    def build_record_id(id_col: str) -> Column:
        return format_string(
            "<urn:pagesift:%s:%s>", col(id_col).cast("string"), "digest"
        )

    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    header_lines = (
        concat(lit(f"{name}: "), value, lit("\r\n")) for name, value in fields.items()
    )
    return joined.select(
        concat_ws("", *header_lines).cast("binary").alias("fields"),
        concat(
            format_string(http_header, length("payload")).cast("binary"), body
        ).alias("block"),
    )


def write_archives(
    pages: DataFrame, output_dir: str, compress: bool = True, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per page to a new or empty ``output_dir``; return each file's ``path`` and ``n_records``.

    ``pages`` must have an integer ``page_id``, ``url`` and ``html``, and may have a ``fetched_at`` timestamp;
    other columns are ignored. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with
    the smallest id become response records, and the rest, including null ids, become revisit records that refer
    to the original and contain only the HTTP header. A null ``html`` defaults to empty, a null ``url`` to
    ``about:blank``, and a missing timestamp to the current time. Line breaks in a URL are percent-encoded.

    Each non-empty partition produces one file, written under a temporary name and renamed on completion, so
    task retries never expose partial or duplicate files to readers.
    """
    spark = pages.sparkSession
    if files.names(spark, output_dir):
        raise FileExistsError(
            f"Archives are written only into a new or empty folder, unlike {output_dir}"
        )
    files.make_folder(spark, output_dir)
    uri = files.uri(spark, output_dir)
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(batch["fields"], batch["block"], strict=True)
        )
        if (first_record := next(records, None)) is None:
            return
        (fs, root), filename = (
            FileSystem.from_uri(uri),
            f"part-{TaskContext.get().partitionId():06d}{suffix}",
        )
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for fields, block in chain([first_record], records):
                stream.write(encode_record(fields.as_py(), block.as_py(), compress))
                n_records += 1
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"path": [f"{uri}/{filename}"], "n_records": [n_records]})

    return checkpoint(
        _build_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, n_records bigint"
        )
    )


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = FileSystem.from_uri(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 2**18)


def _find_candidate_offsets(
    path: str, size: int, start: int, end: int
) -> pa.RecordBatch:
    """Return each candidate record ``offset`` in a split and the ``exit`` offset where its chain leaves the split.

    Candidates whose chain ends inside the split are dropped.
    """
    offsets, successors = [], []
    with _open(path) as stream:
        stream.seek(start)
        data = stream.read(end - start + len(PLAIN_MAGIC))
        matches = chain.from_iterable(
            re.finditer(re.escape(magic), data) for magic in (PLAIN_MAGIC, GZIP_MAGIC)
        )
        for offset in sorted(
            start + match.start() for match in matches if start + match.start() < end
        ):
            stream.seek(offset)
            try:
                for _ in read_next_records(stream, size, keep_blocks=False):
                    pass
            except BadRecordError:
                continue
            offsets.append(offset)
            successors.append(stream.tell())

    offsets = np.array(offsets, np.int64)
    successors = np.array(successors, np.int64)
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    exit_offsets = successors[pointers]
    candidates = {
        "path": pa.repeat(path, len(offsets)),
        "offset": offsets,
        "exit": exit_offsets,
    }
    return pa.record_batch(candidates).filter(exit_offsets >= end)


def _resolve_split_offsets(splits: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Return the first record ``offset`` in each split that is reachable from the start of its file."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidate_offsets(**split)
            for batch in batches
            for split in batch.to_pylist()
        )

    candidates = checkpoint(
        splits.mapInArrow(scan_splits, "path string, offset bigint, exit bigint")
    )
    reachable = splits.where("start = 0").selectExpr("path", "start AS offset")
    # A chain can enter a split only at another split's exit offset, which prunes the graph to about one node per split.
    entry_points = reachable.union(candidates.select("path", "exit")).distinct()
    edges = checkpoint(candidates.join(entry_points, ["path", "offset"], "left_semi"))
    release_checkpoints(candidates)
    for _ in range(max_splits_per_file.bit_length()):
        previous_checkpoints = reachable, edges
        reachable = checkpoint(
            reachable.union(
                reachable.join(edges, ["path", "offset"]).select("path", "exit")
            )
        )
        two_hop_edges = edges.toDF("path", "offset", "via").join(
            edges.toDF("path", "via", "exit"), ["path", "via"]
        )
        edges = checkpoint(two_hop_edges.drop("via"))
        release_checkpoints(*previous_checkpoints)
    release_checkpoints(edges)
    return reachable


def _read_split(
    path: str, size: int, offset: int, end: int, strict: bool
) -> Iterator[dict]:
    """Yield the records that start within the split, beginning at a verified offset."""
    with _open(path) as stream:
        stream.seek(offset)
        try:
            while (offset := stream.tell()) < end:
                for record in read_next_records(stream, size):
                    http_header, payload = record.http_parts()
                    fields = {
                        name: record.fields.get(field)
                        for name, field in _FIELD_COLUMNS.items()
                    }
                    yield {
                        "path": path,
                        "offset": offset,
                        **fields,
                        "http_header": http_header,
                        "payload": payload,
                    }
        except BadRecordError as error:
            if strict:
                raise BadRecordError(f"{path} at byte {offset}: {error}") from error
            yield {
                "path": path,
                "offset": offset,
                "payload": None,
                "problem": str(error),
            }


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 2**25, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir`` into one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``, ``payload_digest``,
    ``refers_to``, ``http_header``, ``payload`` and ``problem``; missing fields are null. Empty files and
    directories produce no rows. Reading a file stops at the first truncated or corrupt record, since nothing
    after it can be verified. This raises an error if ``strict``, and otherwise emits a row with the error in
    ``problem``. ``split_bytes`` does not affect the result.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    splits = checkpoint(
        listing.where("length > 0")
        .selectExpr("_metadata.file_path AS path", "length AS size")
        .selectExpr("*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start")
        .selectExpr("*", f"least(start + {split_bytes}L, size) AS end")
    )
    n_splits, max_start = splits.agg(count("*"), F.max("start")).first()
    n_tasks = max(n_splits, 1)
    entry_offsets = _resolve_split_offsets(
        splits.repartition(n_tasks), (max_start or 0) // split_bytes + 1
    )
    verified_splits = splits.join(
        entry_offsets.withColumn("start", expr(f"offset - offset % {split_bytes}L")),
        ["path", "start"],
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_split(**split, strict=strict):
                rows.append(row)
                if (
                    n_bytes := n_bytes + 1024 + len(row["payload"] or b"")
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        verified_splits.drop("start")
        .repartition(n_tasks)
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )
