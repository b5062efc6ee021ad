"""Parse wiki dump files into pages.

The input has one row per file, with its text in ``body``. The output, *dump records*, has the file's
other columns and ``entry, id, title, content, problem``. There is one record per page, and one
placeholder record for a file with no pages, so every input file is accounted for. ``entry`` is the
zero-based index of a record within its file, and ``problem`` is null for a valid page.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    from_xml,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from pagesift.operators.ordering import with_running_total

UNREADABLE_FILE = "unreadable_file"
NO_PAGES = "no_pages"
MALFORMED_PAGE = "malformed_page"
MISSING_ID = "missing_id"

QUARANTINE_SCHEMA = (
    "file_path string, entry int, problem string, title string, content string"
)

# Approximate per-page overhead of the id and field names in a JSON dump.
_MARKUP_BYTES = 100
_ENTRIES_SCHEMA = (
    "array<struct<id: bigint, title: string, content: string, problem: string>>"
)
# Random field name, so it cannot collide with a field in an input file.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}

XML_PAGE_SCHEMA = (
    "id string, title string, revision struct<text: string>, _corrupt string"
)
XML_PARSE_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_corrupt",
}
_XML_COMMENT_OR_CDATA_PATTERN = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
# A page in which other elements named "page" nest deeper than this is reported as malformed.
_MAX_PAGE_NESTING_DEPTH = 8


def _xml_page_pattern() -> str:
    """Build a regex that matches a page up to its end tag or, if truncated, the next page or end of file.

    Tags inside comments and CDATA sections are ignored.
    """
    self_closing = r"<page(?:\s[^<>]*)?/>"
    non_page_content = rf"[^<]++|{_XML_COMMENT_OR_CDATA_PATTERN}|<(?!/?page[\s/>])"
    complete_page = self_closing
    for _ in range(1 + _MAX_PAGE_NESTING_DEPTH):
        complete_page = rf"{self_closing}|<page[\s>](?:{non_page_content}|{complete_page})*+</page\s*>"
    return rf"(?s){_XML_COMMENT_OR_CDATA_PATTERN}|({complete_page}|<page[\s>](?:{non_page_content})*+)"


def parse_json_dumps(dump_files: DataFrame, legacy: bool = False) -> DataFrame:
    """Parse JSON files into dump records. Each file holds one object with the page array ``mediawiki.page``.

    Text is read from ``revision.text.content``, falling back to ``revision.text.__text`` if ``legacy`` is set.
    If a file is empty, truncated or doesn't match the schema, the whole file is marked unreadable.
    """
    text_fields = ["content", "__text"] if legacy else ["content"]
    # A string field would also accept an object or an array. A variant preserves the original JSON type.
    text_schema = ", ".join(f"{field}: variant" for field in text_fields)
    page_schema = f"struct<id: bigint, title: variant, revision: struct<text: struct<{text_schema}>>>"
    # Spark ignores everything after a file's first JSON value, so wrap the body in an array that is keyed by,
    # and ends with, a sentinel. Trailing content then either shifts the sentinel or causes a parse error.
    prefix = lit(f'{{"{_SENTINEL}": [')
    suffix = lit(f', {{"{_SENTINEL}": true}}]}}')
    envelope = concat(prefix, ltrim("body", lit("\ufeff")), suffix)
    schema = f"{_SENTINEL} array<struct<mediawiki: struct<page: array<{page_schema}>>, {_SENTINEL}: boolean>>, corrupt string"
    parsed = dump_files.withColumn(
        "body", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )

    page_array = f"get(body.{_SENTINEL}, 0).mediawiki.page"
    variant_fields = [
        "page.title",
        *(f"page.revision.text.{field}" for field in text_fields),
    ]
    is_nested = " OR ".join(
        f"schema_of_variant({field}) RLIKE '^(OBJECT|ARRAY)'"
        for field in variant_fields
    )
    is_readable = expr(
        f"""body.corrupt IS NULL AND get(body.{_SENTINEL}, 1).{_SENTINEL} AND get(body.{_SENTINEL}, 0) IS NOT NULL
            AND exists({page_array}, page -> {is_nested}) IS NOT TRUE"""
    )
    title, *texts = (f"string({field})" for field in variant_fields)
    problem = f"if(page.id IS NULL, '{MISSING_ID}', NULL)"
    pages = expr(
        f"transform({page_array}, page -> struct(page.id, {title}, coalesce({', '.join(texts)}), {problem}))"
    )
    error_entries = expr(f"array(struct(NULL, NULL, NULL, '{UNREADABLE_FILE}'))")
    entries = when(is_readable, pages.cast(_ENTRIES_SCHEMA)).otherwise(
        error_entries.cast(_ENTRIES_SCHEMA)
    )
    file_columns = dump_files.drop("body").columns
    records = parsed.select(
        *file_columns, posexplode_outer(entries).alias("entry", "page")
    )
    return _to_dump_records(
        records, file_columns, "page.id", "page.content", col("page.problem")
    )


def parse_xml_dumps(dump_files: DataFrame) -> DataFrame:
    """Parse ``<page>`` elements with ``id``, ``title`` and ``revision/text`` into dump records.

    Pages are parsed independently, so a malformed or truncated page doesn't affect the others. Its record
    keeps the fields parsed before the error, to help locate it. Use ``xml_exports`` for files too large for a row.
    """
    file_columns = dump_files.drop("body").columns
    elements = array_remove(regexp_extract_all("body", lit(_xml_page_pattern())), "")
    records = dump_files.select(
        *file_columns, posexplode_outer(elements).alias("entry", "page")
    )
    # Wrapping from_xml in a generator parses each page only once, regardless of downstream filters on its fields.
    parsed_page = explode(array(from_xml("page", XML_PAGE_SCHEMA, XML_PARSE_OPTIONS)))
    return to_xml_dump_records(
        records.select(*file_columns, "entry", parsed_page.alias("page"))
    )


def to_xml_dump_records(parsed: DataFrame) -> DataFrame:
    """Convert rows with an ``entry`` and a ``page`` struct matching ``XML_PAGE_SCHEMA`` to dump records."""
    page_id = "try_cast(page.id AS BIGINT)"
    problem = when(isnotnull("page._corrupt"), MALFORMED_PAGE).when(
        expr(f"{page_id} IS NULL"), MISSING_ID
    )
    return _to_dump_records(
        parsed,
        parsed.drop("entry", "page").columns,
        page_id,
        "page.revision.text",
        problem,
    )


def as_json_dumps(pages: DataFrame, file_bytes: int) -> DataFrame:
    """Serialize pages with unique ids into JSON dumps of about ``file_bytes`` each.

    Returns ``file_no, n_pages, first_id, last_id, body``. Pages are sorted by id and assigned to files
    by their starting byte offset, so file numbers may have gaps.
    """
    page_bytes = expr(
        f"{_MARKUP_BYTES}L + coalesce(octet_length(title), 0) + coalesce(octet_length(content), 0)"
    )
    pages_with_offsets = with_running_total(
        pages.select("id", "title", "content"), "id", page_bytes, "start"
    )
    page = "struct(id, title, struct(struct(content) AS text) AS revision)"
    return pages_with_offsets.groupBy(expr(f"start DIV {file_bytes} AS file_no")).agg(
        count("*").alias("n_pages"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        expr(
            f"to_json(struct(struct(sort_array(collect_list({page})) AS page, 0.1D AS version) AS mediawiki)) body"
        ),
    )


def _to_dump_records(
    entries: DataFrame,
    file_columns: list[str],
    page_id: str,
    content: str,
    problem: Column,
) -> DataFrame:
    return entries.select(
        *file_columns,
        expr("coalesce(entry, 0) AS entry"),
        expr(f"{page_id} AS id"),
        "page.title",
        expr(f"{content} AS content"),
        when(isnull("entry"), NO_PAGES).otherwise(problem).alias("problem"),
    )


def select_valid_pages(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and ``id, title, content`` for all valid pages, without deduplicating."""
    return records.filter("problem IS NULL").select(
        *extra_columns, "id", "title", "content"
    )


def quarantine(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return unreadable files and invalid pages with their source location, for manual repair."""
    return records.filter(f"problem != '{NO_PAGES}'").select(
        "file_path", "entry", "problem", "title", "content", *extra_columns
    )


def file_counts(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count the files and pages read, in total and by type of data quality issue."""
    is_page = f"(problem IS NULL OR problem = '{MISSING_ID}')"
    return records.groupBy(*group_columns).agg(
        expr("count_if(entry = 0) AS n_files"),
        expr(f"count_if(problem = '{UNREADABLE_FILE}') AS n_bad_files"),
        expr(f"count_if(problem = '{NO_PAGES}') AS n_pageless_files"),
        expr(f"count_if({is_page}) AS n_pages"),
        expr(f"count_if(problem = '{MISSING_ID}') AS n_null_ids"),
        expr(f"count_if({is_page} AND content IS NULL) AS n_null_content"),
    )


def repeated_ids(records: DataFrame, *group_columns: str) -> DataFrame:
    """Return each duplicate ``id``, its ``n_pages``, and whether the duplicates are ``conflicting``."""
    conflicting = expr(
        "min(struct(title, content)) != max(struct(title, content)) AS conflicting"
    )
    id_counts = (
        select_valid_pages(records, *group_columns)
        .groupBy(*group_columns, "id")
        .agg(count("*").alias("n_pages"), conflicting)
    )
    return id_counts.filter("n_pages > 1")


def get_latest_versions(pages: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest version of each page as ``id, arrived_at, file_path, content, title, n_versions``.

    The greatest ``arrived_at`` is selected, with ties broken by the greatest ``file_path``, ``content``
    and ``title``, so the result doesn't depend on the order in which files were read.
    """
    latest = pages.groupBy(*group_columns, "id").agg(
        expr("max(struct(arrived_at, file_path, content, title)) AS newest"),
        expr("count(*) AS n_versions"),
    )
    return latest.select(*group_columns, "id", "newest.*", "n_versions")
