"""Read XML export files of any size, page by page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from pagesift.sources import dumps

_OPENING, _CLOSING = "<page", "</page"


def read_xml_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or folder into dump records (see ``dumps``) without loading whole files into memory.

    Files are split before each ``<page`` so they can be read in parallel, even when compressed with bzip2.
    An initial scan checks that no split falls inside a comment, a CDATA section or another page. If one
    does, this falls back to Spark's XML source, which streams each file in a single task with the same result.
    Every record has ``entry`` 0.
    """
    fragments = spark.read.option("lineSep", _OPENING).text(path)
    if fragments.filter(_has_invalid_split("value")).isEmpty():
        records = dumps.parse_xml_dumps(
            fragments.selectExpr(
                "_metadata.file_path", f"'{_OPENING}' || value AS body"
            )
        )
        return records.filter(f"NOT problem <=> '{dumps.NO_PAGES}'")
    pages = (
        spark.read.schema(dumps.XML_PAGE_SCHEMA)
        .options(**dumps.XML_PARSE_OPTIONS, rowTag="page")
        .xml(path)
    )
    return dumps.to_xml_dump_records(
        pages.select(
            "_metadata.file_path", lit(0).alias("entry"), struct("*").alias("page")
        )
    )


def _has_invalid_split(column: str) -> str:
    """Build a SQL predicate for fragments with an unclosed comment or CDATA section, or multiple page end tags."""
    unclosed_conditions = (
        f"contains({column}, '{start}') AND NOT contains(substring_index({column}, '{start}', -1), '{end}')"
        for start, end in (("<!--", "-->"), ("<![CDATA[", "]]>"))
    )
    return " OR ".join(
        [
            *unclosed_conditions,
            f"substring_index({column}, '{_CLOSING}', 2) != {column}",
        ]
    )
