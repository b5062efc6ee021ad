"""Decode files that may be compressed or use a Unicode encoding other than UTF-8.

The format is detected from a file's leading bytes, never its name. Spark has no built-in decompression
function, so files that need decoding go through a Python UDF; plain UTF-8 stays in the JVM.
"""

import bz2
import gzip
import sys
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, substring, when

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPRESSIONS = {
    "gzip": (b"\x1f\x8b", gzip.decompress),
    "bzip2": (b"BZh", bz2.decompress),
}
_WIDE_ENCODINGS = ("UTF-32LE", "UTF-32BE", "UTF-16LE", "UTF-16BE")
# A byte order mark, or a character that can start a JSON or XML document.
_FIRST_CHARACTERS = "﻿{< \t\r\n"
_DECODED_TYPE = pa.struct(
    [("compression", pa.string()), ("encoding", pa.string()), ("body", pa.binary())]
)


def _decode(content: bytes) -> tuple[str, str | None, bytes | None]:
    compression = next(
        (
            name
            for name, (magic, _) in _COMPRESSIONS.items()
            if content.startswith(magic)
        ),
        "none",
    )
    try:
        if compression in _COMPRESSIONS:
            content = _COMPRESSIONS[compression][1](content)
        for encoding in _WIDE_ENCODINGS:
            if content.startswith(
                tuple(character.encode(encoding) for character in _FIRST_CHARACTERS)
            ):
                return compression, encoding, content.decode(encoding).encode()
    except (OSError, EOFError, ValueError, zlib.error):
        return compression, None, None
    return compression, "UTF-8", content


def _decode_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [
            _decode(content.as_py()) if content.is_valid else None
            for content in contents
        ],
        _DECODED_TYPE,
    )


def decode_files(raw_files: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with ``compression``, ``encoding`` and the decoded text ``body``.

    The last two are null for a file that cannot be decompressed or decoded, which the parsers then report.
    """
    needs_decoding = F.hex(substring("content", 1, 3)).rlike(
        "^(1F8B|425A68|FFFE|FEFF|00|..00)"
    )
    decode_udf = arrow_udf(
        _decode_batch, "compression string, encoding string, body binary"
    )
    decoded = when(needs_decoding, decode_udf(when(needs_decoding, col("content"))))
    passthrough = expr(
        "struct('none' AS compression, 'UTF-8' AS encoding, content AS body)"
    )
    df = (
        raw_files.withColumn("content", coalesce(decoded, passthrough))
        .select("*", "content.*")
        .drop("content")
    )
    return df.withColumn("body", col("body").cast("string"))
