"""Read and write dump folders. Files are read as ``file_path, folder, arrived_at, compression, encoding, body``.

Files may be uncompressed or compressed with gzip or bzip2, and in UTF-8, UTF-16 or UTF-32. A dump is one JSON
value or XML document, so files are not splittable: prefer many files of up to a few hundred megabytes
to a few very large ones.
"""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from pagesift.functions import clock
from pagesift.sources import files
from pagesift.sources.decoding import decode_files

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SAFE_FILENAME_PATTERN = "^[A-Za-z0-9][A-Za-z0-9_.-]*[A-Za-z0-9]\\z"
_FILE_BYTES_PER_TASK = 2**24


def _as_dump_files(raw_files: DataFrame, folder: str) -> DataFrame:
    return decode_files(
        raw_files.select(
            concat(lit(f"{folder}/"), substring_index("path", "/", -1)).alias(
                "file_path"
            ),
            lit(folder).alias("folder"),
            clock.to_utc_ntz("modificationTime").alias("arrived_at"),
            "content",
        )
    )


def with_empty_files(
    dump_files: DataFrame, listing: DataFrame, folder: str
) -> DataFrame:
    """Add a row for each file whose URI is in ``listing`` but that was not scanned.

    These are empty files, which Spark skips. They indicate failed uploads and should be reported.
    """
    file_name = expr("url_decode(replace(substring_index(uri, '/', -1), '+', '%2B'))")
    listing = listing.toDF("uri").select(
        concat(lit(f"{folder}/"), file_name).alias("file_path")
    )
    # Use a sort-merge join: a broadcast would collect every file name on the driver.
    empty_files = listing.join(
        dump_files.select("file_path").hint("merge"), "file_path", "left_anti"
    )
    empty_files = empty_files.withColumns({"folder": lit(folder), "body": lit("")})
    return dump_files.unionByName(empty_files, allowMissingColumns=True)


def read_dump_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read all files in ``<root>/<folder>``. ``arrived_at`` is the modification time, or null for an empty file."""
    if not files.exists(spark, f"{root}/{folder}"):
        raise FileNotFoundError(f"There is no dump folder at {root}/{folder}")
    df = spark.read.format("binaryFile").schema(_FILE_SCHEMA).load(f"{root}/{folder}")
    # Spark packs only about 30 files per task, however small. Coalesce to cut driver overhead in downstream stages.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        files.size(spark, f"{root}/{folder}") // _FILE_BYTES_PER_TASK,
    )
    return with_empty_files(
        _as_dump_files(df.coalesce(n_tasks), folder), files.list_input_files(df), folder
    )


def read_dump_folder_stream(
    spark: SparkSession, root: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Read ``<root>/<folder>`` as a stream that processes each file once, regardless of its age."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**options)
        .load(f"{root}/{folder}")
    )
    return _as_dump_files(stream, folder)


def replace_dump_folder(dumps: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one file per row, containing its ``body`` and a trailing newline."""
    # Spark writes an empty file if partition 0 has no rows, so assign the first dump to it.
    n_tasks = int(dumps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = dumps.repartitionById(n_tasks, expr(f"int(file_no % {n_tasks})"))
    repartitioned.select("body").write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    ).text(folder)


def export_dump_files(dump_files: DataFrame, root: str, folders: Sequence[str]) -> None:
    """Create ``folders`` under ``root`` and write one file per row in those folders, from the executors.

    Safe file names are preserved. Any other ``file_path`` is percent-encoded to prevent path traversal
    and to stop Spark from treating the file as hidden; ``original_path`` reverses the encoding. A file
    becomes visible only once it is fully written, and task retries are idempotent.
    """
    file_name = substring_index("file_path", "/", -1)
    is_safe = (
        col("file_path") == concat_ws("/", "folder", file_name)
    ) & file_name.rlike(_SAFE_FILENAME_PATTERN)
    file_name = when(is_safe, file_name).otherwise(
        concat(lit("%"), url_encode("file_path"))
    )
    spark = dump_files.sparkSession
    for folder in folders:
        files.make_folder(spark, f"{root}/{folder}")
    root_uri = files.uri(spark, root).replace("s3a://", "s3://", 1)

    def write_partition(rows: Iterable[Row]) -> None:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for row in rows:
            temp_path = f"{base_path}/{row.folder}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(row.body)
            fs.move(temp_path, f"{base_path}/{row.folder}/{row.name}")

    selected = dump_files.filter(col("folder").isin(*folders))
    selected.select(
        "folder", file_name.alias("name"), col("body").cast("binary")
    ).foreachPartition(write_partition)


def original_path(path_col: str) -> Column:
    """Recover the original ``file_path`` of a file written by ``export_dump_files``."""
    file_name = substring_index(path_col, "/", -1)
    return when(
        file_name.startswith("%"), url_decode(substr(file_name, lit(2)))
    ).otherwise(col(path_col))
