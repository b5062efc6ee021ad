"""Jobs that ingest, audit, consolidate, index and search uploaded dump files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from pagesift import cli
from pagesift.indexing import corpus_store, ingest, segments
from pagesift.indexing.federation import FederationMember, federated_hits
from pagesift.indexing.resumable import ResumableBuild
from pagesift.operators.joins import union_all
from pagesift.sources import dumps
from pagesift.sources.dump_folders import export_dump_files, replace_dump_folder
from pagesift.sources.tables import read_repartitioned, read_table
from pagesift.workspace import checkpoint, run_concurrently, new_scratch_path

JSON_FOLDERS = tuple(cli.CORPUS_FOLDERS.values())
LEGACY_FOLDER = "legacy"
XML_FOLDER = "xml"
DUMP_QUERY = "The river, lantern and observatory"


def _read_dump_files(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "dump_files").filter(
        col("folder").isin(*folders)
    )


def _read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_json_dumps(_read_dump_files(spark, data_dir, *JSON_FOLDERS))


def _read_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_json_dumps(
        _read_dump_files(spark, data_dir, LEGACY_FOLDER), legacy=True
    )


def _read_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_xml_dumps(_read_dump_files(spark, data_dir, XML_FOLDER))


def ingest_json_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the JSON dumps into a document store, quarantining malformed files and pages without an id."""
    return ingest.store_pages(
        _read_json_records(spark, data_dir),
        output or new_scratch_path(spark, "json"),
        "folder",
    )


def ingest_legacy_json_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the legacy JSON dumps, whose page text may be under ``__text``."""
    return ingest.store_pages(
        _read_legacy_records(spark, data_dir),
        output or new_scratch_path(spark, "legacy"),
    )


def ingest_xml_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the XML dumps, recovering complete pages from truncated files."""
    return ingest.store_pages(
        _read_xml_records(spark, data_dir), output or new_scratch_path(spark, "xml")
    )


def validate_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count data quality issues per JSON folder: malformed files, null or duplicate ids, and null content."""
    return ingest.audit(
        _read_json_records(spark, data_dir), output or new_scratch_path(spark, "audit")
    )


def consolidate_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge dumps of all formats into one document store, keeping the latest version of each page."""
    records = union_all(
        read(spark, data_dir)
        for read in (_read_json_records, _read_legacy_records, _read_xml_records)
    )
    return ingest.store_latest_pages(
        records, output or new_scratch_path(spark, "consolidated")
    )


def export_json_dumps(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = 500_000,
    output: str | None = None,
) -> DataFrame:
    """Write the articles to ``<output>/input`` as evenly sized JSON dumps for use as build input."""
    dump_files = checkpoint(
        dumps.as_json_dumps(read_table(spark, data_dir, "articles"), file_bytes)
    )
    replace_dump_folder(
        dump_files, f"{output or new_scratch_path(spark, 'export')}/{JSON_FOLDERS[0]}"
    )
    return dump_files.withColumn("body", concat("body", lit("\n")))


def build_and_search(
    spark: SparkSession,
    data_dir: str,
    query: str = DUMP_QUERY,
    partitions: int | None = 6,
    output: str | None = None,
) -> DataFrame:
    """Write the default corpus as documents and tokens, search it, and return the top 10 ids with ``n_pages``."""
    store = corpus_store.CorpusStore(spark, output or new_scratch_path(spark, "corpus"))
    store.build(_read_dump_files(spark, data_dir, JSON_FOLDERS[0]), partitions)
    hits = store.search(query)
    page_counts = (
        store.read(corpus_store.TOP_PAGES)
        .groupBy("id")
        .agg(count("*").alias("n_pages"))
    )
    return hits.join(page_counts, "id").select("rank", "id", "score", "n_pages")


def search_entry_point(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dumps as files and run the CLI entry point on them: two rebuilds, then two search-only runs."""
    root = output or new_scratch_path(spark, "wiki")
    export_dump_files(
        read_repartitioned(spark, data_dir, "dump_files"), root, JSON_FOLDERS
    )
    runs = [
        cli.run(spark, root, corpus=2, preprocess=True, query="winter harbor"),
        cli.run(
            spark, root, corpus=3, preprocess=True, partitions=48, query="winter harbor"
        ),
        cli.run(spark, root, query="stone bridge"),
        cli.run(spark, root),
    ]
    return union_all(
        hits.select(lit(run_no).alias("run_no"), "*")
        for run_no, hits in enumerate(runs, 1)
    )


def federated_search(
    spark: SparkSession,
    data_dir: str,
    query: str = DUMP_QUERY,
    output: str | None = None,
) -> DataFrame:
    """Write each JSON folder as a separate corpus and return the top 30 hits across all of them."""
    root = output or new_scratch_path(spark, "federation")
    members = {
        folder: FederationMember(spark, f"{root}/{folder}") for folder in JSON_FOLDERS
    }

    def write_member(folder: str) -> None:
        members[folder].store(
            dumps.select_valid_pages(
                dumps.parse_json_dumps(_read_dump_files(spark, data_dir, folder))
            )
        )

    run_concurrently(spark, *(partial(write_member, folder) for folder in members))
    return federated_hits(members, query, k=30).withColumnRenamed("member", "folder")


def merge_index_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the JSON dumps in daily segments, merge them, and return the postings with their source segment."""
    root = output or new_scratch_path(spark, "segments")
    segments.write_segments(_read_json_records(spark, data_dir), f"{root}/segments")
    index = segments.merge_segments(spark, f"{root}/segments", f"{root}/index")
    postings = segments.read_postings_with_segment_day(spark, f"{root}/index")
    return (
        index.with_postings(postings)
        .weighted_postings()
        .select("term", "id", "tf", "df", "segment_day")
    )


def resume_index_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build half of the default corpus, simulate a mid-batch failure, resume, and report progress per day."""
    root = output or new_scratch_path(spark, "build")
    dump_files = _read_dump_files(spark, data_dir, JSON_FOLDERS[0])
    interrupted_build = ResumableBuild(spark, root)
    if pending_days := interrupted_build.pending(dump_files):
        midpoint = len(pending_days) // 2
        interrupted_build.run(dump_files, max_days=midpoint)
        interrupted_build.stage(dump_files, [pending_days[midpoint]])

    resumed_build = ResumableBuild(spark, root)
    resumed_build.run(dump_files)
    return resumed_build.progress()
