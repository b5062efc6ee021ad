"""Job entry points with production settings. Each takes ``(spark, data_dir)`` and reads Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from pagesift.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    sharding,
    substrings,
    tokens,
    warc,
)
from pagesift.llm.rows import split_words, with_positions
from pagesift.sources.tables import read_repartitioned, read_table, write_table
from pagesift.workspace import checkpoint, new_scratch_path

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables defined in ``SCHEMAS``."""
    return read_repartitioned(spark, data_dir, table_name, SCHEMAS[table_name])


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return the placement of each token piece of ``docs``, with a token ID checksum for the loader to verify."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path or tokens.default_tokenizer_path(), capacity
    )
    return packing.pack_pieces(
        write_table(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")), capacity
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Build a manifest that packs all documents into as few 2,048-token sequences as possible."""
    return build_packing_manifest(
        read_input(spark, data_dir, "documents"), tokenizer_path
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2(concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    docs = read_input(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match_sql = "array_min(transform(matches, m -> struct(-m.similarity AS deficit, m AS found))).found"
    return (
        decontamination.find_contamination(docs, benchmark)
        .selectExpr(
            "doc_id",
            "contaminated",
            "CAST(size(matches) AS BIGINT) AS n_items",
            f"{closest_match_sql} AS closest",
        )
        .select("doc_id", "contaminated", "n_items", "closest.*")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write pages to compressed WARC archives with revisit records, then read back the record metadata."""
    archive_dir = output_path or new_scratch_path(spark, "archives")
    warc.write_archives(read_input(spark, data_dir, "pages"), archive_dir)
    # Revisit records have no payload, so take the size and digest from their headers.
    is_response = col("record_type") == "response"
    declared_bytes = regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index("payload_digest", ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, warc.payload_digest(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id(col("refers_to")).alias("refers_to"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    n_shards: int = 8,
) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, creating or rebalancing the slot map at ``output_path``."""
    docs = read_table(spark, data_dir, "documents")
    slot_map_dir = output_path or new_scratch_path(spark, "slot-map")
    if sharding.SlotMap.versions(spark, slot_map_dir):
        slot_map = sharding.rebalance(
            docs, sharding.SlotMap.load(spark, slot_map_dir), n_shards
        )
    else:
        slot_map = sharding.plan_shards(docs, n_shards)
    slot_map.save(spark, slot_map_dir)
    assignments = sharding.assign_shards(docs, slot_map).withColumn(
        "text_crc32", expr("crc32(coalesce(text, ''))")
    )
    return with_positions(
        checkpoint(assignments.drop("text")), "shard", ["doc_id"], "slot"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles and flag the one to keep in each cluster."""
    return near_duplicates.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents"), threshold
    )


def _write_quality_metrics(
    spark: SparkSession, data_dir: str, output_path: str | None
) -> DataFrame:
    return write_table(
        quality.compute_quality_metrics(read_input(spark, data_dir, "documents")),
        output_path,
    )


def evaluate_quality(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the quality metrics table and return each document's main metrics and web policy result."""
    evaluated = quality.apply_policy(
        _write_quality_metrics(spark, data_dir, output_path), quality.WEB_POLICY
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE_POLICY.keeps()).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_columns, base_failed, "kept", "failed_bits", "policy_version"
    )


def ablate_quality_rules(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the quality metrics table and count the removals due to each web policy rule alone."""
    return quality.compute_rule_ablations(
        _write_quality_metrics(spark, data_dir, output_path), quality.WEB_POLICY
    )
