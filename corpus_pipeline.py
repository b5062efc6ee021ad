"""Five-stage pipeline from raw documents to packed training sequences, writing each stage before running the next.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except
the last preserve the columns of ``docs``, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pagesift.llm.decontamination import find_contamination
from pagesift.llm.jobs import build_packing_manifest, read_input
from pagesift.llm.language import fit_language_model, identify_languages
from pagesift.llm.memory import small_batches
from pagesift.llm.near_duplicates import drop_near_duplicates
from pagesift.llm.rows import unwrap_rows, wrap_rows
from pagesift.llm.substrings import remove_repeated_passages
from pagesift.sources.tables import read_table, write_table
from pagesift.workspace import temporary_checkpoints


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct so operators can't overwrite its columns."""
    return wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the rows with a ``lang`` label and drop the documents it rejects.

    Null texts and texts without letters are rejected, as are all documents if no row is labeled.
    """
    return unwrap_rows(
        identify_languages(_wrap_documents(docs), fit_language_model(docs)).filter(
            "NOT rejected"
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 five-word shingle similarity, keeping each cluster's lowest id and all texts without words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged.
    """
    # Clear the nested copy of the text to avoid shuffling it twice.
    wrapped = _wrap_documents(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped = remove_repeated_passages(wrapped, window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = expr("if(n_removed = 0, row.n_chars, length(text))")
    return unwrap_rows(
        deduped,
        text=col("text"),
        **({"n_chars": n_chars} if "n_chars" in docs.columns else {}),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near duplicate of an item in the ``benchmark`` table."""
    flagged = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    # Use small batches: earlier stages fill the executor heaps, leaving little memory alongside the tokenizers.
    with small_batches(spark):
        return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output`` or a scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_checkpoints():
            docs = write_table(
                stage(spark, docs, sf_dir), output and f"{output}/{name}"
            )
    return docs
