"""Approximate nearest-neighbour search over pages by cosine similarity, in time linear in the corpus size.

Cosine similarity is dominated by terms with a high weight in both pages. Candidates are therefore limited
to the highest-weighted postings of each page's top terms, and the best candidates are rescored exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from pagesift import settings
from pagesift.learning.kernels import sparse_dots
from pagesift.learning.matrix import page_pieces
from pagesift.learning.vectors import unit_vectors
from pagesift.operators.index import Index
from pagesift.operators.joins import (
    repartition_by_page_block,
    lookup_join,
    size_in_bytes,
)
from pagesift.operators.matching import match_terms
from pagesift.operators.ordering import ranking_order, top_k_per_group
from pagesift.workspace import checkpoint, release_checkpoints


def find_related_pages(
    index: Index, k: int = 5, coverage: float = 0.6, search_width: int = 12
) -> DataFrame:
    """Return ``id, rank, related_id, similarity`` for up to ``k`` neighbours per page, with exact cosine scores.

    Candidates come from the top terms that account for ``coverage`` of a page's squared norm, falling back
    to all its terms if that yields fewer than ``k`` pages. ``search_width`` is both the number of candidates
    per term and the number of extra candidates per page kept for rescoring.
    """
    # A term that occurs in only one page contributes to its norm but not to any dot product.
    vector_chunks, n_entries = page_pieces(
        index.weighted_postings(), "int(if(df > 1, tf, 0)) AS tfs"
    )
    n_tasks = settings.estimate_task_count(vector_chunks.sparkSession, n_entries)
    shared_terms_sql = (
        "filter(arrays_zip(keys, weights, tfs), entry -> entry.tfs > 0) AS entries"
    )
    vectors = unit_vectors(
        repartition_by_page_block(vector_chunks, n_tasks)
    ).selectExpr("id", "length", shared_terms_sql)
    vectors = checkpoint(
        vectors.select("id", "length", "entries.keys", "entries.weights", "entries.tfs")
    )
    vectors = vectors.filter("size(keys) > 0")
    release_checkpoints(vector_chunks)

    similarities = _compute_cosine_similarities(
        _select_candidate_pairs(vectors, k, coverage, max(search_width, k)),
        vectors,
        n_tasks,
    )
    similarities = similarities.selectExpr(
        "stack(2, id, other, other, id) AS (id, related_id)", "similarity"
    )
    return _closest(similarities, k).select("id", "rank", "related_id", "similarity")


def _compute_cosine_similarities(
    pairs: DataFrame, vectors: DataFrame, n_tasks: int
) -> DataFrame:
    """Return ``id, other, similarity`` for each pair. The two ids may be swapped.

    To reduce shuffle size, only the vector with fewer terms is shuffled per pair, as term frequencies
    instead of the much larger weights. The IDF of each shared term is recovered from the other vector.
    """
    term_counts = checkpoint(vectors.selectExpr("id", "size(keys) AS n"))
    pairs_with_counts = lookup_join(
        lookup_join(pairs, term_counts, "id"),
        term_counts.toDF("other", "other_n"),
        "other",
    )
    oriented_pairs = pairs_with_counts.selectExpr(
        "if(n <= other_n, id, other) AS id", "if(n <= other_n, other, id) AS other"
    )
    left_vectors = vectors.select("id", "length", "keys", "tfs").repartition(
        n_tasks, "id"
    )
    weight_times_idf_sql = (
        "zip_with(weights, tfs, (weight, tf) -> weight * (weight * length / tf))"
    )
    right_vectors = vectors.selectExpr(
        "id AS other", "keys AS other_keys", f"{weight_times_idf_sql} AS factors"
    )
    pairs_with_left = (
        oriented_pairs.repartition(n_tasks, "id")
        .join(left_vectors.hint("shuffle_hash"), "id")
        .repartition(n_tasks, "other")
    )
    vector_pairs = pairs_with_left.join(
        right_vectors.repartition(n_tasks, "other").hint("shuffle_hash"), "other"
    )
    dot_product = arrow_udf(sparse_dots, "double")(
        "keys", "tfs", "other_keys", "factors"
    )
    return vector_pairs.select(
        "id", "other", (dot_product / col("length")).alias("similarity")
    )


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["id"], k, ranking_order("similarity", ["related_id"])
    )


def _flag_top_terms(vectors: DataFrame, coverage: float) -> DataFrame:
    """Return ``id, term, weight, heavy``, flagging the top terms that make up ``coverage`` of the squared norm."""
    sorted_vectors = vectors.selectExpr(
        "id",
        "sort_array(zip_with(weights, keys, (weight, term) -> struct(-weight AS lack, term AS term))) AS in_order",
        f"{coverage!r}D * aggregate(weights, 0D, (sum, weight) -> sum + weight * weight) AS enough",
    )
    top_term_count_sql = """aggregate(in_order.lack, struct(0D AS sum, 0 AS n),
        (seen, lack) -> struct(seen.sum + lack * lack AS sum, seen.n + int(seen.sum < enough) AS n)).n AS n_heavy"""
    entries = sorted_vectors.selectExpr("*", top_term_count_sql).selectExpr(
        "id", "n_heavy", "posexplode_outer(in_order) AS (place, e)"
    )
    entries = entries.selectExpr(
        "id", "e.term", "-e.lack AS weight", "place < n_heavy AS heavy"
    )
    # Duplicates and near-duplicates made of common words miss the top postings of all their terms. Add two
    # synthetic terms, hashes of the full vector and of its top three terms, so they still become candidates.
    top_three_terms_sql = (
        "sort_array(slice(sort_array(arrays_zip(weights, keys), false), 1, 3).keys)"
    )
    synthetic_terms_sql = (
        f"stack(2, xxhash64(keys, weights), 1D, xxhash64({top_three_terms_sql}), 0.2D)"
    )
    return entries.union(vectors.selectExpr("id", synthetic_terms_sql, "true"))


def _select_candidate_pairs(
    vectors: DataFrame, k: int, coverage: float, search_width: int
) -> DataFrame:
    """Return distinct ``id, other`` pairs in which either page is a top candidate for the other."""
    entries = checkpoint(_flag_top_terms(vectors, coverage))
    top_postings = top_k_per_group(
        entries, ["term"], search_width + 1, [desc("weight"), "id"]
    ).groupBy("term")
    top_postings = checkpoint(
        top_postings.agg(expr("collect_list(struct(id, weight)) AS leaders")).filter(
            "size(leaders) > 1"
        )
    )
    top_postings_bytes = size_in_bytes(top_postings)

    def find_candidates(probe_terms: DataFrame) -> DataFrame:
        matches = match_terms(
            probe_terms,
            top_postings,
            top_postings_bytes,
            probe_terms.count() * search_width,
        )
        matches = matches.selectExpr(
            "id", "weight", "inline(leaders) AS (related_id, related_weight)"
        ).filter("id != related_id")
        # Boost by the match count, since each additional shared term suggests more overlap among unprobed terms.
        estimates = matches.groupBy("id", "related_id").agg(
            expr("sum(weight * related_weight) * count(*) AS similarity")
        )
        return checkpoint(_closest(estimates, search_width + k))

    candidates = find_candidates(entries.filter("heavy"))
    fallback_ids = checkpoint(
        vectors.select("id").join(candidates.filter(f"rank = {k}"), "id", "left_anti")
    )
    fallback_candidates = find_candidates(
        lookup_join(entries, fallback_ids, "id", "left_semi")
    )
    pairs = candidates.union(fallback_candidates).selectExpr(
        "least(id, related_id) AS id", "greatest(id, related_id) AS other"
    )
    pairs = checkpoint(pairs.distinct())
    release_checkpoints(
        entries, top_postings, candidates, fallback_ids, fallback_candidates
    )
    return pairs
