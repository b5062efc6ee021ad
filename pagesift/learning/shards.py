"""Cluster pages into topical shards with spherical k-means (Dhillon and Modha, "Concept decompositions")."""

import math
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, xxhash64

from pagesift.learning.matrix import PageMatrix
from pagesift.learning.vectors import random_vector
from pagesift.operators import corpus
from pagesift.sources.tables import empty_table, write_table
from pagesift.workspace import checkpoint, run_concurrently, release_checkpoints

_MIN_GAIN = 0.004
# Number of buckets (the ``lot`` column) per shard. Pages are bucketed by a hash of their token list.
_N_HASH_BUCKETS = 4096
_SCHEMAS = {
    "vocabulary": "term string, df bigint, idf double",
    "centroids": "key bigint, vector array<float>",
    "moves": "closest int, lot int, shard int",
}


@dataclass(frozen=True)
class ShardModel:
    """A model that assigns pages to shards, stored as three tables.

    ``vocabulary`` holds each term's ``idf``, and ``centroids`` its ``vector`` of per-shard weights. A page is
    assigned to the ``closest`` shard by cosine similarity, unless ``moves`` reassigns its hash bucket (``lot``).
    """

    vocabulary: DataFrame
    centroids: DataFrame
    moves: DataFrame
    n_shards: int

    def assign(self, token_table: DataFrame) -> DataFrame:
        """Add a ``shard`` column, which is null for pages with no in-vocabulary term of nonzero weight."""
        with PageMatrix.of(
            _weighted_postings(token_table, self.vocabulary), self.n_shards
        ) as matrix:
            return self._moved(token_table, self._closest(matrix))

    def _closest(self, matrix: PageMatrix) -> DataFrame:
        # Terms are summed in key order, so identical pages always get the same assignment.
        similarities = matrix.by_page(self.centroids)
        return checkpoint(
            similarities.selectExpr(
                "id", "int(array_position(vector, array_max(vector)) - 1) AS closest"
            )
        )

    def _moved(self, token_table: DataFrame, assignments: DataFrame) -> DataFrame:
        # There is at most one move per hash bucket, so the table is small enough to broadcast.
        pages_with_moves = _with_hash_buckets(token_table, assignments).join(
            broadcast(self.moves), ["closest", "lot"], "left"
        )
        return pages_with_moves.select(
            *token_table.columns, coalesce("shard", "closest").alias("shard")
        )

    def save(self, root: str) -> None:
        """Write the three model tables under ``root``."""
        for name in _SCHEMAS:
            write_table(getattr(self, name), f"{root}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ShardModel":
        """Load a model written by ``save``."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{root}/{name}")
            for name, schema in _SCHEMAS.items()
        }
        first_row = tables["centroids"].first()
        return cls(**tables, n_shards=len(first_row.vector) if first_row else 1)


def split_into_shards(
    token_table: DataFrame, root: str, n_shards: int = 16, max_iterations: int = 15
) -> DataFrame:
    """Fit and save ``<root>/model``, then return the table written to ``<root>/tokens``, partitioned by shard.

    Pages with identical token lists share a shard. No shard gets more than half of the pages, unless a
    single hash bucket exceeds that limit.
    """
    spark = token_table.sparkSession
    token_table = checkpoint(token_table.select("id", "words_clean"))
    vocabulary = checkpoint(corpus.vocabulary(token_table).drop("cf"))
    with PageMatrix.of(_weighted_postings(token_table, vocabulary), n_shards) as matrix:
        model, assignments = _fit_shard_model(
            matrix, vocabulary, n_shards, max_iterations
        )
    model = replace(
        model,
        moves=_plan_rebalancing_moves(
            _with_hash_buckets(token_table, assignments), n_shards
        ),
    )
    sharded_tokens = model._moved(token_table, assignments).hint("rebalance", "shard")
    stored_tokens, _ = run_concurrently(
        spark,
        lambda: write_table(sharded_tokens, f"{root}/tokens", "shard"),
        lambda: model.save(f"{root}/model"),
    )
    return stored_tokens


def _weighted_postings(token_table: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return corpus.with_term_statistics(corpus.postings(token_table), vocabulary)


def _with_hash_buckets(token_table: DataFrame, assignments: DataFrame) -> DataFrame:
    return token_table.withColumn(
        "lot", expr(f"pmod(hash(words_clean), {_N_HASH_BUCKETS})")
    ).join(assignments, "id", "left")


def _fit_shard_model(
    matrix: PageMatrix, vocabulary: DataFrame, n_shards: int, max_iterations: int
) -> tuple[ShardModel, DataFrame]:
    """Run spherical k-means and return the model, without rebalancing moves, and each page's ``closest`` shard."""
    empty_moves = empty_table(vocabulary.sparkSession, _SCHEMAS["moves"])
    # Random initial centroids split the pages evenly, giving more balanced final shards than seeding with pages.
    centroid_sums = checkpoint(
        vocabulary.select(
            xxhash64("term").alias("key"), random_vector("term", n_shards)
        )
    )
    model = ShardModel(vocabulary, centroid_sums, empty_moves, n_shards)
    previous_objective = 0.0
    assignments = model._closest(matrix)
    shards = range(n_shards)
    for _ in range(max_iterations):
        previous_checkpoints = centroid_sums, assignments
        one_hot_sql = f"array({', '.join(f'double(closest = {shard})' for shard in shards)}) AS vector"
        centroid_sums = checkpoint(
            matrix.by_term(assignments.selectExpr("id", one_hot_sql), n_shards)
        )
        squared_norms = centroid_sums.selectExpr(
            *(f"sum(vector[{shard}] * vector[{shard}])" for shard in shards)
        ).first()
        norms = [math.sqrt(squared_norm or 0) for squared_norm in squared_norms]
        scales_sql = f"array({', '.join(f'{1 / (norm or 1)!r}D' for norm in norms)})"
        normalized_vector = expr(
            f"zip_with(vector, {scales_sql}, (total, scale) -> float(total * scale))"
        )
        model = replace(
            model, centroids=centroid_sums.withColumn("vector", normalized_vector)
        )
        assignments = model._closest(matrix)
        release_checkpoints(*previous_checkpoints)
        if sum(norms) <= previous_objective * (1 + _MIN_GAIN):
            break
        previous_objective = sum(norms)
    return model, assignments


def _plan_rebalancing_moves(pages: DataFrame, n_shards: int) -> DataFrame:
    """Plan moves of hash buckets from a shard with over half of the pages to the smallest shards.

    A shard that large does little to reduce search cost.
    """
    shard_sizes = Counter(
        dict(pages.filter("closest IS NOT NULL").groupBy("closest").count().collect())
    )
    max_shard_size = shard_sizes.total() / 2
    moves = []
    for oversized_shard in [
        shard for shard, size in shard_sizes.items() if size > max_shard_size
    ]:
        shard_sizes[oversized_shard] = 0
        bucket_counts = (
            pages.filter(col("closest") == oversized_shard)
            .groupBy("lot")
            .count()
            .collect()
        )
        for bucket, size in sorted(
            bucket_counts, key=lambda row: (-row["count"], row["lot"])
        ):
            keep_in_shard = (
                not shard_sizes[oversized_shard]
                or shard_sizes[oversized_shard] + size <= max_shard_size
            )
            shard = (
                oversized_shard
                if keep_in_shard
                else min(range(n_shards), key=shard_sizes.__getitem__)
            )
            shard_sizes[shard] += size
            moves.append({"closest": oversized_shard, "lot": bucket, "shard": shard})
    schema = pa.schema((name, pa.int32()) for name in ("closest", "lot", "shard"))
    return pages.sparkSession.createDataFrame(
        pa.Table.from_pylist(moves, schema)
    ).filter("shard != closest")
