"""Partition documents into shards of roughly equal byte size using a fixed set of virtual slots.

A document's *virtual slot* is a hash of its text, so identical texts are co-located. A small, versioned map
assigns each slot to a shard. When the corpus or the number of shards changes, the map is updated, and
only documents in reassigned slots have to move.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, get, lit, xxhash64

from pagesift.functions.arrays import sql_in
from pagesift.llm.rows import unwrap_rows, wrap_rows
from pagesift.sources import files
from pagesift.workspace import checkpoint, release_checkpoints


def _long_array(values: tuple[int, ...]) -> Column:
    return from_json(lit(str(list(values))), "array<bigint>")


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    ``spread_texts`` holds the hashes of skewed texts, whose duplicates would fill more than half a shard.
    These rows are hashed by ``doc_id`` instead. There are fewer than ``2 * n_shards`` such texts.
    """

    version: int
    n_shards: int
    owners: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    def save(self, spark: SparkSession, root: str) -> None:
        """Write this version under ``root``. A committed version is never overwritten."""
        array_columns = (
            _long_array(self.owners).alias("owners"),
            _long_array(self.spread_texts).alias("spread_texts"),
        )
        if self.version in self.versions(spark, root):
            raise FileExistsError(
                f"{root} already has version {self.version} of its slot map"
            )
        row = spark.range(1, numPartitions=1).select(
            lit(self.n_shards).alias("n_shards"), *array_columns
        )
        row.write.parquet(f"{root}/version={self.version}", "overwrite")
        files.touch(spark, f"{root}/_complete-{self.version}")

    @staticmethod
    def versions(spark: SparkSession, root: str) -> list[int]:
        """List the committed versions under ``root``, oldest first."""
        marker_matches = (
            re.fullmatch(r"_complete-(\d+)", name) for name in files.names(spark, root)
        )
        return sorted(int(match[1]) for match in marker_matches if match)

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "SlotMap":
        """Load a committed version, defaulting to the latest."""
        matching_versions = [
            v for v in cls.versions(spark, root) if version in (None, v)
        ]
        if not matching_versions:
            raise FileNotFoundError(
                f"{root} has no slot map"
                + ("" if version is None else f" of version {version}")
            )
        row = spark.read.parquet(f"{root}/version={matching_versions[-1]}").first()
        return cls(
            matching_versions[-1],
            row.n_shards,
            tuple(row.owners),
            tuple(row.spread_texts),
        )


def _hash_and_size_columns() -> dict[str, Column]:
    size = expr("coalesce(octet_length(text), 0) + 1L")
    return {"text_hash": xxhash64("text"), "id_hash": xxhash64("doc_id"), "size": size}


def _virtual_slot(n_slots: int, skewed_hashes: tuple[int, ...]) -> Column:
    return expr(
        f"CAST(pmod(if({sql_in('text_hash', skewed_hashes)}, id_hash, text_hash), {n_slots}) AS INT)"
    )


def _compute_slot_sizes(
    docs: DataFrame, n_slots: int, n_shards: int
) -> tuple[np.ndarray, tuple[int, ...]]:
    """Return the byte size of each virtual slot and the hashes of skewed texts."""
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"Need from 1 to {n_slots} shards, got {n_shards}")
    doc_sizes = checkpoint(wrap_rows(docs, **_hash_and_size_columns()).drop("row"))
    skew_threshold = (doc_sizes.agg(F.sum("size")).first()[0] or 0) / (2 * n_shards)
    skew_flags = doc_sizes.groupBy("text_hash").agg(
        ((F.sum("size") > skew_threshold) & (count("*") > 1)).alias("heavy")
    )
    skewed_hashes = tuple(
        sorted(row.text_hash for row in skew_flags.filter("heavy").collect())
    )
    weights = np.zeros(n_slots, np.int64)
    for slot, n_bytes in (
        doc_sizes.groupBy(_virtual_slot(n_slots, skewed_hashes))
        .agg(F.sum("size"))
        .collect()
    ):
        weights[slot] = n_bytes
    release_checkpoints(doc_sizes)
    return weights, skewed_hashes


def balance_slots(
    weights: np.ndarray, owners: np.ndarray, n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Reassign slots until every shard is within ``tolerance`` of the mean load, or no move improves the balance.

    Slots without a valid shard go to the least-loaded shard, largest first. Slots then move one at a time to
    the least-loaded shard from the most-loaded one that has a slot smaller than their load difference.
    """
    owners, unassigned = owners.copy(), (owners < 0) | (owners >= n_shards)
    loads = np.bincount(owners[~unassigned], weights[~unassigned], n_shards)
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -weights[slot]):
        owners[slot] = loads.argmin() if weights[slot] else slot % n_shards
        loads[owners[slot]] += weights[slot]
    while np.abs(loads - loads.mean()).max() > tolerance * loads.mean():
        target_shard = loads.argmin()
        load_diff = loads[owners] - loads[target_shard]
        movable = np.flatnonzero((weights > 0) & (weights < load_diff))
        if not len(movable):
            break
        movable = movable[load_diff[movable] == load_diff[movable].max()]
        slot = movable[np.abs(2 * weights[movable] - load_diff[movable]).argmin()]
        loads[[owners[slot], target_shard]] += -weights[slot], weights[slot]
        owners[slot] = target_shard
    return tuple(owners.tolist())


def plan_shards(
    docs: DataFrame, n_shards: int, n_slots: int = 4096, tolerance: float = 0.01
) -> SlotMap:
    """Build version 1 of a slot map that balances ``docs`` by bytes. Allow about a hundred slots per eventual shard."""
    weights, skewed_hashes = _compute_slot_sizes(docs, n_slots, n_shards)
    return SlotMap(
        1,
        n_shards,
        balance_slots(weights, np.full(n_slots, -1), n_shards, tolerance),
        skewed_hashes,
    )


def rebalance(
    docs: DataFrame,
    slot_map: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Build the next slot map version for the current ``docs`` and an optional new shard count, moving few slots."""
    n_shards = slot_map.n_shards if n_shards is None else n_shards
    weights, skewed_hashes = _compute_slot_sizes(docs, len(slot_map.owners), n_shards)
    owners = balance_slots(weights, np.array(slot_map.owners), n_shards, tolerance)
    return SlotMap(slot_map.version + 1, n_shards, owners, skewed_hashes)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot`` and ``shard`` columns without a shuffle.

    ``docs`` needs ``doc_id`` and ``text``. ``size`` is the text's UTF-8 byte length (0 for null) plus 1. Null texts
    are treated as identical, as are empty texts. Duplicate rows share a shard, and null ids get no special handling.
    """
    slot = _virtual_slot(len(slot_map.owners), slot_map.spread_texts)
    shard = get(_long_array(slot_map.owners), slot).cast("int")
    return unwrap_rows(
        wrap_rows(docs, **_hash_and_size_columns()),
        size=col("size"),
        virtual_slot=slot,
        shard=shard,
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write the documents to a new ``output_dir`` as Parquet, partitioned by ``shard`` and sorted by virtual slot."""
    assigned = assign_shards(docs, slot_map).hint("rebalance", "shard")
    assigned.sortWithinPartitions("shard", "virtual_slot").write.parquet(
        output_dir, partitionBy="shard"
    )
