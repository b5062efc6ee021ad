"""Cluster near-duplicate documents with SetSketch LSH banding, a likelihood filter and exact verification.

Identical shingle sets are deduplicated first. Remaining documents that share a band are *candidates*, and
each shared band value is a *bucket*. Candidate pairs are never materialized as rows: candidates are
partitioned into blocks of bounded size, and each task compares a *tile* of one or two blocks, skipping
pairs already known to be connected.

1. Candidates are grouped by ``home``, the smallest id they share a bucket with. Each group forms one block,
   or several if it is large, with its most central document replicated to each. This connects very large
   clusters in linear time.
2. A bucket that still spans multiple components and blocks is unresolved (``open``). Its members are compared
   with every block that has another component in that bucket. Buckets are not capped, so no candidate is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from pagesift.llm.components import connected_components
from pagesift.llm.memory import with_memory_release, apply_and_release_memory
from pagesift.llm.setsketch import (
    N_REGISTERS,
    JointEstimate,
    band_width,
    compute_set_sketches,
)
from pagesift.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    cut,
    mix64,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from pagesift.operators.joins import lookup_join
from pagesift.sources.tables import write_table
from pagesift.workspace import checkpoint

_SKETCH_SCHEMA = "id bigint, text_hash bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, registers binary"
_DIGEST_COLUMNS = ["digest_1", "digest_2"]


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in input order, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts = np.flatnonzero(
        (words.remaining >= shingle_words) | run_start_mask(words.owners)
    )
    shingles = words.windows(shingle_words)[starts]
    text_indices = words.owners[starts]
    for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Executor-side logic for sketching documents and matching them within a tile."""

    threshold: Fraction
    shingle_words: int
    band_width: int

    @property
    def n_bands(self) -> int:
        return N_REGISTERS // self.band_width

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], self.shingle_words)
            offsets = lengths_to_offsets(sizes)
            digests = [
                np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
                for hashes in (shingles, mix64(shingles))
            ]
            registers = compute_set_sketches(shingles, offsets)
            packed = cut(
                registers, np.arange(len(batch) + 1) * N_REGISTERS, pa.large_binary()
            )
            columns = [
                batch["id"],
                batch["text_hash"],
                sizes,
                *digests,
                packed.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns,
                ["id", "text_hash", "n_shingles", *_DIGEST_COLUMNS, "registers"],
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges between a tile's components, comparing all pairs, or only cross-block pairs if it has ``guest`` rows."""
        tile = tile.sort_by(
            [("guest", "ascending"), ("centrality", "descending"), ("id", "ascending")]
        )
        shingle_batches = [
            shingle_sets(batch["text"], self.shingle_words)
            for batch in slice_batches(tile.to_batches())
        ]
        shingles, sizes = map(np.concatenate, zip(*shingle_batches, strict=True))
        offsets, (vocabulary, shingles) = lengths_to_offsets(sizes), np.unique(
            shingles, return_inverse=True
        )
        registers = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        bands = (
            registers[:, : self.n_bands * self.band_width]
            .copy()
            .view(f"V{self.band_width}")
        )
        bands = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)

        components = tile["component"].to_numpy()
        labels = components.copy()
        last_doc_by_shingle = np.full(len(vocabulary), -1)
        n_query_docs = len(tile) - np.count_nonzero(tile["guest"].to_numpy())
        for doc in range(n_query_docs):
            start = doc + 1 if n_query_docs == len(tile) else n_query_docs
            candidates = start + np.flatnonzero(labels[start:] != labels[doc])
            candidates = candidates[(bands[candidates] == bands[doc]).any(axis=1)]
            if not len(candidates):
                continue
            estimate = JointEstimate(
                registers[doc], sizes[doc], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(float(self.threshold))]
            last_doc_by_shingle[shingles[offsets[doc] : offsets[doc + 1]]] = doc
            is_shared = (
                last_doc_by_shingle[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == doc
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[doc] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            ]
            labels_to_merge = np.append(labels[matches], labels[doc])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table({"node": components, "root": labels}).filter(
            components != labels
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Run ``link`` on each tile and return the edges found between components."""
        projected = tiles.select(
            "tile", "guest", "centrality", "id", "component", "registers", "text"
        )
        return projected.groupBy("tile").applyInArrow(
            lambda tile: apply_and_release_memory(self.link, tile),
            "node bigint, root bigint",
        )


def _bucket_members(sketches: DataFrame, matcher: _SimilarityMatcher) -> DataFrame:
    """Return the ids in each LSH ``bucket`` with multiple members, plus its ``size`` and smallest id (``leader``)."""
    width = matcher.band_width
    bands = explode(lit(list(range(matcher.n_bands)))).alias("band")
    bucket_sql = (
        f"xxhash64(band, substring(registers, band * {width} + 1, {width})) AS bucket"
    )
    banded = sketches.select("id", "registers", bands).selectExpr("id", bucket_sql)
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("id").alias("leader"))
        .filter("size > 1")
    )
    return checkpoint(lookup_join(banded, checkpoint(shared_buckets), "bucket"))


def _assign_primary_blocks(docs: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``home`` group into ``n_parts`` blocks; ``hub`` is a split group's most central id."""
    group_stats = docs.groupBy("home").agg(
        ceil(F.sum("weight") / block_size).alias("n_parts"),
        max_by("id", struct("centrality", "id")).alias("hub"),
    )
    docs_with_stats = lookup_join(
        docs, checkpoint(group_stats.filter("n_parts > 1")), "home", "left"
    ).fillna({"n_parts": 1})
    return docs_with_stats.withColumn(
        "block", expr("xxhash64(home, pmod(xxhash64(id), n_parts))")
    )


def _assign_primary_tiles(docs: DataFrame) -> DataFrame:
    tiles_sql = "if(id = hub, transform(sequence(0L, n_parts - 1), part -> xxhash64(home, part)), array(block))"
    return docs.selectExpr(
        "*", "id AS component", "false AS guest", f"explode({tiles_sql}) AS tile"
    )


def _assign_cross_component_tiles(
    docs: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Assign each document to the tiles that compare it with other components in its unresolved buckets.

    A large component gets dedicated blocks, which never need to be compared with each other. Neighboring
    small components share blocks, so its documents are replicated once per block, not per small component.
    """
    members = checkpoint(members.join(docs.select("id", "component"), "id"))
    large_components = (
        docs.groupBy("component")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > block_size)
    )
    weighted_members = lookup_join(
        members, checkpoint(large_components), "component", "left"
    )
    largest_per_bucket = (
        weighted_members.filter("total IS NOT NULL")
        .groupBy("bucket")
        .agg(expr("max(struct(total, component)) AS near"))
    )
    grouped_by_doc = lookup_join(
        weighted_members, checkpoint(largest_per_bucket), "bucket", "left"
    ).groupBy("id", "total")
    group_key_sql = """CASE WHEN total IS NOT NULL THEN xxhash64(component)
        WHEN near IS NOT NULL THEN xxhash64(near.component, 'around') ELSE home END"""
    regrouped = docs.join(
        grouped_by_doc.agg(F.max("near").alias("near")), "id"
    ).withColumn("home", expr(group_key_sql))
    members = checkpoint(
        members.join(
            _assign_primary_blocks(checkpoint(regrouped), block_size).select(
                "id", "block"
            ),
            "id",
        )
    )
    tile_sql = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return _find_candidate_blocks(members).selectExpr(
        "id", "component", tile_sql, "block > other AS guest"
    )


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Pair each ``id, component, block`` with every distinct ``other`` block it must be compared with.

    A block qualifies if it has another component in one of the document's buckets. Candidate blocks are
    computed per bucket and component rather than per member.
    """
    bucket_blocks = members.groupBy("bucket", "block").agg(
        expr(
            "if(min(component) = max(component), min(component), NULL) AS only_component"
        )
    )
    bucket_blocks = checkpoint(
        bucket_blocks.groupBy("bucket").agg(
            expr("collect_list(struct(block, only_component)) AS blocks")
        )
    )
    other_blocks_sql = "filter(blocks, other -> NOT other.only_component <=> component).block AS others"
    bucket_components = lookup_join(
        members.select("bucket", "component").distinct(), bucket_blocks, "bucket"
    )
    bucket_components = checkpoint(
        bucket_components.selectExpr("bucket", "component", other_blocks_sql)
    )
    grouped_by_doc = lookup_join(
        members, bucket_components, ["bucket", "component"]
    ).groupBy("id", "component", "block")
    candidate_blocks = grouped_by_doc.agg(
        expr("array_distinct(flatten(collect_set(others))) AS others")
    )
    return candidate_blocks.selectExpr(
        "id", "component", "block", "explode(others) AS other"
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, matcher: _SimilarityMatcher, block_size: int
) -> DataFrame:
    """Map each distinct shingle set's id (``node``) to its component's smallest id (``root``), omitting roots."""
    members = _bucket_members(sketches, matcher)
    doc_groups = checkpoint(
        members.groupBy("id").agg(
            F.min("leader").alias("home"), F.sum("size").alias("centrality")
        )
    )
    candidates = lookup_join(
        docs.withColumn("text_hash", xxhash64("text")), doc_groups, "id"
    )
    weighted_sketches = sketches.selectExpr(
        "id", "text_hash", "registers", f"n_shingles + {N_REGISTERS} AS weight"
    )
    candidates = write_table(
        candidates.join(weighted_sketches, ["id", "text_hash"]).dropDuplicates(
            ["id", "text_hash"]
        )
    )

    block_assignments = _assign_primary_blocks(candidates, block_size)
    roots = connected_components(
        matcher.links(_assign_primary_tiles(block_assignments))
    )

    labelled = block_assignments.join(
        roots.toDF("id", "root"), "id", "left"
    ).withColumn("component", coalesce("root", "id"))
    labelled = checkpoint(
        labelled.select("id", "home", "centrality", "weight", "block", "component")
    )
    is_unresolved = expr(
        "min(component) < max(component) AND min(block) < max(block) AS open"
    )
    unresolved_buckets = checkpoint(
        members.join(labelled, "id").groupBy("bucket").agg(is_unresolved).filter("open")
    )
    if not unresolved_buckets.count():
        return roots
    unresolved_members = lookup_join(
        members.select("id", "bucket"), unresolved_buckets, "bucket", "left_semi"
    )
    edges = matcher.links(
        _assign_cross_component_tiles(labelled, unresolved_members, block_size).join(
            candidates, "id"
        )
    )
    return connected_components(roots.union(edges))


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_size: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are ignored. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text forms a single
    shingle. Documents match if the exact Jaccard similarity of their sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Matches have no
    false positives, and for thresholds of 0.1 or more the probability of missing a match is below
    ``2 * setsketch.FALSE_NEGATIVE_RATE``.

    A text that is null or has no words never matches. Nor does a row with a null id, which is kept with a null
    component. Rows with the same id share a component. ``block_size`` bounds the number of shingles per task,
    except for a single oversized document, and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            f"Need 0 < threshold <= 1 and a word per shingle, got {threshold} and {shingle_words}"
        )
    matcher = _SimilarityMatcher(
        Fraction(threshold).limit_denominator(), shingle_words, band_width(threshold)
    )
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS id", "CAST(text AS STRING) AS text"
    )
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    sketches = write_table(
        hashed.mapInArrow(with_memory_release(matcher.sketch), _SKETCH_SCHEMA)
    )

    is_matchable = "id IS NOT NULL AND n_shingles > 0"
    digest_groups = (
        sketches.filter(is_matchable)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("id").alias("original"), count("*").alias("n"))
    )
    nodes = lookup_join(
        sketches,
        checkpoint(digest_groups.filter("n > 1").drop("n")),
        _DIGEST_COLUMNS,
        "left",
    )
    nodes = nodes.withColumn(
        "node", expr("if(id IS NULL, NULL, coalesce(original, id))")
    )
    roots = _find_components(
        texts, nodes.filter(f"{is_matchable} AND id = node"), matcher, block_size
    )

    return lookup_join(nodes, roots, "node", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id ``find_near_duplicate_groups`` marks as kept."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, threshold, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    return lookup_join(docs, checkpoint(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )
