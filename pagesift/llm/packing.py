"""Bin-pack token pieces into as few training sequences as possible, using exact fits and then best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built from the length histogram, which has
``capacity`` entries regardless of corpus size. The plan is a list of *patterns*: the piece lengths in one
sequence, and the number of such sequences. Each piece is then placed by its rank among pieces of the same
length. The packing is therefore global and independent of the partitioning.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct, when

from pagesift.llm.rows import unwrap_rows, with_positions, wrap_rows

Pattern = tuple[tuple[int, ...], int]


class _LengthInventory:
    """Remaining piece counts by length, with an index of achievable pair sums.

    A triple is a piece plus an indexed pair, so one array lookup finds all triples that fill a gap.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        present = (counts > 0).astype(np.int64)
        self._pair_ways = np.convolve(present, present)
        self._pair_ways[::2] -= counts == 1

    def change(self, length: int, delta: int) -> None:
        old_count = int(self.counts[length])
        new_count = int(self.counts[length]) + delta
        self.counts[length] = 0
        if (old_count > 0) != (new_count > 0):
            self._pair_ways[length : length + len(self.counts)] += np.sign(delta) * (
                self.counts > 0
            )
        self._pair_ways[2 * length] += (new_count > 1) - (old_count > 1)
        self.counts[length] = new_count

    def complement(self, gap: int, n_pieces: int) -> tuple[int, ...] | None:
        """Return ``n_pieces`` (at most three) available lengths summing to ``gap``, preferring frequent ones, or None."""
        if n_pieces == 0:
            return None if gap else ()
        if n_pieces == 1:
            return (gap,) if self.counts[gap] else None
        lengths = np.arange(-(-gap // n_pieces), gap)
        remainder_counts = self.counts if n_pieces == 2 else self._pair_ways
        availability = np.minimum(self.counts[lengths], remainder_counts[gap - lengths])
        for length in lengths[
            np.argsort(-availability, kind="stable")[: np.count_nonzero(availability)]
        ].tolist():
            self.change(length, -1)
            other_lengths = self.complement(gap - length, n_pieces - 1)
            self.change(length, 1)
            if other_lengths is not None:
                return length, *other_lengths
        return None

    def fill_exactly(self, n_complements: int) -> list[Pattern]:
        """Remove and return patterns in which a piece and ``n_complements`` others fill a sequence exactly, longest first."""
        capacity, patterns = len(self.counts) - 1, []
        for length in np.flatnonzero(self.counts)[::-1].tolist():
            while self.counts[length]:
                self.change(length, -1)
                other_lengths = self.complement(capacity - length, n_complements)
                self.change(length, 1)
                if other_lengths is None:
                    break
                lengths = tuple(sorted((length, *other_lengths), reverse=True))
                n_sequences = min(
                    int(self.counts[piece_length]) // lengths.count(piece_length)
                    for piece_length in lengths
                )
                for piece_length in lengths:
                    self.change(piece_length, -n_sequences)
                patterns.append((lengths, n_sequences))
        return patterns


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Run best-fit decreasing on a length histogram, filling identical sequences in bulk."""
    capacity, open_patterns = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_patterns, (length,))
            gap, lengths, n = (
                open_patterns.pop(index)
                if index < len(open_patterns)
                else (capacity, (), remaining)
            )
            pieces_per_sequence = min(gap // length, remaining)
            n_extended = min(n, remaining // pieces_per_sequence)
            insort(
                open_patterns,
                (
                    gap - pieces_per_sequence * length,
                    lengths + (length,) * pieces_per_sequence,
                    n_extended,
                ),
            )
            if lengths and n_extended < n:
                insort(open_patterns, (gap, lengths, n - n_extended))
            remaining -= pieces_per_sequence * n_extended
    return [(lengths, n) for _, lengths, n in open_patterns]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that use every piece in a length histogram exactly once.

    Gaps are filled exactly by single pieces, then pairs, then triples, and best-fit decreasing packs the rest.
    Pairs and triples can consume short pieces that would be more useful elsewhere, so a plan is built after
    each of the three steps and the one with the fewest sequences is returned.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    inventory = _LengthInventory(counts)
    exact_patterns = []
    plans = []
    exact_patterns += inventory.fill_exactly(0)
    for n_complements in (1, 2, 3):
        exact_patterns += inventory.fill_exactly(n_complements)
        plans.append(exact_patterns + best_fit_decreasing(inventory.counts))
    return min(reversed(plans), key=lambda plan: sum(n for _, n in plan))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. It is scanned three times, so persist it first. All rows and columns are preserved, except
    that the two new columns replace any with the same names. Duplicate rows and rows with null ids each get
    their own slot, and pieces of equal length are ordered by a hash of their ids.
    """
    lengths_in_range = when(col("length").between(1, capacity), col("length"))
    plan = plan_sequences(
        dict(pieces.groupBy(lengths_in_range).count().collect()), capacity
    )

    # One row per slot of each pattern: (piece length, first sequence id, offset, sequence count).
    first_sequence_ids = accumulate((n for _, n in plan), initial=0)
    slots = sorted(
        (length, first_sequence_id, offset, n)
        for (lengths, n), first_sequence_id in zip(
            plan, first_sequence_ids, strict=False
        )
        for length, offset in zip(lengths, accumulate(lengths, initial=0), strict=False)
    )
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        np.array(slots, np.int64).reshape(-1, 4).T.copy()
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(length: pa.Array, rank_in_length: pa.Array) -> pa.Array:
        lengths, sequence_ids, offsets, sequence_counts = broadcast_slots.value
        start_ranks = np.cumsum(sequence_counts) - sequence_counts
        ranks = (
            start_ranks[np.searchsorted(lengths, length.to_numpy())]
            + rank_in_length.to_numpy()
        )
        slot_indices = np.searchsorted(start_ranks, ranks, "right") - 1
        columns = [
            sequence_ids[slot_indices] + ranks - start_ranks[slot_indices],
            offsets[slot_indices],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked = with_positions(pieces, "length", ["doc_id", "piece"], "sequence_id")
    placed = wrap_rows(ranked, place=lookup_placement("length", "sequence_id"))
    return unwrap_rows(
        placed, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows with ``sequence_id``, ``n_tokens``, concatenated ``ids``, and ``pieces`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )
