"""Detect benchmark contamination in documents using SimHash fingerprints of sliding windows.

Each window has the same word count as a benchmark item. Its fingerprint (Charikar, 2002) is looked up with
multi-index hashing (Norouzi et al., 2012), which returns every item within a Hamming radius. Candidates are
then verified by the exact weighted Jaccard similarity of their shingles. Windows that share too few shingles
with the benchmark cannot reach the threshold, so they are pruned before fingerprinting.

The benchmark is indexed in partitions of bounded size. Each index is broadcast for one scan of the corpus.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from pagesift.llm.memory import with_memory_release
from pagesift.llm.rows import broadcast, unwrap_rows, wrap_rows
from pagesift.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from pagesift.operators.joins import lookup_join, union_all
from pagesift.workspace import checkpoint

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_MATCH_SCHEMA = "item_id bigint, first_word bigint, n_words bigint, distance bigint, similarity double"
_ROW_KEY_COLUMNS = ["key_1", "key_2"]
# Approximate index memory overhead per item, expressed in equivalent bytes of item text.
_ITEM_BYTES = 1024
# Maximum number of words to fingerprint or compare at once.
_CHUNK_WORDS = 2**16


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item.

    The 64-bit fingerprints must be within Hamming distance ``radius``, and the weighted Jaccard similarity
    of the ``shingle_words``-word shingles must be at least ``threshold``. Shingles are weighted by the byte
    length of their words, which downweights runs of short stop words. ``n_blocks`` affects only performance.
    """

    threshold: float = 0.5
    shingle_words: int = 3
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.radius >= 0
            and 2 <= self.n_blocks <= 64
        ):
            raise ValueError(f"Not a usable way of matching: {self}")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), _SEPARATORS)


def _chunk_slices(n: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


def compute_simhashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each range of word ``hashes`` by bitwise majority vote.

    Range starts and ends must be ascending. Bit counts use prefix sums, so overlapping ranges share work.
    """
    ends = starts + lengths
    disjoint_starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    word_indices = concat_ranges(disjoint_starts, ends - disjoint_starts)
    bit_counts = np.zeros((len(word_indices) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(hashes[word_indices].view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=bit_counts[1:],
    )
    offsets = np.searchsorted(word_indices, starts)
    return np.packbits(
        2 * (bit_counts[offsets + lengths] - bit_counts[offsets]) > lengths[:, None]
    ).view(np.uint64)


class HammingIndex:
    """Multi-index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Any such pair differs by at most ``radius // n_blocks`` bits in at least one block. Each fingerprint is
    indexed under every value within that distance of each of its blocks, so queries need only exact lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            64 * block // n_blocks for block in range(n_blocks + 1)
        ):
            bits = [1 << bit for bit in range(low, high)]
            flip_masks = [
                sum(flipped)
                for n in range(radius // n_blocks + 1)
                for flipped in combinations(bits, n)
            ]
            keys = (
                (fingerprints & sum(bits))[:, None] ^ np.array(flip_masks, np.uint64)
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (sum(bits), keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of each pair within the radius."""
        pairs = []
        for mask, keys, postings in self._tables:
            lo, hi = (
                np.searchsorted(keys, queries & mask, side)
                for side in ("left", "right")
            )
            query_idx = np.repeat(np.arange(len(queries)), hi - lo)
            match_idx = postings[concat_ranges(lo, hi - lo)]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[match_idx])
                <= self._radius
            )
            pairs.append(
                query_idx[in_radius] * len(self._fingerprints) + match_idx[in_radius]
            )
        query_idx, match_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._fingerprints)
        )
        return (
            query_idx,
            match_idx,
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[match_idx]).astype(
                np.int64
            ),
        )


class _Shingles:
    """Hash and weight of the shingle starting at each word. Shingles that overrun their text have weight 0."""

    def __init__(self, words: TokenizedTexts, size: int):
        self.size, self.hashes = size, words.windows(size)
        offsets = lengths_to_offsets(words.ends - words.starts)
        starts = np.arange(len(words))
        self.weights = (
            offsets[np.minimum(starts + size, len(words))] - offsets[starts]
        ) * (words.remaining >= size)

    def bags(
        self, starts: np.ndarray, lengths: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle keys and weights, one row per range of up to ``n_words``. Duplicates get distinct keys."""
        offsets = np.arange(n_words - self.size + 1)
        in_range = offsets <= lengths[:, None] - self.size
        indices = starts[:, None] + offsets * in_range
        hashes, weights, is_duplicate = _sort_rows(
            self.hashes[indices] * in_range, self.weights[indices] * in_range
        )
        return (
            hashes
            + (offsets - np.maximum.accumulate(offsets * ~is_duplicate, axis=1)).astype(
                np.uint64
            ),
            weights,
        )


def _sort_rows(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each row by key and flag duplicate keys after their first occurrence."""
    order = np.argsort(keys, axis=1)
    keys, is_duplicate = np.take_along_axis(keys, order, 1), np.zeros(keys.shape, bool)
    is_duplicate[:, 1:] = keys[:, 1:] == keys[:, :-1]
    return keys, np.take_along_axis(weights, order, 1), is_duplicate


class _ItemLengthGroup:
    """Benchmark items with the same word count, which are compared against the same windows."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, matching: MatchConfig):
        words = _tokenize(texts)
        self.ids = ids
        self.n_words = int(words.counts[0])
        self._threshold = matching.threshold
        self.shingle_words = min(matching.shingle_words, self.n_words)
        shingles = _Shingles(words, self.shingle_words)
        self.keys, self._weights = shingles.bags(
            words.bounds[:-1], words.counts, self.n_words
        )
        self.totals = self._weights.sum(axis=1)
        fingerprints = compute_simhashes(
            words.hashes(), words.bounds[:-1], words.counts
        )
        self._index = HammingIndex(fingerprints, matching.radius, matching.n_blocks)

    def matches(
        self,
        hashes: np.ndarray,
        shingles: _Shingles,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator:
        """Yield item index, start, length, distance and similarity columns for the matching windows."""
        windows, items, distances = self._index.search(
            compute_simhashes(hashes, starts, lengths)
        )
        for chunk in _chunk_slices(len(items), 1 + _CHUNK_WORDS // self.n_words):
            item = items[chunk]
            start = starts[windows[chunk]]
            length = lengths[windows[chunk]]
            keys, window_weights = shingles.bags(start, length, self.n_words)
            _, weights, in_both = _sort_rows(
                np.hstack([keys, self.keys[item]]),
                np.hstack([window_weights, self._weights[item]]),
            )
            intersection = (weights * in_both).sum(axis=1)
            similarity = intersection / (
                window_weights.sum(axis=1) + self.totals[item] - intersection
            )
            columns = self.ids[item], start, length, distances[chunk], similarity
            yield [column[similarity >= self._threshold] for column in columns]


class _BenchmarkIndex:
    """Search index over one partition of the benchmark."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self._threshold = matching.threshold - 1e-6
        word_counts = _tokenize(texts).counts
        self._by_shingle_words: dict[int, list[_ItemLengthGroup]] = defaultdict(list)
        self._known = np.zeros(2 ** (int(word_counts.sum()).bit_length() + 6), bool)
        for size in np.unique(word_counts[word_counts > 0]):
            item_indices = np.flatnonzero(word_counts == size)
            group = _ItemLengthGroup(item_indices, texts.take(item_indices), matching)
            self._by_shingle_words[group.shingle_words].append(group)
            self._known[group.keys & (len(self._known) - 1)] = True

    def _matches(
        self, words: TokenizedTexts, shingles: _Shingles, groups: list[_ItemLengthGroup]
    ) -> Iterator:
        """Yield matches, pruning windows whose weighted overlap with the benchmark cannot reach the threshold."""
        cum_overlap = lengths_to_offsets(
            shingles.weights
            * self._known[(shingles.hashes & (len(self._known) - 1)).view(np.int64)]
        )
        cum_margin = cum_overlap - self._threshold * lengths_to_offsets(
            shingles.weights
        )
        is_viable_start = (
            np.maximum.accumulate(cum_margin[:0:-1])[::-1] >= cum_margin[:-1]
        )
        candidate_starts = np.flatnonzero(is_viable_start & (shingles.weights > 0))
        hashes = words.hashes()
        for chunk in _chunk_slices(len(candidate_starts), _CHUNK_WORDS):
            starts = candidate_starts[chunk]
            remaining = words.remaining[starts]
            doc_lengths = words.counts[words.owners[starts]]
            for group in groups:
                lengths = np.minimum(remaining, group.n_words)
                ends = starts + lengths - shingles.size + 1
                is_full_window = lengths == np.minimum(doc_lengths, group.n_words)
                has_min_overlap = (
                    cum_overlap[ends] - cum_overlap[starts]
                    >= self._threshold * group.totals.min()
                )
                if (
                    is_candidate := is_full_window
                    & has_min_overlap
                    & (cum_margin[ends] >= cum_margin[starts])
                ).any():
                    yield from group.matches(
                        hashes, shingles, starts[is_candidate], lengths[is_candidate]
                    )

    def scan(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the most similar window for each matching document-item pair, breaking ties by earliest start."""
        words = _tokenize(docs["text"])
        match_chunks = [
            columns
            for size, groups in self._by_shingle_words.items()
            for columns in self._matches(words, _Shingles(words, size), groups)
        ]
        if match_chunks:
            items, starts, lengths, distances, similarities = map(
                np.concatenate, zip(*match_chunks, strict=True)
            )
            doc_indices = words.owners[starts]
            order = np.lexsort((starts, -similarities, items, doc_indices))
            best = order[run_start_mask(doc_indices[order], items[order])]
            yield pa.record_batch(
                {name: docs[name].take(doc_indices[best]) for name in _ROW_KEY_COLUMNS}
                | {
                    "item_id": self._item_ids.take(items[best]),
                    "first_word": (starts - words.bounds[doc_indices])[best],
                    "n_words": lengths[best],
                    "distance": distances[best],
                    "similarity": similarities[best],
                }
            )


def _row_key() -> dict[str, Column]:
    """Build a 128-bit join key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    return dict(
        zip(
            _ROW_KEY_COLUMNS,
            (xxhash64(lit(seed), "doc_id", "text") for seed in range(2)),
            strict=True,
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find all matches of ``items`` in ``docs``. ``items`` must be small enough to broadcast."""
    index = broadcast(docs.sparkSession, _BenchmarkIndex(items.toArrow(), matching))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from index.value.scan(batch)

    keyed_docs = wrap_rows(docs, text=col("text").cast("string"), **_row_key()).drop(
        "row"
    )
    matches = checkpoint(
        keyed_docs.mapInArrow(
            with_memory_release(scan_partition),
            f"key_1 bigint, key_2 bigint, {_MATCH_SCHEMA}",
        )
    )
    index.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig | None = None,
    part_bytes: int = 2**23,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array, sorted by item ID, to each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs an integer ``item_id`` and ``text``. Text is
    lowercased and split on ASCII whitespace and punctuation. Each match describes the best window for one
    item: ``item_id``, ``first_word``, ``n_words``, Hamming ``distance`` and ``similarity``. Exact matches are
    always found. A text shorter than an item is treated as one window, and an item shorter than a shingle
    as one shingle.

    Texts that are null or have no words never match, in either input. Items are deduplicated by text,
    keeping the lowest ID. All rows are preserved and evaluated on their own text, and existing columns with
    the output names are overwritten. The corpus is scanned once per ``part_bytes`` of benchmark data;
    this setting does not affect the result.
    """
    items = benchmark.groupBy(col("text").cast("string").alias("text"))
    items = checkpoint(
        items.agg(F.min("item_id").cast("long").alias("item_id")).filter(
            "text IS NOT NULL"
        )
    )
    n_partitions = math.ceil(
        (items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1)
        / part_bytes
    )
    partitions = (
        items.filter(f"pmod(xxhash64(text), {n_partitions}) = {partition}")
        for partition in range(n_partitions)
    )
    matches = union_all(
        _find_matches(docs, partition, matching or MatchConfig())
        for partition in partitions
    )

    match_struct = struct(*matches.drop(*_ROW_KEY_COLUMNS).columns)
    doc_matches = checkpoint(
        matches.groupBy(*_ROW_KEY_COLUMNS).agg(
            sort_array(collect_set(match_struct)).alias("matches")
        )
    )
    joined = lookup_join(
        wrap_rows(docs, **_row_key()), doc_matches, _ROW_KEY_COLUMNS, "left"
    )
    return unwrap_rows(
        joined,
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
    )
