"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

Documents are hash-partitioned into *blocks*, and the window hash space into *shards*. Their number scales
with the corpus while their size stays fixed, so the sketch never saturates and is never broadcast.

1. Each block builds a sparse sketch of its windows, about three bytes per window, and partitions it by
   shard. Each shard merges the partial sketches and returns the candidate duplicates to each block.
2. Each block sends its distinct candidates as *claims*: a 128-bit fingerprint plus the smallest id of the
   block's documents containing it. The shard groups them exactly and returns one bit per fingerprint.
3. Each block removes the duplicate words from its own texts.

A window is sent to its shard at most once per block, so even a passage found in a third of all documents
does not create a hot key. The texts are shuffled once, and all three steps reuse that shuffle.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pagesift.llm.memory import apply_and_release_memory
from pagesift.llm.rows import shuffle_partitions, unwrap_rows
from pagesift.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    coverage_mask,
    cut,
    mix64,
    run_start_mask,
    slice_batches,
)

_MESSAGE_SCHEMA = "block int, shard int, step int, payload binary"
_ESTIMATES, _VERDICTS = 1, 2
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, n_words: bigint>>"
_MAX_ID = 2**63 - 1


class CountMinSketch:
    """A count-min sketch of 32-bit hash codes. Counters saturate at 2, which is enough to detect duplicates."""

    DEPTH = 3
    # Counters per code in each row, giving a false positive rate of about 1%.
    WIDTH_PER_CODE = 4

    def __init__(self, n_codes: int):
        self.counters = np.zeros(
            (self.DEPTH, self.WIDTH_PER_CODE * n_codes + 1), np.uint8
        )

    def _cells(self, codes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        hash1, hash2 = mix64(codes).view(np.uint32).reshape(-1, 2).T
        for row_index, row in enumerate(self.counters):
            yield row, (hash1 + row_index * hash2).astype(np.int64) * len(row) >> 32

    def merge(self, codes: np.ndarray) -> None:
        """Merge a sparse sketch: a sorted array of codes in which each repeated code appears twice."""
        is_repeated = ~run_start_mask(codes)
        for row, cells in self._cells(codes):
            row[cells] = np.minimum(row[cells] + 1, 2)
            row[cells[is_repeated]] = 2

    def estimate(self, codes: np.ndarray) -> np.ndarray:
        """Estimate each code's count, capped at 2. May overestimate, but never underestimates."""
        return np.min([row[cells] for row, cells in self._cells(codes)], axis=0)


def _delta_encode(codes: np.ndarray) -> bytes:
    """Delta-encode and compress sorted codes, byte-shuffled so the mostly zero high bytes compress well."""
    deltas = np.diff(codes.astype("<u4"), prepend=np.uint32(0))
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _delta_decode(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return np.cumsum(byte_planes.T.copy().view("<u4"), dtype=np.uint32)


def _build_messages(
    blocks: Iterable[int], shards: Iterable[int], step: int, payloads: list[bytes]
) -> pa.Table:
    columns = [
        pa.array(column, pa.int32())
        for column in (blocks, shards, [step] * len(payloads))
    ]
    return pa.table(
        [*columns, pa.array(payloads, pa.binary())],
        ["block", "shard", "step", "payload"],
    )


def _route_to_shards(
    block: pa.Table,
    step: int,
    addresses: np.ndarray,
    serialize: Callable[[slice], bytes],
) -> pa.Table:
    """Build one message per shard in ``addresses``, which must be sorted by shard."""
    shards = addresses >> 32
    shard_starts = np.flatnonzero(run_start_mask(shards))
    payloads = [
        serialize(slice(*span)) for span in pairwise([*shard_starts, len(shards)])
    ]
    return _build_messages(
        [block["block"][0].as_py()] * len(shard_starts),
        shards[shard_starts],
        step,
        payloads,
    )


def _build_replies(requests: pa.Table, step: int, payloads: list[bytes]) -> pa.Table:
    return _build_messages(
        requests["block"].to_numpy(), requests["shard"].to_numpy(), step, payloads
    )


def _get_step_payloads(messages: pa.Table, step: int) -> list[tuple[int, bytes]]:
    return sorted(
        (row["shard"], row["payload"])
        for row in messages.to_pylist()
        if row["step"] == step
    )


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and return each block's candidate duplicate codes."""
    codes_by_block = [
        _delta_decode(payload) for payload in sketches["payload"].to_pylist()
    ]
    merged = CountMinSketch(sum(map(len, codes_by_block)))
    for codes in codes_by_block:
        merged.merge(codes)
    candidates = [
        codes[run_start_mask(codes) & (merged.estimate(codes) > 1)]
        for codes in codes_by_block
    ]
    return _build_replies(sketches, _ESTIMATES, list(map(_delta_encode, candidates)))


def _group_by_fingerprint(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest-id (hash1, hash2, id) row per fingerprint, sorted, and each input row's group index."""
    order = np.lexsort((windows[:, 2].view(np.int64), windows[:, 1], windows[:, 0]))
    is_first = run_start_mask(windows[order, 0], windows[order, 1])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return windows[order[is_first]], group_ids


def _find_cross_block_duplicates(claims: pa.Table) -> pa.Table:
    """Return a bitmap per block that flags the fingerprints found in an earlier document of another block."""
    block_claims = [
        np.frombuffer(payload, "<u8").reshape(3, -1).T
        for payload in claims["payload"].to_pylist()
    ]
    windows = np.concatenate(block_claims)
    earliest, group_ids = _group_by_fingerprint(windows)
    is_duplicate = earliest[group_ids, 2] != windows[:, 2]
    spans = pairwise(lengths_to_offsets([len(rows) for rows in block_claims]))
    return _build_replies(
        claims,
        _VERDICTS,
        [np.packbits(is_duplicate[start:end]).tobytes() for start, end in spans],
    )


@dataclass(frozen=True)
class _BlockDeduplicator:
    """Deduplication steps for one block of documents. Messages are independent of the block's row order."""

    window: int
    n_shards: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map window hashes to addresses: the shard in the high 32 bits and the sketch code in the low 32."""
        return ((hashes >> 32) * self.n_shards >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def sketch(self, block: pa.Table) -> pa.Table:
        tokenized = (
            TokenizedTexts(batch["text"]) for batch in slice_batches(block.to_batches())
        )
        hashes = (
            words.windows(self.window)[words.remaining >= self.window]
            for words in tokenized
        )
        addresses = np.concatenate(
            [self._addresses(batch_hashes) for batch_hashes in hashes]
        )
        addresses.sort()
        addresses = np.concatenate(
            [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
        )
        return _route_to_shards(
            block, _ESTIMATES, addresses, lambda span: _delta_encode(addresses[span])
        )

    def _suspects(
        self, block: pa.Table, messages: pa.Table
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the candidate duplicate windows: start positions per batch, and fingerprints with document ids."""
        estimates = [
            _delta_decode(codes) | np.uint64(shard << 32)
            for shard, codes in _get_step_payloads(messages, _ESTIMATES)
        ]
        candidates = np.concatenate([*estimates, np.array([2**64 - 1], np.uint64)])
        starts_by_batch, windows = [], []
        for batch in slice_batches(block.to_batches()):
            words = TokenizedTexts(batch["text"])
            hashes = words.windows(self.window)
            addresses = self._addresses(hashes)
            is_candidate = (
                candidates[np.searchsorted(candidates, addresses)] == addresses
            )
            starts = np.flatnonzero(is_candidate & (words.remaining >= self.window))
            doc_ids = batch["id"].to_numpy().view(np.uint64)[words.owners[starts]]
            starts_by_batch.append(starts)
            windows.append(
                np.column_stack(
                    [
                        hashes[starts],
                        words.windows(self.window, seed=1)[starts],
                        doc_ids,
                    ]
                )
            )
        return starts_by_batch, np.concatenate(windows)

    def claim(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        earliest, _ = _group_by_fingerprint(self._suspects(block, messages)[1])
        return _route_to_shards(
            block,
            _VERDICTS,
            self._addresses(earliest[:, 0]),
            lambda span: earliest[span].T.tobytes(),
        )

    def rewrite(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        starts_by_batch, windows = self._suspects(block, messages)
        earliest, group_ids = _group_by_fingerprint(windows)
        _, n_claims = np.unique(
            self._addresses(earliest[:, 0]) >> 32, return_counts=True
        )
        verdicts = zip(_get_step_payloads(messages, _VERDICTS), n_claims, strict=True)
        shard_masks = [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=n).view(bool)
            for (_, bits), n in verdicts
        ]
        is_duplicate = np.concatenate([np.zeros(0, bool), *shard_masks])[group_ids] | (
            earliest[group_ids, 2] != windows[:, 2]
        )
        batch_masks = np.split(
            is_duplicate, np.cumsum([len(starts) for starts in starts_by_batch])[:-1]
        )
        batches = zip(
            slice_batches(block.to_batches()), starts_by_batch, batch_masks, strict=True
        )
        return pa.concat_tables(
            self._without(batch, starts[mask]) for batch, starts, mask in batches
        )

    def _without(self, batch: pa.RecordBatch, window_starts: np.ndarray) -> pa.Table:
        """Remove the words in the windows at ``window_starts``, including each word's trailing whitespace."""
        words = TokenizedTexts(batch["text"])
        removed = np.flatnonzero(
            coverage_mask(window_starts, window_starts + self.window, len(words))
        )
        run_starts = np.flatnonzero(
            run_start_mask(removed - np.arange(len(removed)), words.owners[removed])
        )
        first_words = removed[run_starts]
        run_lengths = np.diff(run_starts, append=len(removed))
        doc_indices = words.owners[first_words]

        next_starts = np.append(words.starts, len(words.data))[
            first_words + run_lengths
        ]
        starts = words.starts[first_words]
        ends = np.minimum(next_starts, words.text_bounds[doc_indices + 1] - 1)
        drop_mask = coverage_mask(starts, ends, len(words.data))
        drop_mask[words.text_bounds[1:] - 1] = True
        sizes = (
            np.diff(words.text_bounds)
            - 1
            - np.bincount(doc_indices, ends - starts, len(batch)).astype(np.int64)
        )
        texts = cut(words.data[~drop_mask], lengths_to_offsets(sizes)).cast(
            batch["text"].type
        )

        spans = pa.StructArray.from_arrays(
            [first_words - words.bounds[doc_indices], run_lengths],
            ["first_word", "n_words"],
        )
        return pa.table(
            {
                "row": batch["row"],
                "text": pc.if_else(batch["text"].is_null(), batch["text"], texts),
                "n_words": words.counts,
                "n_removed": np.diff(np.searchsorted(removed, words.bounds)),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(first_words, words.bounds), spans
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 2**23
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    ``docs`` must have an integer ``doc_id`` and a ``text`` column. Words are split on ASCII whitespace and
    compared without normalization, always against the original input. Every row is returned with its
    deduplicated ``text`` plus ``n_words``, ``n_removed`` and the ``removed`` word spans, which overwrite
    existing columns of the same name.

    Texts with nothing to remove are unchanged, including null or empty texts and those shorter than a window.
    Repeats within a document, or across rows with the same id, are kept. Null ids sort last. Each task holds
    about ``block_bytes`` of text, or one larger document; this setting does not affect the result.
    """
    if window < 1:
        raise ValueError(f"A window must have at least one word, got {window}")
    n_bytes = (
        docs.agg(F.sum(expr("coalesce(octet_length(text), 0) + 64L"))).first()[0] or 0
    )
    n_blocks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / block_bytes)
    )
    deduplicator = _BlockDeduplicator(window, n_shards=n_blocks)

    def partition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_blocks, key).groupBy(key)

    def apply_to_blocks(
        func: Callable, messages: DataFrame, schema: StructType | str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(partition_and_group("block", messages))
        return cogrouped.applyInArrow(
            lambda block, replies: apply_and_release_memory(func, block, replies),
            schema,
        )

    keyed_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        col("text").cast("string").alias("text"),
        struct("*").withField("text", lit(False)).alias("row"),
    )
    blocks = partition_and_group("block", keyed_docs)
    sketches = blocks.applyInArrow(
        lambda block: apply_and_release_memory(deduplicator.sketch, block),
        _MESSAGE_SCHEMA,
    )
    estimates = partition_and_group("shard", sketches).applyInArrow(
        lambda shard: apply_and_release_memory(_estimate_repeats, shard),
        _MESSAGE_SCHEMA,
    )
    claims = apply_to_blocks(deduplicator.claim, estimates, _MESSAGE_SCHEMA)
    verdicts = partition_and_group("shard", claims).applyInArrow(
        lambda shard: apply_and_release_memory(_find_cross_block_duplicates, shard),
        _MESSAGE_SCHEMA,
    )
    result_schema = StructType(
        [
            keyed_docs.schema["row"],
            keyed_docs.schema["text"],
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    deduplicated = apply_to_blocks(
        deduplicator.rewrite, estimates.union(verdicts), result_schema
    )
    return unwrap_rows(
        deduplicated, **{name: col(name) for name in result_schema.names[1:]}
    )
