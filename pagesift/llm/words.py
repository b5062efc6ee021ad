"""Words and hashes of word windows, computed on whole Arrow columns inside tasks."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# About as much text as keeps the arrays derived from it in the processor's cache.
SLICE_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(n: int, seed: int) -> np.ndarray:
    """Multipliers for hashing that are the same on every machine."""
    return mix64(np.arange(1, n + 1) + (seed << 32)) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return marks


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds ``n_bytes`` of its column ``text`` plus one row at most."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // n_bytes))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a null being empty, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def cut(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """The parts of ``data`` between byte ``bounds``, uncopied, as large strings or another large ``kind``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind or pa.large_string(), len(bounds) - 1, buffers)


def pad_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text, a null being empty, between two strings."""
    before, after, nothing = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts.fill_null(""), after, nothing)


class TokenizedTexts:
    """The words of some texts, numbered through. A word is a longest run of bytes that aren't ``separators``.

    Text ``i`` lies at ``text_bounds[i]`` in ``data``, followed by a space, and has the words from
    ``bounds[i]`` to ``bounds[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_bounds = to_utf8_buffers(pad_texts(texts, "", " "))
        is_word = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(b"\0" + self.data.tobytes().translate(is_word), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of all bytes of each word. Different seeds give independent hashes."""
        per_length, per_place = hash_multipliers(2, seed)
        eights = np.ndarray(
            len(self.data), "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * per_length
        )

        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        owners = np.repeat(long, n_more)
        skipped = 8 * concat_ranges(np.ones_like(long), n_more)
        more = (
            eights[self.starts[owners] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owners] - skipped, 8)]
        )
        np.add.at(hashes, owners, mix64(more + skipped.view(np.uint64) * per_place))
        return hashes

    def windows(self, size: int, seed: int = 0) -> np.ndarray:
        """For each word, a hash of the ``size`` words from it on, or of as many as its text has left."""
        places = np.arange(len(self)) + self.owners * (size - 1)
        spaced = np.zeros(len(self) + len(self.counts) * (size - 1), np.uint64)
        spaced[places] = self.hashes(seed)
        base = hash_multipliers(3, seed)[2]
        n_windows = len(spaced) - size + 1
        rolled = spaced[:n_windows].copy()
        for step in range(1, size):
            rolled *= base
            rolled += spaced[step : step + n_windows]
        return mix64(rolled[places])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mark the places below ``n`` that lie in one of the ranges, whose starts and ends both ascend."""
    edges = np.column_stack(
        [np.maximum(starts, np.concatenate([[0], ends])[:-1]), ends]
    ).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=n)
    )
