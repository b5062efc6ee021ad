"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pagesift.llm.memory import with_memory_release
from pagesift.llm.rows import broadcast
from pagesift.llm.words import (
    lengths_to_offsets,
    cut,
    concat_ranges,
    run_start_mask,
    slice_batches,
    to_utf8_buffers,
)

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Larger batches have a higher share of repeated words, which are encoded only once.
_BATCH_BYTES = 2**24
# Approximate string size at which the tokenizer is fastest, and total bytes passed to it per call.
_STRING_BYTES, _CALL_BYTES = 2**12, 2**18


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_spaces(config: dict) -> bool:
    """Check for a plain byte-level BPE whose tokens never span the end of a word and the following space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            t["lstrip"]
            or t["rstrip"]
            or " " in t["content"]
            or not t["content"].isascii()
            for t in added_tokens
        )
    )


def _is_word_break(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that hold a space preceded by a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onward qualify.
    """
    prev_byte = data[positions - 1]
    lead_byte = data[np.maximum(positions - 2, 0)]
    return (data[positions] == 0x20) & (
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )


def _dictionary_encode_words(
    batches: list[pa.RecordBatch],
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Split texts at word breaks. Return the dictionary-encoded words and, per batch, each text's word offsets."""
    words, word_offsets = [], []
    for batch in batches:
        data, offsets = to_utf8_buffers(batch["text"])
        is_start = np.append(data == 0x20, False)
        spaces = np.flatnonzero(is_start)
        is_start[spaces] = _is_word_break(data, spaces)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words.append(cut(data, starts))
        word_offsets.append(np.searchsorted(starts, offsets))
    # Arrow can't build a dictionary from empty input, so append a dummy word that belongs to no text.
    words.append(pa.array([" "], pa.large_string()))
    return pa.chunked_array(words).dictionary_encode().combine_chunks(), word_offsets


class BatchEncoder:
    """Batch-encode texts with a ``tokenizers`` config, encoding each distinct word once if that gives the same ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _splits_at_spaces(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, token_counts = [np.zeros(0, "<u4")], []
        for batch in slice_batches([pa.record_batch([texts], ["text"])], _CALL_BYTES):
            strings = batch["text"].fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            token_ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            token_counts.extend(map(len, encodings))
        return np.concatenate(token_ids), lengths_to_offsets(token_counts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. Words are concatenated at word breaks, encoded, then split by byte offset."""
        data, offsets = to_utf8_buffers(words)
        starts = offsets[:-1]
        is_chunk_start = run_start_mask(starts // _STRING_BYTES) | ~_is_word_break(
            data, starts
        )
        token_ids, _ = self._encode_each(
            cut(data, np.append(starts[is_chunk_start], len(data)))
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )

    def encode(
        self, docs: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (rows, flattened token ids, per-text offsets) for each slice. A null ``text`` is treated as empty.

        All slices share one word dictionary, but only one slice's token ids are materialized at a time.
        """
        batches = list(slice_batches([docs]))
        if self._token_bytes is None or not batches:
            yield from ((batch, *self._encode_each(batch["text"])) for batch in batches)
            return
        words, offsets_by_batch = _dictionary_encode_words(batches)
        ids_by_word = self._encode_words(words.dictionary)
        batch_start = 0
        for batch, word_offsets in zip(batches, offsets_by_batch, strict=True):
            encoded = ids_by_word.take(
                words.indices.slice(batch_start, word_offsets[-1])
            )
            batch_start += word_offsets[-1]
            yield batch, encoded.values.to_numpy(), encoded.offsets.to_numpy()[
                word_offsets
            ]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_seq_len: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces of at most ``max_seq_len`` tokens.

    Only a document's first piece can be shorter. Each output row has the ``doc_id``, the zero-based ``piece``
    index, the ``start`` token offset within the document, the token count ``length``, and the token ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``eos_id``.
    Every row is tokenized, even if its id is null or duplicated; other columns are ignored.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is read on the driver.
    """
    if max_seq_len < 1:
        raise ValueError(f"A sequence must hold at least one token, got {max_seq_len}")
    encoder = broadcast(
        docs.sparkSession, BatchEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch, token_ids, offsets in chain.from_iterable(
            map(encoder.value.encode, slice_batches(batches, _BATCH_BYTES))
        ):
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_seq_len)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_tokens), n_pieces)
            ends = (n_tokens - (n_pieces - 1) * max_seq_len)[
                doc_indices
            ] + piece_indices * max_seq_len
            lengths = np.minimum(ends, max_seq_len)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": cut(
                        token_ids,
                        token_ids.itemsize * lengths_to_offsets(lengths),
                        pa.large_binary(),
                    ).cast(pa.binary()),
                }
            )

    return docs.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)").mapInArrow(
        with_memory_release(tokenize), _PIECE_SCHEMA
    )
