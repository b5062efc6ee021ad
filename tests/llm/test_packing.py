"""Tests for tokenization and sequence packing, using round trips and a lower bound on the sequence count."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagesift.llm import jobs
from pagesift.llm.packing import (
    best_fit_decreasing,
    pack_pieces,
    plan_sequences,
    build_sequences,
)
from pagesift.llm.tokens import (
    BatchEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from pagesift.workspace import checkpoint
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 　\x00'sa1.éàÅ日",
    " ",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
    "\U0001f600",
]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_idx, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def test_slices_of_a_large_batch_share_one_dictionary():
    tokenizer_json = Path(default_tokenizer_path()).read_text("utf-8")
    texts = [
        "river  lantern\n" * 75_000,
        "lantern river",
        "observatory " * 90_000,
        None,
        "",
    ]
    slices = list(
        BatchEncoder(tokenizer_json).encode(
            pa.record_batch([pa.array(texts)], ["text"])
        )
    )
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in slices
        for start, end in pairwise(offsets)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert len(slices) == 3
    assert actual == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(default_tokenizer_path()).with_name(name).read_text("utf-8")
    encoder = BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        [(_, ids, offsets)] = encoder.encode(
            pa.record_batch([pa.array(texts, pa.string())], ["text"])
        )
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_and_is_no_worse_than_best_fit(histogram):
    plan = plan_sequences(histogram, 40)
    packed_counts = Counter()
    for lengths, n in plan:
        assert n > 0 and 0 < sum(lengths) <= 40
        for length in lengths:
            packed_counts[length] += n
    assert packed_counts == histogram
    baseline_plan = best_fit_decreasing(
        np.array([histogram.get(length, 0) for length in range(41)])
    )
    assert sum(n for _, n in plan) <= sum(n for _, n in baseline_plan)


@pytest.mark.parametrize("lengths", [(45, 30, 25), (34, 24, 22, 20)])
def test_exact_fit_pairs_and_triples_outperform_best_fit(lengths):
    assert plan_sequences(dict.fromkeys(lengths, 600), 100) == [(lengths, 600)]
    assert (
        sum(
            n for _, n in best_fit_decreasing(np.bincount(lengths, minlength=101) * 600)
        )
        > 600
    )


def test_documents_round_trip_through_packed_sequences(either_spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a" + " a" * 62),
        (21, "a" + " a" * 63),
    ]
    pieces = tokenize_into_pieces(
        table(either_spark, rows).selectExpr("*", "1 AS length"),
        default_tokenizer_path(),
        64,
    )
    packed = checkpoint(
        pack_pieces(
            checkpoint(pieces).selectExpr(
                "*", "'x' AS offset", "0 AS place", "0 AS lane"
            ),
            64,
        )
    )
    expected = expected_pieces(rows, 64)
    assert_rows(packed.select(*pieces.columns), expected)

    unpacked = []
    sequences = build_sequences(packed).collect()
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 64
        unpacked += [
            (p.doc_id, p.piece, sequence.ids[4 * p.offset :][: 4 * p.length])
            for p in sequence.pieces
        ]
    assert_rows(
        unpacked,
        [(doc_id, piece_idx, ids) for doc_id, piece_idx, _, _, ids in expected],
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_empty_table_and_invalid_lengths(spark):
    assert jobs.build_packing_manifest(table(spark, [])).collect() == []
    for length in (0, 9, None):
        with pytest.raises(ValueError, match="length from 1 to 8"):
            pack_pieces(
                table(
                    spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
                ),
                8,
            )


def test_job_packing_is_lossless_contiguous_and_near_optimal(spark, sample_dir):
    rows = jobs.pack_documents(spark, sample_dir).collect()
    expected = expected_pieces(
        jobs.read_input(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        2048,
    )
    assert_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= 2048 and len(
        token_counts
    ) <= 1.003 * math.ceil(sum(token_counts.values()) / 2048)
