"""Identify languages with averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample of labelled texts. Its size is
fixed by ``N_BUCKETS`` and ``DIMENSIONS``, so it is broadcast and inference requires no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pagesift.functions.arrays import sql_in
from pagesift.llm.memory import apply_and_release_memory
from pagesift.llm.rows import broadcast, unwrap_rows, wrap_rows
from pagesift.llm.words import (
    lengths_to_offsets,
    pad_texts,
    slice_batches,
    to_utf8_buffers,
)
from pagesift.operators.ordering import top_k_per_group

UNDETERMINED = "und"

N_BUCKETS = 2**18
DIMENSIONS = 16
LONGEST_SUBWORD = 4

_SPACE = ord(" ")
_SLICE_BYTES = 2**17
# Passage length range in characters. Texts are split so that training and calibration also cover short inputs.
_PASSAGE_CHARS = (12, 1500)
_CALIBRATION_SHARE = 5
# Embedding gradients are scaled by relative subword frequency, so they need a higher learning rate than the softmax.
_SOFTMAX_RATE, _EMBEDDING_RATE = 0.05, 40.0


@cache
def _build_alphabet() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, keeps combining marks and maps the rest to spaces."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in characters
    )
    return np.fromiter(normalized, np.uint32)


def hash_subwords(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length and start position, and each text's character offsets.

    Subwords span at most one word and its surrounding spaces. Bucket 0 marks positions with no valid subword.
    """
    texts = pad_texts(texts, " ", " ")
    code_points = np.frombuffer(
        to_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = np.append(
        alphabet[code_points], np.full(LONGEST_SUBWORD, _SPACE, np.uint32)
    )
    in_word, n = letters != _SPACE, len(code_points)
    buckets = np.empty((LONGEST_SUBWORD, n), np.intp)
    hashes = np.zeros(n, np.uint32)
    valid = in_word[:n]
    for offset in range(LONGEST_SUBWORD):
        hashes = ((hashes ^ (hashes >> 15)) + letters[offset : offset + n]) * 0x9E3779B1
        if offset == 1:
            valid = valid | in_word[1 : n + 1]
        elif offset > 1:
            valid = valid & in_word[offset - 1 : offset - 1 + n]
        buckets[offset] = np.maximum(hashes // (2**32 // N_BUCKETS), 1) * valid
    return buckets, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``embeddings`` has one row per softmax input dimension, plus a final indicator row that is 1 for
    subwords seen in training. Logits are scaled by ``sharpness * n / (n + evidence)`` for ``n`` subwords.
    """

    languages: tuple[str, ...]
    alphabet: np.ndarray
    embeddings: np.ndarray
    softmax_weights: np.ndarray
    sharpness: float = 1.0
    evidence: float = 0.0
    least_familiarity: float = 0.0

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and coverage (fraction of subwords seen in training)."""
        sums = []
        for batch in slice_batches([pa.record_batch([texts], ["text"])], _SLICE_BYTES):
            buckets, offsets = hash_subwords(batch["text"], self.alphabet)
            char_features = [
                *(row.take(buckets).sum(axis=0) for row in self.embeddings),
                (buckets > 0).sum(axis=0),
            ]
            sums.append(
                [
                    np.add.reduceat(values, offsets[:-1], dtype=np.float64)
                    for values in char_features
                ]
            )
        *totals, counts = np.concatenate(sums, axis=1)
        *hidden, coverage = totals / np.maximum(counts, 1)
        return np.column_stack(hidden) @ self.softmax_weights, counts, coverage

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.sharpness * counts / np.maximum(counts + self.evidence, 1))[:, None]
        )

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Compute the ``lang_pred``, ``score`` and ``rejected`` columns for ``identify_languages``."""
        logits, counts, coverage = self.read(texts)
        probabilities = self.probabilities(logits, counts)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted_labels = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        languages = np.array([*self.languages, UNDETERMINED], object)[predicted_labels]
        scores = probabilities.max(axis=1) * (languages != UNDETERMINED)
        rejected = (
            (languages == UNDETERMINED)
            | (scores < min_score)
            | (coverage < self.least_familiarity)
        )
        columns = [pa.array(languages, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def _sample_training_texts(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[str, str]]:
    """Deterministically sample distinct labelled texts, round-robin by language, within the row and byte limits."""
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    keyed_docs = valid_docs.selectExpr(
        "CAST(lang AS STRING)", "CAST(text AS STRING)", "xxhash64(text, lang) AS lot"
    )
    candidates = (
        keyed_docs.selectExpr("lang", "lot", "octet_length(text) AS size")
        .filter(col("size") <= max_bytes)
        .distinct()
    )
    sampled_keys, remaining_bytes = [], max_bytes
    for row in (
        top_k_per_group(candidates, ["lang"], max_rows, ["lot"])
        .orderBy("rank", "lot")
        .limit(max_rows)
        .collect()
    ):
        if row.size <= remaining_bytes:
            sampled_keys.append(row.lot)
            remaining_bytes -= row.size
    sampled_rows = (
        keyed_docs.filter(sql_in("lot", sampled_keys)).dropDuplicates(["lot"]).collect()
    )
    return [
        (row.lang, row.text)
        for row in sorted(sampled_rows, key=lambda row: (row.lang, row.lot))
    ]


def _split_into_passages(
    examples: Sequence[tuple[int, str]], rng: np.random.Generator
) -> tuple[np.ndarray, pa.Array]:
    """Split texts into random-length passages and return the labels and text of those that contain a letter."""
    labels, passages = [], []
    for label, text in examples:
        start = 0
        while start < len(text):
            passage = text[
                start : start + int(np.exp(rng.uniform(*np.log(_PASSAGE_CHARS))))
            ]
            start += len(passage)
            if any(map(str.isalpha, passage)):
                labels.append(label)
                passages.append(passage)
    return np.array(labels, np.intp), pa.array(passages, pa.string())


def _train_sgd(
    languages: tuple[str, ...], labels: np.ndarray, passages: pa.Array, epochs: int
) -> LanguageModel:
    """Minimize cross-entropy with per-passage SGD updates, decaying the learning rate linearly to zero."""
    features = []
    seen = np.zeros(N_BUCKETS, np.float32)
    for batch in slice_batches([pa.record_batch([passages], ["text"])], _SLICE_BYTES):
        buckets, offsets = hash_subwords(batch["text"], _build_alphabet())
        for start, end in pairwise(offsets):
            passage_buckets = buckets[:, start:end]
            unique_buckets, counts = np.unique(
                passage_buckets[passage_buckets > 0], return_counts=True
            )
            features.append(
                (
                    unique_buckets.astype(np.int32),
                    (counts / max(counts.sum(), 1)).astype(np.float32),
                )
            )
            seen[unique_buckets] = 1

    rng = np.random.default_rng(0)
    embeddings = np.zeros((N_BUCKETS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(features)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        (buckets, frequencies), lr_scale = features[example_idx], 1 - step / len(order)
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[labels[example_idx]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, weights @ error * (lr_scale * _EMBEDDING_RATE)
        )
        weights -= np.outer(hidden, error * (lr_scale * _SOFTMAX_RATE))

    # The softmax weights have rank at most len(languages), so inference only needs to average over that subspace.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(
        languages,
        _build_alphabet(),
        np.ascontiguousarray([*(embeddings @ basis).T, seen]),
        weights,
    )


def _calibrate(
    model: LanguageModel, labels: np.ndarray, passages: pa.Array
) -> LanguageModel:
    """Fit the logit scale and the minimum subword coverage on held-out passages."""
    logits, counts, coverage = model.read(passages)
    # Platt's smoothed targets keep the scale finite when every passage is classified correctly.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        )

    param_grid = product(np.geomspace(0.25, 16, 13), [0, *np.geomspace(4, 1024, 9)])
    best_model = min(
        (
            replace(model, sharpness=sharpness, evidence=evidence)
            for sharpness, evidence in param_grid
        ),
        key=loss,
    )
    return replace(best_model, least_familiarity=np.quantile(coverage, 0.01) / 2)


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 2**22,
    epochs: int = 2,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of whole texts capped at ``max_rows`` and ``max_bytes``.

    Budget about 200 KB per language. Rows with no label or no letters are ignored, duplicates count once,
    and row order does not affect the result. Every fifth sampled text per language is held out for
    calibration. With no training data, the model predicts ``und`` for every text.
    """
    sample = _sample_training_texts(labelled_docs, max_rows, max_bytes)
    languages = tuple(sorted({language for language, _ in sample})) or (UNDETERMINED,)
    training_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for position, text in enumerate(
            (text for text_language, text in sample if text_language == language), 1
        ):
            (training_set if position % _CALIBRATION_SHARE else calibration_set).append(
                (label, text)
            )
    rng = np.random.default_rng(0)
    model = _train_sgd(languages, *_split_into_passages(training_set, rng), epochs)
    labels, passages = _split_into_passages(calibration_set, rng)
    return _calibrate(model, labels, passages) if len(labels) else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and ``rejected``, using only each row's full ``text``.

    A text is rejected if its score is below ``min_score`` or unusually few of its subwords were seen in
    training, e.g. for an unknown script. It is still assigned the most likely language, with ties broken
    alphabetically. Texts that are null or have no letters are rejected as ``und`` with score 0. All rows
    are preserved, and existing columns with the output names are overwritten.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return apply_and_release_memory(
            partial(broadcast_model.value.predict, min_score=min_score), texts
        )

    # Mark the UDF nondeterministic to block filter pushdown, which would evaluate it twice per row.
    predictions = wrap_rows(
        docs, found=predict.asNondeterministic()(col("text").cast("string"))
    )
    return unwrap_rows(
        predictions,
        **{name: col("found")[name] for name in ("lang_pred", "score", "rejected")},
    )
