"""Python reference implementations of analysis and ranking, for results that can't be expressed in SQL."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

from pagesift.functions.stop_words import STOP_WORDS

Corpus = dict[int, list[str]]
_STOP_WORDS = frozenset(STOP_WORDS)


def terms(text: str | None) -> list[str]:
    normalized = re.sub(r"[^a-zA-Z\s]", "", text or "", flags=re.ASCII).lower()
    return [token for token in normalized.split() if token not in _STOP_WORDS]


def unicode_terms(text: str | None) -> list[str]:
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFKD", text or "")
        if unicodedata.category(c)[0] != "M"
    ).lower()
    tokens = (
        "".join(chars)
        for is_alnum, chars in groupby(
            normalized, lambda c: c.isalpha() or c.isdecimal()
        )
        if is_alnum
    )
    return [token for token in tokens if token not in _STOP_WORDS]


def read(data_dir: str, table: str, analyzer: Callable = terms) -> Corpus:
    """Read a table into a mapping from ``id`` to tokenized ``content``."""
    return {
        row["id"]: analyzer(row["content"])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def compute_idf(corpus: Corpus) -> dict[str, float]:
    doc_freqs = Counter(term for tokens in corpus.values() for term in set(tokens))
    return {
        term: math.log((len(corpus) + 1) / (n + 1)) for term, n in doc_freqs.items()
    }


def rankings(corpus: Corpus, queries: Corpus) -> dict[int, list[tuple[int, float]]]:
    """Return all matching pages for each query with their BM25 scores, highest first."""
    idf = compute_idf(corpus)
    avgdl = sum(map(len, corpus.values())) / len(corpus)
    term_counts = {page_id: Counter(tokens) for page_id, tokens in corpus.items()}

    def rank_pages(query: list[str]) -> list[tuple[int, float]]:
        scores = []
        for page_id, tf in term_counts.items():
            length_norm = 1.5 * (0.25 + 0.75 * len(corpus[page_id]) / avgdl)
            if term_scores := [
                idf[term] * 2.5 * tf[term] / (tf[term] + length_norm)
                for term in query
                if term in tf
            ]:
                scores.append((page_id, sum(term_scores)))
        return sorted(scores, key=lambda hit: (-round(hit[1], 6), hit[0]))

    return {query_id: rank_pages(query) for query_id, query in queries.items()}


def unit_vectors(corpus: Corpus) -> tuple[list[int], np.ndarray]:
    """Return page ids and their L2-normalized TF-IDF vectors, excluding pages with a zero vector."""
    idf = compute_idf(corpus)
    term_indices = {term: i for i, term in enumerate(idf)}
    matrix = np.zeros((len(corpus), len(term_indices)))
    for row, tokens in enumerate(corpus.values()):
        for term in tokens:
            matrix[row, term_indices[term]] += idf[term]
    norms = np.linalg.norm(matrix, axis=1)
    return [
        page_id for page_id, norm in zip(corpus, norms, strict=True) if norm
    ], matrix[norms > 0] / norms[norms > 0, None]
