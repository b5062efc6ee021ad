"""Ranked keyword search over large document collections, built on PySpark."""

from pagesift.functions.bm25 import Bm25
from pagesift.indexing.corpus_store import CorpusStore
from pagesift.indexing.live_corpus import LiveCorpus
from pagesift.indexing.stored_index import StoredIndex, build_index, load_index
from pagesift.operators.corpus import InvalidCorpusError, analyze
from pagesift.operators.index import Index, index_pages, prepare_search
from pagesift.operators.queries import QuerySet
from pagesift.operators.ranking import top_hits
from pagesift.operators.scoring import score, score_tokens, search

__all__ = [
    "Bm25",
    "CorpusStore",
    "Index",
    "InvalidCorpusError",
    "LiveCorpus",
    "QuerySet",
    "StoredIndex",
    "analyze",
    "build_index",
    "index_pages",
    "load_index",
    "prepare_search",
    "score",
    "score_tokens",
    "search",
    "top_hits",
]
