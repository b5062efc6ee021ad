"""Analyzers that convert a text column into an array of words for indexing and search.

*Tokens* are counted in ``compat`` mode and include the empty strings produced by consecutive spaces
and removed numbers. *Terms* are the non-empty tokens. Null text always yields ``[]``.
"""

import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    expr,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    rtrim,
    split,
    when,
)

from pagesift.functions.arrays import remove_words
from pagesift.functions.stop_words import STOP_WORDS

COMPAT = "compat"
STANDARD = "standard"
STEMMED = "stemmed"
UNICODE = "unicode"

# List character class members explicitly: Java looks them up in a bit set, which is faster than
# testing ranges such as a-z.
_LETTERS = string.ascii_letters
_LINE_SPACE = r"\t\n\x0B\f\r"
WHITE_SPACE = f"[ {_LINE_SPACE}]"


def clean(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and ASCII whitespace, then lowercase."""
    return lower(regexp_replace(text, f"[^{_LETTERS} {_LINE_SPACE}]", ""))


def words(text: Column | str) -> Column:
    """Split the cleaned text on every whitespace character and drop trailing empty strings.

    Text that is empty after cleaning yields ``[""]``. Stop words are not removed.
    """
    text = coalesce(text, lit(" "))
    normalized = regexp_replace(clean(text), f"[{_LINE_SPACE}]", " ")
    return (
        when(text.rlike(f"[{_LETTERS}]"), split(rtrim(normalized), " "))
        .when(text.rlike(WHITE_SPACE), array())
        .otherwise(array(lit("")))
    )


def tokens(text: Column | str) -> Column:
    """Tokenize the text and remove stop words, preserving order, duplicates and empty strings."""
    return remove_words(words(text), STOP_WORDS)


def terms(text: Column | str) -> Column:
    """Return the non-empty tokens."""
    return _split_terms(clean(text), WHITE_SPACE)


def tokens_to_terms(token_list: Column | str) -> Column:
    """Convert a token array to terms by removing empty strings."""
    return array_remove(token_list, "")


def stems(text: Column | str) -> Column:
    """Return terms with plural suffixes removed by the S-stemmer (Harman, "How effective is suffixing?")."""
    stem_sql = """
        word -> CASE
            WHEN NOT endswith(word, 's') OR length(word) < 4 OR substr(word, -2) IN ('us', 'ss') THEN word
            WHEN endswith(word, 'ies') AND substr(word, -4) NOT IN ('aies', 'eies')
                THEN concat(substr(word, 1, length(word) - 3), 'y')
            ELSE substr(word, 1, length(word) - 1)
        END"""
    return call_function("transform", terms(text), expr(stem_sql))


def unicode_terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric terms in any script, removing accents and stop words."""

    # Spark has no Unicode normalization, so this step runs in Python on Arrow batches.
    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD").str.lower()

    return _split_terms(
        regexp_replace(decompose(text), r"\p{M}", ""), r"[^\p{L}\p{Nd}]"
    )


def _split_terms(text: Column, separator: str) -> Column:
    return remove_words(split(coalesce(text, lit("")), separator), ("", *STOP_WORDS))


def normalize_query(text: Column | str) -> Column:
    """Join a query's terms with single spaces, giving variants of the same query a common grouping key."""
    return array_join(terms(text), " ")


ANALYZERS = {COMPAT: tokens, STANDARD: terms, STEMMED: stems, UNICODE: unicode_terms}


def get_analyzer(mode: str) -> Callable[[Column | str], Column]:
    """Return the analyzer for ``mode``. A corpus and its queries must use the same analyzer."""
    if mode not in ANALYZERS:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(ANALYZERS)}")
    return ANALYZERS[mode]
