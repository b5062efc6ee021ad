"""Spelling correction: an exact edit-distance join between query terms and the vocabulary.

Signatures act as blocking keys: two words are compared only if they share one, which every pair within
the maximum edit distance does:

* Short words: deleting at most two letters from each gives a common word (Bocek et al., "Fast
  similarity search in large dictionaries").
* Long words, for which there would be too many deletions: two edits leave one of a word's three
  segments intact and shift it by at most two letters (Li et al., "Pass-Join").

Most typos are one edit from a term, so only the unmatched ones are retried at distance two. Vocabulary
signatures are prefiltered map-side against a bit set of the typo signatures, so few are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, count, expr, levenshtein

from pagesift import settings
from pagesift.functions import analysis
from pagesift.operators import corpus
from pagesift.operators.joins import lookup_join, salted_join
from pagesift.workspace import checkpoint, release_checkpoints

_MAX_EDITS = 2
_MAX_ONE_EDIT_LENGTH = 4
_MAX_SHORT_WORD_LENGTH = 17
_SIGNATURES_PER_WORD = 50
# Maximum number of 64-bit rows in the bit set, regardless of how many words are looked up.
_BIT_SET_ROWS = 2**20


def searched_terms(search_log: DataFrame) -> DataFrame:
    """Return each ``term`` in the search log with ``n_searches``, the number of searches that contain it."""
    distinct_searches = search_log.select("search_id", "content").distinct()
    terms = corpus.explode_non_null(
        distinct_searches, array_distinct(analysis.terms("content")), "term"
    )
    return terms.groupBy("term").agg(count("*").alias("n_searches"))


def _deletion_signatures(words: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures of ``term`` with positions ``i`` and ``j`` deleted, where 0 means no deletion."""
    deletions = words.withColumn("j", expr("explode(sequence(0, length(term)))"))
    deletions = deletions.withColumn(
        "i", expr(f"explode(sequence(0, if({max_edits} > 1, greatest(j - 1, 0), 0)))")
    )
    variant_expr = "concat(substr(term, 1, i - 1), substr(term, i + 1, j - i - 1), substr(term, j + 1))"
    return deletions.select(
        *words.columns, expr(f"xxhash64({variant_expr}) AS signature")
    )


def _segment_signatures(words: DataFrame, max_offset: int) -> DataFrame:
    """Generate long-word segment signatures of ``term``, varying length and position by up to ``max_offset``."""
    n_segments = _MAX_EDITS + 1
    segments = words.withColumn(
        "size",
        expr(
            f"explode(sequence(length(term) - {max_offset}, length(term) + {max_offset}))"
        ),
    )
    segments = segments.filter(f"size > {_MAX_SHORT_WORD_LENGTH}").withColumn(
        "part", expr(f"explode(sequence(0, {n_segments - 1}))")
    )
    segments = segments.withColumn(
        "shift", expr(f"explode(sequence({-max_offset}, {max_offset}))")
    ).filter("part > 0 OR shift >= 0")
    segment_expr = f"substr(term, part * (size DIV {n_segments}) + shift + 1, size DIV {n_segments})"
    return segments.select(
        *words.columns, expr(f"xxhash64(size, part, {segment_expr}) AS signature")
    )


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition for the signature fan-out: the input rows are tiny, so Spark would use too few tasks."""
    return words.repartition(
        settings.estimate_task_count(
            words.sparkSession, words.count() * _SIGNATURES_PER_WORD
        )
    )


def _prefilter_by_signature(
    vocab_signatures: DataFrame, typo_signatures: DataFrame
) -> DataFrame:
    """Filter ``vocab_signatures`` by a bit set of ``typo_signatures``. Collisions give a few false positives."""
    n_rows = min(1 + typo_signatures.count() // 2, _BIT_SET_ROWS)
    slot = expr(f"pmod(shiftright(signature, 6), {n_rows})")
    bit_mask = "shiftleft(1L, int(signature & 63))"
    bit_set = typo_signatures.groupBy(slot.alias("slot")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    joined = vocab_signatures.withColumn("slot", slot).join(broadcast(bit_set), "slot")
    return joined.filter(f"bits & {bit_mask} != 0").select(vocab_signatures.columns)


def _find_best_matches(
    typos: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    """Return each ``term`` of ``typos`` within ``max_edits`` of a vocabulary term, with its ``best`` match."""
    typos = _repartition_words(typos.select("term"))
    short_typos = typos.filter(f"length(term) <= {_MAX_SHORT_WORD_LENGTH + max_edits}")
    typo_signatures = checkpoint(
        _deletion_signatures(short_typos, max_edits).union(
            _segment_signatures(typos, max_edits)
        )
    )
    vocab_signatures = _deletion_signatures(
        vocabulary.filter(f"length(term) <= {_MAX_SHORT_WORD_LENGTH}"), max_edits
    ).union(_segment_signatures(vocabulary, 0))
    vocab_signatures = checkpoint(
        _prefilter_by_signature(
            vocab_signatures.withColumnRenamed("term", "suggestion"), typo_signatures
        )
    )

    pairs = salted_join(vocab_signatures, typo_signatures, ["signature"])
    pairs = pairs.withColumn(
        "distance", levenshtein("term", "suggestion", max_edits)
    ).filter("distance > 0")
    best_matches = checkpoint(
        pairs.groupBy("term").agg(
            expr("min(struct(distance, -df AS rarity, suggestion, df)) AS best")
        )
    )
    release_checkpoints(typo_signatures, vocab_signatures)
    return best_matches


def suggest_corrections(words: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary rows of ``words``, with a ``suggestion``, its ``distance`` and ``df``.

    The suggestion is the closest corpus term within two edits of ``term``, or one for a word of up to four
    letters, and null if there is none. Ties are broken by highest document frequency, then alphabetically.
    """
    vocabulary = checkpoint(term_stats.select("term", "df"))
    unknown_words = checkpoint(words.join(vocabulary, "term", "left_anti"))

    vocabulary = _repartition_words(vocabulary)
    one_edit_matches = _find_best_matches(unknown_words, vocabulary, 1)
    unmatched = checkpoint(
        unknown_words.filter(f"length(term) > {_MAX_ONE_EDIT_LENGTH}").join(
            one_edit_matches, "term", "left_anti"
        )
    )
    best_matches = one_edit_matches.union(
        _find_best_matches(unmatched, vocabulary, _MAX_EDITS)
    )
    return unknown_words.join(best_matches, "term", "left").select(
        *words.columns, "best.suggestion", "best.distance", "best.df"
    )


def correct_queries(queries: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Add the ``corrected`` text and its edit count ``n_edits`` to each distinct normalized ``query``.

    Each unknown term is replaced by its suggestion, if it has one. Unchanged queries are dropped.
    """
    terms = checkpoint(
        queries.selectExpr("*", "posexplode(split(query, ' ')) AS (position, term)")
    )
    corrections = checkpoint(
        suggest_corrections(terms.select("term").distinct(), term_stats).filter(
            "suggestion IS NOT NULL"
        )
    )
    ordered_words = "sort_array(collect_list(struct(position, coalesce(suggestion, term) AS word))).word"
    corrected = lookup_join(terms, corrections, "term", "left").groupBy(
        *queries.columns
    )
    corrected = corrected.agg(
        expr(f"array_join({ordered_words}, ' ') AS corrected"),
        F.sum("distance").alias("n_edits"),
    )
    return corrected.filter("n_edits > 0")
