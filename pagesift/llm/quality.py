"""Heuristic quality filters based on per-document metrics and a failure bitmask. No Python runs on executors.

Scanning the texts is the expensive step, so ``compute_quality_metrics`` does it once. Persist its result; any
number of versioned policies and ablations can then be evaluated as bitwise operations on that narrow table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    contains,
    count,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    when,
)

from pagesift.llm.rows import split_words

# The failure condition of each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_lines > 2",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines AND n_lines > 2",
    "blocked_words": "n_blocked_words >= 2 AND 1000 * n_blocked_words > n_words",
}

# Common English insults, used as the default blocklist.
INSULTS = (
    "disgusting",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)

_PHRASE_WORDS = 5


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
    ),
)
WEB_POLICY = Policy(
    3,
    (
        *PROSE_POLICY.rules,
        "mostly_capitals",
        "mostly_bullets",
        "cut_off_lines",
        "blocked_words",
    ),
)


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating it only once, even inside loops."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_repeated_words() -> Column:
    """Count the ``words`` covered by an n-gram that occurs more than once.

    Sorting the n-gram hashes rules out repeats in most texts. Only the remaining texts have the n-grams
    themselves sorted. Each repeated n-gram counts its words up to the start of the next, so overlaps count once.
    """
    n = _PHRASE_WORDS
    starts = f"sequence(0, size(words) - {n})"
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(n))
    hashes = f"sort_array(transform({starts}, i -> xxhash64({ngram})))"
    has_duplicate_hash = _let_sql(
        "hashes", hashes, f"exists({starts}, i -> hashes[i] <=> get(hashes, i + 1))"
    )
    ngrams = f"sort_array(transform({starts}, i -> named_struct('text', concat_ws(' ', {ngram}), 'start', i)))"
    is_repeated = (
        "own.text <=> get(phrases, i - 1).text OR own.text <=> get(phrases, i + 1).text"
    )
    repeat_starts = _let_sql(
        "phrases",
        ngrams,
        f"sort_array(filter(phrases, (own, i) -> {is_repeated}).start)",
    )
    spans = _let_sql(
        "at",
        repeat_starts,
        f"transform(at, (start, i) -> least({n}, get(at, i + 1) - start))",
    )
    return expr(
        f"if(size(words) > {n} AND {has_duplicate_hash}, aggregate({spans}, 0, (n, span) -> n + span), 0)"
    )


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _count_lines(pattern: str) -> Column:
    return size(F.filter("lines", lambda line: line.rlike(pattern)))


def _count_blocked_words(words: Sequence[str]) -> Column:
    """Count case-insensitive whole-word matches. A substring prefilter skips the regex for most texts."""
    escaped_words = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in word.lower()) for word in words
    )
    whole_word_pattern = (
        rf"(?<![\p{{L}}\p{{N}}])(?:{escaped_words})(?![\p{{L}}\p{{N}}])"
    )
    has_substring = array_contains(
        array(lit(False), *(contains("lower", lit(w.lower())) for w in words)), True
    )
    return when(
        has_substring, regexp_count("lower", lit(whole_word_pattern))
    ).otherwise(0)


def compute_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full ``text``, and ``failed_bits`` for each row of ``docs``.

    Words are split on ASCII whitespace, and lines are split on line feeds, ignoring blank lines.
    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words`` the words in 5-grams
    that occur more than once. A null text is treated as empty: all metrics are 0 and it fails ``too_few_words``.
    Rows are processed independently, so null and duplicate ids are preserved; other columns are ignored.
    """
    tokenized = docs.selectExpr(
        "doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    ).withColumns(
        {
            "lower": lower("text"),
            "words": split_words("text"),
            "lines": F.filter(
                split("text", "\n"), lambda line: ~line.rlike(r"\A[\x20\x09-\x0D]*+\z")
            ),
        }
    )
    metric_columns = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_lines": size("lines"),
        "n_letters": length(regexp_replace("text", r"[^\p{L}\p{M}]+", "")),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_bullet_lines": _count_lines(r"\A\s*[-*\u2022]\s"),
        "n_ellipsis_lines": size(
            expr(
                "filter(lines, l -> endswith(rtrim(l), '...') OR endswith(rtrim(l), '…'))"
            )
        ),
        "n_blocked_words": _count_blocked_words(blocked_words),
    }
    metrics = tokenized.select(
        "doc_id",
        *(column.cast("long").alias(name) for name, column in metric_columns.items()),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failed_bits", expr(bitmask_sql))


def apply_policy(metrics: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Add ``policy_version``, the names of the policy's ``failed_rules`` and a ``kept`` flag to each metrics row."""
    failures = (
        when(~Policy(policy.version, (rule,)).keeps(), rule) for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failures).cast("array<string>")),
            "kept": policy.keeps(),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = WEB_POLICY
) -> DataFrame:
    """For each ``rule``, return ``n_failed`` and the number of documents and words affected by toggling it.

    For a rule that is ``in_policy``, these are the documents only it rejects; for any other rule, the kept
    documents it would reject. Metrics are pre-aggregated by failure bitmask. Empty input returns no rows.
    """
    bitmask_totals = metrics.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    per_rule = bitmask_totals.select(
        "*", posexplode(lit(list(RULES))).alias("place", "rule")
    )
    rule_bit = "shiftleft(1L, place)"
    changes_outcome = f"failed_bits & ({policy.mask}L | {rule_bit}) = {rule_bit}"
    return per_rule.groupBy(
        "rule", expr(f"{policy.mask}L & {rule_bit} != 0 AS in_policy")
    ).agg(
        expr(f"sum(if(failed_bits & {rule_bit} != 0, n_docs, 0)) AS n_failed"),
        expr(f"sum(if({changes_outcome}, n_docs, 0)) AS n_docs_changed"),
        expr(f"sum(if({changes_outcome}, n_words, 0)) AS n_words_changed"),
    )
