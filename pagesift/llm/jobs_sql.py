"""DuckDB reference queries that tests use to verify the output of the exact jobs in ``jobs``."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_windows_sql(window_size: int) -> str:
    """Build a query for the n-gram starting at each word in ``split``, or NULL if too few words remain."""
    ngram_sql = " || ' ' || ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(window_size)
    )
    return f"""
    SELECT *, {ngram_sql} AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"""


DEDUPLICATE_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
windows AS ({_word_windows_sql(13)}),
judged AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS lost FROM windows),
marked AS (SELECT *, bool_or(lost) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

GROUP_NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents),
shingles AS (
    SELECT doc_id, phrase FROM ({_word_windows_sql(5)}) WHERE phrase IS NOT NULL
    UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 4),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other FROM sized one JOIN sized other USING (phrase)
    GROUP BY 1, 2, one.size, other.size HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(found) AS component_id, doc_id = min(found) AS kept
FROM reached GROUP BY doc_id
"""

BASE_MEASUREMENTS = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents),
windows AS ({_word_windows_sql(5)}),
judged AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS again FROM windows),
marked AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS inside FROM judged),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM split),
repeats AS (SELECT doc_id, count(*) AS n FROM marked WHERE inside GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""
