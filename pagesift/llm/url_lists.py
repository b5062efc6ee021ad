"""Match each capture against URL blocklists and allowlists as of its fetch time. No Python runs on executors.

List history is stored as a change log: ``list_name``, ``pattern``, ``verdict`` (``block`` or ``allow``),
``action`` (``add`` or ``remove``) and ``changed_at``. A pattern is a domain, which also matches its subdomains,
optionally followed by leading path segments: ``example.com`` or ``example.com/forum/private``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    first,
    floor,
    isnull,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    to_date,
    unix_date,
    when,
)

from pagesift.llm.rows import unwrap_rows, wrap_rows
from pagesift.operators.joins import lookup_join
from pagesift.workspace import checkpoint

_ENTRY_KEYS = ["list_name", "pattern", "verdict"]
# Scheme, user info and port are optional and ignored. The capture groups are the host and the path.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#:\s\\]*)(?::\d*)?(/[^?#\s]*)?"


def _host_labels(url: Column) -> Column:
    """Split a URL's host into lowercase labels, or return null if it has no host."""
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return split(nullif(host, lit("")), r"\.")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _time_bucket(timestamp_col: str, period_days: int) -> Column:
    return floor(unix_date(to_date(timestamp_col)) / period_days)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per addition: the entry keys, ``valid_from`` and ``valid_to`` (the next change, or null).

    Patterns are normalized like URLs. A removal takes precedence over an addition with the same timestamp.
    Rows are deduplicated, and those with a missing host or timestamp or an unknown verdict or action are dropped.
    Changes are first partitioned by entry and day, so a frequently changing entry cannot overload one task.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    valid_changes = changes.filter(
        "changed_at IS NOT NULL AND verdict IN ('block', 'allow') AND action IN ('add', 'remove')"
    )
    deduplicated = (
        valid_changes.filter(labels.isNotNull())
        .withColumn("pattern", concat_ws("/", array_join(labels, "."), segments))
        .groupBy(*_ENTRY_KEYS, col("changed_at").alias("valid_from"))
        .agg(bool_and(col("action") == "add").alias("listed"))
    )
    day_window = Window.partitionBy(*_ENTRY_KEYS, to_date("valid_from")).orderBy(
        "valid_from"
    )
    intraday_intervals = deduplicated.withColumns(
        {
            "valid_to": lead("valid_from").over(day_window),
            "day_opens": first("valid_from").over(day_window),
        }
    )
    next_change_at = lead("day_opens").over(
        Window.partitionBy(*_ENTRY_KEYS).orderBy("valid_from")
    )
    last_of_day = intraday_intervals.filter("valid_to IS NULL").withColumn(
        "valid_to", next_change_at
    )
    intervals = intraday_intervals.filter("valid_to IS NOT NULL").union(last_of_day)
    return intervals.filter("listed").select(*_ENTRY_KEYS, "valid_from", "valid_to")


def _expand_url_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into all patterns that would match it, up to the lists' maximum host and path depths."""
    patterns_expr = f"""flatten(transform(sequence(1, least(size(labels), {max_labels})), n_labels ->
        transform(sequence(0, least(size(segments), {max_segments})), n_segments -> named_struct(
            'n_labels', n_labels, 'n_segments', n_segments, 'pattern',
            concat_ws('/', array_join(slice(labels, -n_labels, n_labels), '.'), slice(segments, 1, n_segments))))))"""
    parsed = fetches.withColumns(
        {"labels": _host_labels(col("url")), "segments": _path_segments(col("url"))}
    )
    return parsed.selectExpr(
        "url", "fetched_at", f"inline_outer(if(labels IS NULL, NULL, {patterns_expr}))"
    )


def apply_url_lists(
    captures: DataFrame, changes: DataFrame, period_days: int = 7
) -> DataFrame:
    """Annotate each capture with the list entry that best matches its ``url`` as of ``fetched_at``.

    An entry is active from its addition (inclusive) until its next change (exclusive). The longest domain
    takes precedence, then the longest path; ties are broken by ``block`` over ``allow``, then by list name.
    Hosts are case-insensitive, paths are case-sensitive, and query strings are ignored.

    Adds or overwrites these columns: ``verdict``, the matched entry's ``list_name``, ``pattern`` and
    ``listed_since``, and ``kept``, which is false only for ``block``. Unmatched rows get the verdict ``no_host``
    (including null URLs), ``undated`` (null timestamp) or ``unlisted``. No rows are dropped.

    The as-of join is an equi-join on pattern and a time bucket of ``period_days`` days, so a capture is compared
    only with intervals that overlap its bucket. The bucket size does not affect the result.
    """
    wrapped = wrap_rows(
        captures, url=col("url").cast("string"), fetched_at=col("fetched_at")
    )
    fetches = wrapped.select("url", "fetched_at").dropna()
    # Safe to collect: at most one value per calendar period.
    periods = fetches.agg(collect_set(_time_bucket("fetched_at", period_days))).first()[
        0
    ]
    first_period = _time_bucket("valid_from", period_days)
    last_period = _time_bucket("valid_to", period_days)
    overlapping_periods = F.filter(
        expr(f"CAST(array({', '.join(map(str, periods))}) AS ARRAY<BIGINT>)"),
        lambda period: period.between(first_period, coalesce(last_period, period)),
    )
    intervals = checkpoint(
        build_validity_intervals(changes).withColumn(
            "period", explode(overlapping_periods)
        )
    )
    max_depths = [
        coalesce(F.max(size(parse(col("pattern")))), lit(1))
        for parse in (_host_labels, _path_segments)
    ]

    candidates = _expand_url_patterns(fetches, *intervals.agg(*max_depths).first())
    candidates = candidates.withColumn(
        "period", _time_bucket("fetched_at", period_days)
    )
    active_matches = lookup_join(candidates, intervals, ["pattern", "period"]).filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    precedence = "-n_labels, -n_segments, verdict != 'block', list_name, verdict, pattern, valid_from"
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        expr(f"min(struct({precedence})) AS ruling")
    )
    fallback_verdict = when(_host_labels(col("url")).isNull(), "no_host").when(
        isnull("fetched_at"), "undated"
    )
    return unwrap_rows(
        lookup_join(wrapped, checkpoint(best_matches), ["url", "fetched_at"], "left"),
        verdict=coalesce("ruling.verdict", fallback_verdict, lit("unlisted")),
        list_name=col("ruling.list_name"),
        pattern=col("ruling.pattern"),
        listed_since=col("ruling.valid_from"),
        kept=~col("ruling.verdict").eqNullSafe("block"),
    )
