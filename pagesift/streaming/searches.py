"""Streaming jobs for user searches: search results, trending terms and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from pagesift.functions import analysis, clock
from pagesift.operators import corpus, ranking
from pagesift.operators.index import Index
from pagesift.operators.joins import lookup_join
from pagesift.operators.queries import QuerySet
from pagesift.streaming.job import AppendingJob
from pagesift.workspace import checkpoint

_SEEN_SEARCHES_SCHEMA = "search_id bigint, received_at timestamp_ntz"
_ANSWER_SCHEMA = "hit_ids array<bigint>, top_score double"


class SearchAnswers(AppendingJob):
    """Answers each search request with its top ``k`` pages from a static index."""

    SCHEMAS = {
        "answers": f"{_SEEN_SEARCHES_SCHEMA}, {_ANSWER_SCHEMA}",
        "rankings": f"words_clean array<string>, {_ANSWER_SCHEMA}",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index: Index,
        k: int = 10,
        n_cached_batches: int = 4,
    ):
        super().__init__(spark, root)
        self.index = index
        self.k = k
        self.remembered_batches = n_cached_batches

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Rank pages once per distinct bag of words, reusing cached rankings from recent micro-batches."""
        requests = self.first_seen(
            batch.select("search_id", "received_at", "content"), "search_id", "answers"
        )
        sorted_tokens = sort_array(analysis.get_analyzer(self.index.mode)("content"))
        requests = requests.select(
            "search_id", "received_at", sorted_tokens.alias("words_clean")
        )
        is_recent = col("batch") >= self.tables.n_finished() - self.remembered_batches
        cached_rankings = (
            self.tables.read("rankings").filter(is_recent).drop("batch").distinct()
        )
        queries = (
            requests.select("words_clean")
            .distinct()
            .join(cached_rankings, "words_clean", "left")
        )
        queries = checkpoint(queries.withColumn("id", monotonically_increasing_id()))

        cache_misses = queries.filter("hit_ids IS NULL").select("id", "words_clean")
        hits = ranking.collect_hit_lists(
            ranking.top_hits(self.index, QuerySet.from_tokens(cache_misses), self.k)
        )
        new_rankings = cache_misses.join(
            hits.withColumnRenamed("query_id", "id"), "id", "left"
        )
        new_rankings = new_rankings.withColumn(
            "hit_ids", expr("coalesce(hit_ids, array())")
        )
        rankings = checkpoint(
            queries.filter("hit_ids IS NOT NULL").unionByName(new_rankings).drop("id")
        )
        return {
            "answers": lookup_join(requests, rankings, "words_clean").drop(
                "words_clean"
            ),
            "rankings": rankings,
        }

    def answers(self) -> DataFrame:
        """Return ``search_id, hit_ids, top_score``, with an empty list and a null score if nothing matched."""
        return self.tables.read("answers").drop("received_at", "batch")


class TrendingTerms(AppendingJob):
    """Counts searches per term and ``searched_at`` date, including arbitrarily late events."""

    SCHEMAS = {
        "seen": _SEEN_SEARCHES_SCHEMA,
        "daily_counts": "search_day date, term string, n_searches bigint",
    }

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Compute incremental daily term counts from the new searches."""
        searches = self.first_seen(
            batch.drop("user_id", "opened_id"), "search_id", "seen"
        )
        day = clock.calendar_date("searched_at").alias("search_day")
        terms = corpus.explode_non_null(
            searches, array_distinct(analysis.terms("content")), "term", day
        )
        return {
            "seen": searches.select("search_id", "received_at"),
            "daily_counts": terms.groupBy("search_day", "term").agg(
                count("*").alias("n_searches")
            ),
        }

    def trending(self, min_searches: int = 3, min_growth: float = 3) -> DataFrame:
        """Return ``search_day, term, n_searches, n_before`` for trending terms.

        A term's daily count must reach both ``min_searches`` and ``min_growth`` times the previous day's count.
        """
        stacked_counts = self.tables.read("daily_counts").selectExpr(
            "term",
            "stack(2, search_day, n_searches, 0L, search_day + 1, 0L, n_searches) AS (search_day, today, before)",
        )
        counts = stacked_counts.groupBy("search_day", "term")
        counts = counts.agg(
            F.sum("today").alias("n_searches"), F.sum("before").alias("n_before")
        )
        return counts.filter(
            f"n_searches >= greatest({min_searches}, {min_growth} * n_before, 1)"
        )


class SearchSessions(AppendingJob):
    """Groups each identified user's searches into sessions, split by inactivity longer than ``gap``.

    Sessions are stored as mergeable aggregates, so a late search can extend one session or merge two.
    The merged session is appended and lists the stored sessions it supersedes in ``replaces``.
    """

    SCHEMAS = {
        "seen": _SEEN_SEARCHES_SCHEMA,
        "sessions": """user_id bigint, first struct<at: bigint, search_id: bigint>,
            last struct<at: bigint, search_id: bigint, opened: boolean>, n_searches bigint, n_opened bigint,
            replaces array<struct<batch: bigint, first_search_id: bigint>>""",
    }

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self.gap = gap // timedelta(microseconds=1)

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Sessionize the new searches and merge them with stored sessions within the inactivity gap."""
        searches = self.first_seen(
            batch.filter("user_id IS NOT NULL").drop("content"), "search_id", "seen"
        )
        single_search_sessions = searches.withColumn(
            "at", clock.epoch_micros("searched_at")
        ).selectExpr(
            "user_id",
            "struct(at, search_id) AS first",
            "struct(at, search_id, opened_id IS NOT NULL AS opened) AS last",
            "1L AS n_searches",
            "bigint(opened_id IS NOT NULL) AS n_opened",
        )
        # A user's searches in one gap-sized time bucket always share a session. Pre-aggregating them limits
        # skew in the window below: even a crawler contributes only one row per bucket.
        buckets = single_search_sessions.groupBy(
            "user_id", expr(f"first.at - pmod(first.at, {self.gap}L) AS slot")
        )
        buckets = checkpoint(buckets.agg(*_session_merge_aggregates()).drop("slot"))

        earliest, latest = buckets.selectExpr(
            "coalesce(min(first.at), 0)", "coalesce(max(last.at), 0)"
        ).first()
        merge_candidates = self._current(
            f"last.at >= {earliest - self.gap}L AND first.at <= {latest + self.gap}L"
        )
        merge_candidates = merge_candidates.select(
            *buckets.columns, struct("batch", "first_search_id").alias("stored_as")
        )

        user_window = Window.partitionBy("user_id").orderBy("first")
        max_previous_end = F.max("last.at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_sessions = buckets.unionByName(
            merge_candidates, allowMissingColumns=True
        )
        partial_sessions = partial_sessions.withColumn(
            "opens", col("first.at") - max_previous_end > self.gap
        )
        partial_sessions = partial_sessions.withColumn(
            "session_no", count_if("opens").over(user_window)
        )
        sessions = partial_sessions.groupBy("user_id", "session_no").agg(
            *_session_merge_aggregates(),
            expr("collect_list(stored_as) AS replaces"),
            expr("bool_or(stored_as IS NULL) AS grew"),
        )
        return {
            "seen": searches.select("search_id", "received_at"),
            "sessions": sessions.filter("grew").drop("session_no", "grew"),
        }

    def _current(self, overlap_filter: str = "true") -> DataFrame:
        """Return the sessions that have not been superseded.

        Filtering by time overlap first is safe because a merged session spans all the sessions it replaces.
        """
        stored = self.tables.read("sessions").filter(overlap_filter)
        replaced_keys = stored.select(inline("replaces"))
        keyed_sessions = stored.withColumn("first_search_id", col("first.search_id"))
        return keyed_sessions.join(
            replaced_keys, ["batch", "first_search_id"], "left_anti"
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones. A session is ``abandoned`` if its last search opened no page."""
        return self._current().selectExpr(
            "user_id",
            "first_search_id",
            "n_searches",
            "n_opened",
            "last.at - first.at AS duration_us",
            "NOT last.opened AS abandoned",
        )


def _session_merge_aggregates() -> list:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_searches").alias("n_searches"),
        F.sum("n_opened").alias("n_opened"),
    ]
