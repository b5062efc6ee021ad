"""Exact scoring with threshold pruning, based on MaxScore (Turtle and Flood, "Query evaluation").

Most pages that match a query contain only its most frequent terms and score far below its top hits.
Each term has an upper bound (``ceiling``) on its contribution to any page's score. To reach the score
threshold (``floor``), a page's rarest term must contribute at least the threshold minus the upper bounds
of the more frequent terms. So only the highest-impact postings of a frequent term become candidates.
For a page matched through a rarer term, the frequent term's contribution is looked up in the page's row.

The plan runs in the JVM and shuffles each posting once, into a block of pages, regardless of the number of
queries and BM25 settings. Query terms are sent to the blocks, so the join output, which grows with both
queries and pages, is never shuffled, and only rows that may reach the threshold are kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, desc, expr

from pagesift import settings
from pagesift.functions.bm25 import Bm25, grid_saturation_sql
from pagesift.operators.index import Index
from pagesift.operators.joins import (
    can_broadcast,
    repartition_by_page_block,
    lookup_join,
    prefilter_by_keys,
    row_bytes,
    size_in_bytes,
)
from pagesift.operators.matching import compute_term_weights
from pagesift.operators.ordering import top_k_per_group
from pagesift.operators.queries import QuerySet
from pagesift.workspace import checkpoint

# Scores this close to the threshold can tie with it after rounding and then win the tie-break on id.
_TIE_MARGIN = 2e-6
# Number of a query's most frequent terms scored by map lookup. All postings of its other terms are summed as rows.
_N_LOOKUP_TERMS = 3
_LOOKUP_EXPRS = [f"get(common, {i})" for i in range(_N_LOOKUP_TERMS)]
# Spark map lookups are linear scans, so a page's terms are hash-bucketed into this many small maps.
_MAPS_PER_PAGE = 16
_MAP_INDEX_SQL = f"pmod(hash(term), {_MAPS_PER_PAGE})"

_DOC_FREQ_DESC_WINDOW = "PARTITION BY query_id, setting ORDER BY df DESC, term"
_PRECEDING_TERMS_WINDOW = (
    f"({_DOC_FREQ_DESC_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_FULL_QUERY_WINDOW = f"({_DOC_FREQ_DESC_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class PrunedSearch:
    """Searches ``index`` for ``queries`` under each BM25 ``setting``, identified by its position in ``grid``."""

    index: Index
    queries: QuerySet
    grid: Sequence[Bm25]

    @cached_property
    def _postings(self) -> DataFrame:
        """The postings to search. They are read three times, so they are checkpointed if filtered from a larger index."""
        index = self.index.for_queries(self.queries)
        postings, is_filtered = (
            index.postings.select("term", "id", "tf", "dl"),
            index is not self.index,
        )
        if self.queries.vocabulary is None:
            query_terms = checkpoint(self.queries.terms.select("term").distinct())
            n_bytes = size_in_bytes(query_terms)
            postings, is_filtered = prefilter_by_keys(
                postings, query_terms, n_bytes
            ), can_broadcast(query_terms, n_bytes)
        if is_filtered:
            postings = checkpoint(postings)
        # Otherwise Spark infers some of these filters for only one branch of the plan and shuffles the postings twice.
        return postings.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in postings.columns)
        )

    def _sat(self, tf: str = "tf") -> str:
        return grid_saturation_sql(self.grid, tf, self.index.avgdl)

    def _bounded_terms(self, k: int) -> DataFrame:
        """Return term weights per setting, with each term's highest (``ceiling``) and k-th highest (``kth_gain``) score."""
        impacts = self._postings.selectExpr(
            "*", f"explode(sequence(0, {len(self.grid) - 1})) AS setting"
        )
        impacts = impacts.selectExpr("term", "setting", f"{self._sat()} AS sat")
        top_impacts = top_k_per_group(
            impacts, ["term", "setting"], k, [desc("sat")]
        ).groupBy("term", "setting")
        bounds = top_impacts.agg(
            expr("max(sat) AS best"), expr(f"if(count(*) = {k}, min(sat), 0D) AS kth")
        )
        n_bytes = len(self.grid) * self.queries.weights_bytes
        terms = lookup_join(
            compute_term_weights(self.index, self.queries),
            bounds,
            "term",
            table_bytes=n_bytes,
        )
        return terms.selectExpr(
            "*", "weight * best AS ceiling", "weight * kth AS kth_gain"
        )

    def plan_top(self, k: int, tolerance: float = 0.0) -> DataFrame:
        """Build a plan for ``scores`` with thresholds that ``k`` pages are known to reach on a single term.

        The plan skips pages that could exceed the threshold only by less than the relative ``tolerance``,
        but always keeps each term's top ``k`` postings.
        """
        terms = self._bounded_terms(k).selectExpr(
            "*", f"max(kth_gain) OVER {_FULL_QUERY_WINDOW} AS floor"
        )
        return _build_pruning_plan(
            terms, f"least(floor * {1 + tolerance}D - from_commoner, kth_gain)"
        )

    def plan_above(self, thresholds: DataFrame) -> DataFrame:
        """Build a plan for ``scores`` that covers each ``query_id`` in ``thresholds`` down to its ``least_score``."""
        terms = (
            self._bounded_terms(1)
            .join(thresholds, "query_id")
            .selectExpr("*", "least_score - base AS floor")
        )
        return _build_pruning_plan(terms, "floor - from_commoner")

    def scores(self, plan: DataFrame) -> DataFrame:
        """Return ``query_id, setting, id, score`` for matching pages that reach the threshold, partitioned by page."""
        totals = self._gains(plan).groupBy("block", "query_id", "setting", "id")
        totals = totals.agg(
            *map(
                expr,
                [
                    "sum(own) + max(from_common) total",
                    "max(floor) floor",
                    "max(base) base",
                ],
            )
        )
        return totals.filter("total >= floor").selectExpr(
            "query_id", "setting", "id", "total + base AS score"
        )

    def deep_scores(self, plan: DataFrame) -> DataFrame:
        """Compute ``scores`` for a plan from ``plan_above``, where most matching pages may reach the threshold.

        With very many queries, a block's aggregation state would not fit in memory. If all of a query's terms
        are lookup terms, the row for a page's rarest term already has the full score, so aggregation is skipped.
        """
        if can_broadcast(plan, size_in_bytes(plan)):
            return self.scores(plan)
        plan = checkpoint(
            plan.selectExpr(
                "*", f"bool_and(is_common) OVER {_FULL_QUERY_WINDOW} AS is_short"
            )
        )
        present_terms = (
            f"if(get(counts, {t}.number)[{t}.term] IS NULL, NULL, {t}.term)"
            for t in reversed(_LOOKUP_EXPRS)
        )
        lookup_scores = self._gains(plan.filter("is_short")).filter(
            f"term = coalesce({', '.join(present_terms)})"
        )
        lookup_scores = lookup_scores.selectExpr(
            "query_id", "setting", "id", "from_common + base AS score"
        )
        return lookup_scores.union(self.scores(plan.filter("NOT is_short")))

    def _gains(self, plan: DataFrame) -> DataFrame:
        """Return matches that may reach the threshold, with their ``own`` and lookup-term (``from_common``) scores."""
        term_score_sql = f"weight * {self._sat()}"
        lookups = (
            f"coalesce({t}.weight * {self._sat(f'counts[{t}.number][{t}.term]')}, 0D)"
            for t in _LOOKUP_EXPRS
        )
        contributions = self._found(plan).selectExpr(
            "*",
            f"if(is_common, 0D, {term_score_sql}) AS own",
            f"{' + '.join(lookups)} AS from_common",
        )
        return contributions.filter("own + from_common + from_others >= floor")

    def _found(self, plan: DataFrame) -> DataFrame:
        """Join query terms with their candidate postings and each page's ``counts``, in blocks of bounded size."""
        spark = plan.sparkSession
        n_postings = self._postings.count()
        essential_terms = plan.filter("needed <= ceiling")
        is_candidate_sql = f"weight * {self._sat()} >= needed"
        n_bytes, n_matches = (
            essential_terms.agg(F.sum(row_bytes(plan)), F.sum("df")).fillna(0).first()
        )
        essential_terms = essential_terms.drop("df", "ceiling")
        if can_broadcast(essential_terms, n_bytes):
            # With a single block, Spark would also run the ranking and all downstream work in that one task.
            n_blocks = max(
                2, settings.estimate_task_count(spark, max(n_matches, n_postings))
            )
            pages = _group_postings_by_page(
                repartition_by_page_block(self._postings, n_blocks)
            )
            postings = pages.selectExpr(
                "block", "id", "dl", "counts", "inline(entries.entry)"
            )
            return postings.join(broadcast(essential_terms), "term").filter(
                is_candidate_sql
            )

        n_blocks = settings.estimate_task_count(spark, n_postings)
        postings = repartition_by_page_block(self._postings, n_blocks)
        # Route a query term only to blocks whose maximum impact is high enough, keyed by a page id from each block.
        max_impacts = array(
            *(F.max(params.sat(self.index.avgdl)) for params in self.grid)
        )
        bounds = (
            postings.groupBy("block", "term")
            .agg(F.min("id").alias("id"), max_impacts.alias("best"))
            .drop("block")
        )
        routed = (
            essential_terms.join(bounds.hint("merge"), "term")
            .filter("weight * best[setting] >= needed")
            .drop("best")
        )
        routed = repartition_by_page_block(routed, n_blocks).drop("id")
        candidates = (
            routed.join(postings.hint("shuffle_hash"), ["block", "term"])
            .filter(is_candidate_sql)
            .drop("dl")
        )
        return candidates.join(
            _group_postings_by_page(postings).drop("entries").hint("shuffle_hash"),
            ["block", "id"],
        )


def _group_postings_by_page(postings: DataFrame) -> DataFrame:
    """Return one row per block and page, with its postings as an ``entries`` array and as ``counts`` maps."""
    entries = expr(
        f"collect_list(struct({_MAP_INDEX_SQL} AS number, struct(term, tf) AS entry)) AS entries"
    )
    maps_sql = f"""transform(sequence(0, {_MAPS_PER_PAGE - 1}),
        n -> map_from_entries(filter(entries, dealt -> dealt.number = n).entry))"""
    return (
        postings.groupBy("block", "id")
        .agg(entries, F.max("dl").alias("dl"))
        .withColumn("counts", expr(maps_sql))
    )


def _build_pruning_plan(terms: DataFrame, min_contribution_sql: str) -> DataFrame:
    """Checkpoint each query term with its minimum posting score (``needed``) and query's lookup terms (``common``)."""
    classified_terms = terms.selectExpr(
        "*",
        f"coalesce(sum(ceiling) OVER {_PRECEDING_TERMS_WINDOW}, 0D) AS from_commoner",
        f"count(*) OVER {_PRECEDING_TERMS_WINDOW} < {_N_LOOKUP_TERMS} AS is_common",
    )
    rare_bound_sql = "if(is_common, 0D, ceiling)"
    lookup_sql = (
        f"if(is_common, struct({_MAP_INDEX_SQL} AS number, term, weight), NULL)"
    )
    return checkpoint(
        classified_terms.selectExpr(
            *"query_id setting term df weight base ceiling is_common".split(),
            f"floor - {_TIE_MARGIN}D AS floor",
            f"if(is_common, {min_contribution_sql}, 0D) - {_TIE_MARGIN}D AS needed",
            f"sum({rare_bound_sql}) OVER {_FULL_QUERY_WINDOW} - {rare_bound_sql} AS from_others",
            f"collect_list({lookup_sql}) OVER {_FULL_QUERY_WINDOW} AS common",
        )
    )
