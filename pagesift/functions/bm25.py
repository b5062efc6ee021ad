"""BM25 scoring expressions (Robertson and Zaragoza, "The Probabilistic Relevance Framework").

Let ``qtf`` be a term's frequency in the query and ``m`` the query length. A page's score is

* in ``compat`` mode: the sum of ``qtf * (compat_idf + sat)`` over all query terms;
* in every other mode: the sum of ``qtf * idf * sat`` over the query terms in the page.

Both have the form ``base + sum(weight * sat)``, where ``base`` is the same for all pages and ``sat``
is 0 for an absent term. Scoring every page therefore requires only the postings of the query terms.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from pagesift.functions.analysis import COMPAT


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.5
    b: float = 0.75

    def __post_init__(self) -> None:
        if not (self.k1 >= 0 and 0 <= self.b <= 1):
            raise ValueError(
                f"BM25 needs k1 >= 0 and b from 0 to 1, got k1={self.k1}, b={self.b}"
            )

    def length_norm(self, dl: Column, avgdl: float) -> Column:
        """Return the length normalization factor: page length relative to the mean, weighted by ``b``."""
        return dl / (avgdl or 1.0) * self.b + (1 - self.b)

    def saturate(self, tf: Column, length_norm: Column | float = 1.0) -> Column:
        """Map a positive term frequency into the range from 0 to ``k1 + 1``."""
        return tf * (self.k1 + 1) / (tf + length_norm * self.k1)

    def sat(self, avgdl: float) -> Column:
        """Compute a posting's saturated term frequency from its ``tf`` and ``dl`` columns."""
        return expr(self.sat_sql("tf", avgdl))

    def sat_sql(self, tf: str, avgdl: float) -> str:
        """Build the SQL for ``sat``. The ``tf`` expression appears only once, since it may be an expensive lookup."""
        return grid_saturation_sql([self], tf, avgdl)


def grid_saturation_sql(grid: Sequence[Bm25], tf: str, avgdl: float) -> str:
    """Build ``Bm25.sat_sql`` for a parameter ``grid`` indexed by each row's ``setting`` column.

    A single-entry grid doesn't need that column. Constants are looked up in arrays, since a branch
    per setting generates code too large for the JVM to compile.
    """

    def param_sql(getter: Callable[[Bm25], float]) -> str:
        values = ", ".join(f"{getter(params)}D" for params in grid)
        return f"get(array({values}), setting)" if len(grid) > 1 else values

    length_norm = f"(dl / {avgdl or 1.0}D * {param_sql(lambda p: p.b)} + {param_sql(lambda p: 1 - p.b)})"
    return f"({param_sql(lambda p: p.k1 + 1)} / (1 + try_divide({length_norm} * {param_sql(lambda p: p.k1)}, {tf})))"


def idf(n_docs: int) -> Column:
    """Compute the smoothed inverse document frequency from the ``df`` column."""
    return expr(f"ln(({n_docs}D + 1) / (df + 1))")


def compat_idf(n_docs: int) -> Column:
    """Compute IDF over (page, query token) pairs from the ``df``, ``qtf`` and ``m`` columns."""
    return expr(f"if(df > 0, ln(({n_docs}D * m + 1) / (double(qtf) * df + 1)), 0D)")


def query_term_columns(mode: str, n_docs: int) -> dict[str, Column]:
    """Return a query term's ``idf``, the ``weight`` of its ``sat`` and its contribution to the ``base`` score."""
    qtf = col("qtf")
    if mode == COMPAT:
        term_idf = compat_idf(n_docs)
        return {"idf": term_idf, "weight": qtf.cast("double"), "base": qtf * term_idf}
    term_idf = idf(n_docs)
    return {"idf": term_idf, "weight": qtf * term_idf, "base": lit(0.0)}
