"""Index export formats for a search server: compressed posting blocks and champion lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagesift.functions.bm25 import Bm25
from pagesift.operators.index import Index
from pagesift.operators.ordering import ranking_order, rank_in_group, top_k_per_group


def build_posting_blocks(
    index: Index, block_size: int = 128, params: Bm25 = Bm25()
) -> DataFrame:
    """Sort each term's postings by id and split them into blocks, as in Ding and Suel's block-max index.

    A block has ``first_id, last_id``, the delta-encoded ids ``gaps`` (0 for the first), the term frequencies
    ``tfs``, and the upper bound ``max_sat`` that lets a search skip the block.
    """
    ranked_postings = rank_in_group(
        index.postings, ["term"], ["id"], largest_group=index.n_docs
    )
    blocks = ranked_postings.groupBy(
        "term", expr(f"(rank - 1) DIV {block_size} AS block_no")
    ).agg(
        expr("sort_array(collect_list(struct(id, tf))) AS entries"),
        F.max(params.sat(index.avgdl)).alias("max_sat"),
    )
    return blocks.selectExpr(
        "term",
        "block_no",
        "entries[0].id AS first_id",
        "element_at(entries, -1).id AS last_id",
        "transform(entries, (entry, i) -> entry.id - entries[greatest(i - 1, 0)].id) AS gaps",
        "entries.tf AS tfs",
        "max_sat",
    )


def build_champion_lists(
    index: Index, size: int = 20, params: Bm25 = Bm25()
) -> DataFrame:
    """Return ``term, rank, id, sat, df`` for each term's top ``size`` pages by saturated term frequency."""
    impacts = index.postings.select("term", "id", params.sat(index.avgdl).alias("sat"))
    champions = top_k_per_group(impacts, ["term"], size, ranking_order("sat"))
    return champions.join(index.term_stats, "term").select(
        "term", "rank", "id", "sat", "df"
    )
