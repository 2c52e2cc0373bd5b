"""Links stored as one list for each page.

Grouping the links by page is the expensive part of preparing a ranking.  Done once and
stored in buckets by page (see ``sources.catalog``), it serves lookups and repeated rankings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import DAMPING, FROM, ITERATIONS, TO
from linkrank.operators.graph import normalize_edges
from linkrank.operators.ranking import RankGraph, rank_graph


def link_lists(edges: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``from_page, to_pages, num_links``: the targets of each page's links in ascending order.

    A repeated link is listed as often as it occurs.  The result is hash-partitioned by page
    into ``num_partitions`` (the session's shuffle partitions by default).  A list is one value
    of a row, so a page can have at most about 250 million links.
    """
    n = num_partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = normalize_edges(edges).repartition(n, FROM)
    lists = placed.groupBy(FROM).agg(F.sort_array(F.collect_list(TO)).alias("to_pages"))
    return lists.select(FROM, "to_pages", F.size("to_pages").cast("bigint").alias("num_links"))


def links_of_page(lists: DataFrame, page_id: int) -> DataFrame:
    """The row of one page; in a bucketed table, one bucket is read."""
    return lists.where(F.col(FROM) == F.lit(page_id))


def rank_link_lists(lists: DataFrame, num_iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """``page_id, rank`` of all pages that ``lists`` name, as ``ranking.pagerank`` ranks their links.

    A table in buckets by ``from_page`` is read in place each round: only ranks are shuffled.
    """
    targets = lists.select(FROM, "num_links", F.explode("to_pages").alias(TO))
    pages = lists.select(F.col(FROM).alias("page_id")).union(targets.select(TO)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    links = targets.select(FROM, TO, F.lit(1).alias("occurrences"), "num_links")
    graph = RankGraph(links, None, None, pages, pages.rdd.getNumPartitions(), (pages,))
    try:
        return rank_graph(graph, num_iterations, damping)
    finally:
        graph.release()
