"""Jobs on tables that Spark's catalog knows by name.

A team that shares a catalog addresses the link table and its results by name and asks its
questions in SQL; where the files lie is the catalog's business.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from linkrank import operators as ops
from linkrank import sources as src
from linkrank.functions import DAMPING, ITERATIONS
from linkrank.plans.edges import edges_of
from linkrank.plans.jobs import REPORT_TOP
from linkrank.plans.ranking import pagerank_sql

LINKS = "page_links"
RANKS = "page_ranks"
LINK_LISTS = "page_link_lists"
LIST_BATCH = 10_000


@dataclass
class ReportsOfTables:
    written: src.WriteResult
    top: list[Row]
    top_with_links: list[Row]
    by_in_links: DataFrame


def ranking_reports_job(
    spark: SparkSession, links: str = LINKS, ranks: str = RANKS, num_iterations: int = ITERATIONS, damping: float = DAMPING
) -> ReportsOfTables:
    """Rank the link table ``links``, replace the table ``ranks``, and report on the two by name.

    Fails on an empty link table, and if the ranks read back are not one for each page.  Reports
    the top 20 pages, the same with their incoming links, and the average rank of the pages with
    each number of incoming links.
    """
    edges = src.named_links(spark, links)
    written = src.store_ranks(ops.pagerank(edges, num_iterations, damping), ranks)
    num_pages = ops.vertices(edges).count()
    if written.rows_read_back != num_pages:
        raise src.WriteCheckError(f"{ranks}: {written.rows_read_back} rows read back, {links} has {num_pages} pages")
    table = spark.table(ranks)
    return ReportsOfTables(
        written,
        ops.top_pages(table, REPORT_TOP).collect(),
        ops.rank_vs_inlinks(table, edges, REPORT_TOP).collect(),
        ops.avg_rank_by_inlinks(table, edges),
    )


def average_rank_by_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the links under a name, ranks them, and returns the average rank by incoming links."""
    src.store_links(src.require_rows(edges_of(spark, data_dir), LINKS), LINKS)
    return ranking_reports_job(spark).by_in_links


AVERAGE_RANK_BY_IN_LINKS_SQL = (
    pagerank_sql(ITERATIONS, DAMPING).rsplit("\nSELECT", 1)[0]
    + """,
n AS (SELECT to_page AS page_id, count(*) AS links FROM e GROUP BY to_page)
SELECT coalesce(links, 0) AS link_count, avg(rank) AS avg_rank, count(*) AS num_pages
FROM r10 LEFT JOIN n USING (page_id) GROUP BY 1
"""
)


def link_list_job(
    spark: SparkSession, edges: DataFrame, name: str = LINK_LISTS, *, buckets: int | None = None, batch_size: int = LIST_BATCH
) -> DataFrame:
    """Replace the table ``name`` with one list of links for each page of ``edges``; returns it as read back.

    The table lies in buckets by ``from_page``, each in order of that column and in batches of
    ``batch_size`` pages: looking up a page reads one batch, a range of pages a part of each bucket, and ``ops.rank_link_lists`` ranks
    all pages without shuffling the links.  Fails on an empty link table.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = ops.link_lists(src.require_rows(edges, "link table"), n)
    src.replace_named_table(lists, name, buckets=n, batch_size=batch_size)
    return spark.table(name)


def stored_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored link lists of all pages, read back."""
    return link_list_job(spark, edges_of(spark, data_dir))


STORED_LINK_LISTS_SQL = """
SELECT from_page, list(to_page ORDER BY to_page) AS to_pages, count(*) AS num_links
FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY from_page
"""
