"""Vertex and degree reports over the edge table (``(spark, data_dir)`` jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import operators as ops
from linkrank.plans.edges import edges_of

_EDGES = (
    "SELECT from_page, to_page FROM page_links "
    "WHERE from_page IS NOT NULL AND to_page IS NOT NULL"
)
_PAGES = f"SELECT from_page AS page_id FROM ({_EDGES}) UNION SELECT to_page FROM ({_EDGES})"


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids at either end of a row with both ends."""
    return ops.vertices(edges_of(spark, data_dir))


VERTICES_SQL = _PAGES


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pages in the graph (0 for no edges)."""
    return ops.vertex_count(edges_of(spark, data_dir))


VERTEX_COUNT_SQL = f"SELECT count(*) AS num_pages FROM ({_PAGES})"


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-link row count of every page with at least one out-link."""
    return ops.out_degrees(edges_of(spark, data_dir))


OUT_DEGREE_SQL = f"SELECT from_page, count(*) AS num_links FROM ({_EDGES}) GROUP BY from_page"


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-link row count of every page pointed to at least once."""
    return ops.in_degrees(edges_of(spark, data_dir))


IN_DEGREE_SQL = f"SELECT to_page AS page_id, count(*) AS in_links FROM ({_EDGES}) GROUP BY to_page"


def edges_with_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge row with its source page's out-link count."""
    return ops.edges_with_degree(edges_of(spark, data_dir))


EDGES_WITH_DEGREE_SQL = f"""
WITH e AS ({_EDGES}),
d AS (SELECT from_page, count(*) AS num_links FROM e GROUP BY from_page)
SELECT e.from_page, e.to_page, d.num_links FROM e JOIN d USING (from_page)
"""


def distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked page: link rows received and distinct pages linking to it."""
    return ops.distinct_referrers(edges_of(spark, data_dir))


DISTINCT_REFERRERS_SQL = f"""
SELECT to_page AS page_id, count(*) AS in_links, count(DISTINCT from_page) AS referring_pages
FROM ({_EDGES}) GROUP BY to_page
"""


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 pages with the most incoming link rows, ties by lower id."""
    return ops.top_in_degree(edges_of(spark, data_dir))


TOP_IN_DEGREE_SQL = f"""
SELECT to_page AS page_id, count(*) AS in_links FROM ({_EDGES})
GROUP BY to_page ORDER BY in_links DESC, page_id LIMIT 20
"""


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 pages with the most outgoing link rows (where link farms show up)."""
    return ops.top_out_degree(edges_of(spark, data_dir))


TOP_OUT_DEGREE_SQL = f"""
SELECT from_page AS page_id, count(*) AS out_links FROM ({_EDGES})
GROUP BY from_page ORDER BY out_links DESC, page_id LIMIT 20
"""

_DEGREES = f"""
WITH e AS ({_EDGES}),
p AS ({_PAGES}),
i AS (SELECT to_page AS page_id, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT from_page AS page_id, count(*) AS n FROM e GROUP BY 1),
deg AS (
  SELECT p.page_id, coalesce(i.n, 0) AS in_links, coalesce(o.n, 0) AS out_links
  FROM p LEFT JOIN i USING (page_id) LEFT JOIN o USING (page_id)
)
"""


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per number of incoming link rows, zero included."""
    return ops.in_degree_histogram(edges_of(spark, data_dir))


IN_DEGREE_HISTOGRAM_SQL = _DEGREES + "SELECT in_links, count(*) AS num_pages FROM deg GROUP BY in_links"


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per number of outgoing link rows, zero included."""
    return ops.out_degree_histogram(edges_of(spark, data_dir))


OUT_DEGREE_HISTOGRAM_SQL = _DEGREES + "SELECT out_links, count(*) AS num_pages FROM deg GROUP BY out_links"


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that receive links but send none, so their rank leaks."""
    return ops.dangling_pages(edges_of(spark, data_dir))


DANGLING_PAGES_SQL = _DEGREES + "SELECT page_id, in_links FROM deg WHERE out_links = 0"


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link out but receive nothing; their rank is the floor."""
    return ops.pages_without_inlinks(edges_of(spark, data_dir))


PAGES_WITHOUT_INLINKS_SQL = _DEGREES + "SELECT page_id, out_links FROM deg WHERE in_links = 0"
