"""Reading and profiling the edge table, as jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds one
Parquet table per name (``page_links.parquet``, ``saved_ranks.parquet``...).
The ``*_SQL`` constants state the same results in plain SQL over views of
those tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import operators as ops
from linkrank import sources as src

SOURCE_RANGE = (100, 17179969183)


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_edges(spark, src.table_path(data_dir, src.EDGE_TABLE))


def scan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link row as stored; fails clearly on an empty table."""
    return src.scan_edges(spark, src.table_path(data_dir, src.EDGE_TABLE))


SCAN_EDGES_SQL = "SELECT from_page, to_page FROM page_links"


def scan_edges_ranged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a source, read as ten key ranges of ``from_page``."""
    return src.read_edges_ranged(spark, src.table_path(data_dir, src.EDGE_TABLE), 10)


SCAN_EDGES_RANGED_SQL = "SELECT from_page, to_page FROM page_links WHERE from_page IS NOT NULL"


def normalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both ends present, 64-bit ids."""
    return ops.normalize_edges(edges_of(spark, data_dir))


NORMALIZE_EDGES_SQL = (
    "SELECT from_page, to_page FROM page_links "
    "WHERE from_page IS NOT NULL AND to_page IS NOT NULL"
)


def filter_source_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source lies in 100..17179969183 (inclusive)."""
    start, end = SOURCE_RANGE
    return ops.filter_source_range(edges_of(spark, data_dir), start, end)


FILTER_SOURCE_RANGE_SQL = (
    "SELECT from_page, to_page FROM page_links "
    f"WHERE from_page >= {SOURCE_RANGE[0]} AND from_page <= {SOURCE_RANGE[1]}"
)


def union_edge_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows plus every feed delivery's link, all duplicates kept."""
    feed = src.read_feed(spark, src.table_path(data_dir, src.FEED_TABLE))
    return ops.union_edges(edges_of(spark, data_dir), feed)


UNION_EDGE_SLICES_SQL = (
    "SELECT from_page, to_page FROM page_links "
    "UNION ALL SELECT from_page, to_page FROM link_feed"
)


def edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest source id and total rows."""
    return src.edge_stats(edges_of(spark, data_dir))


EDGE_STATS_SQL = (
    "SELECT min(from_page) AS min_page, max(from_page) AS max_page, "
    "count(*) AS total_rows FROM page_links"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the four tables."""
    names = (src.EDGE_TABLE, src.RANK_TABLE, src.FEED_TABLE, src.SPEC_TABLE)
    return src.row_counts({n: src.read_table(spark, data_dir, n) for n in names})


ROW_COUNT_SQL = """
SELECT 'page_links' AS table_name, count(*) AS row_count FROM page_links
UNION ALL SELECT 'saved_ranks', count(*) FROM saved_ranks
UNION ALL SELECT 'link_feed', count(*) FROM link_feed
UNION ALL SELECT 'gen_specs', count(*) FROM gen_specs
"""


def source_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source-id ranges of the default ranged read, with rows per range."""
    return src.source_slices(spark, edges_of(spark, data_dir))


SOURCE_SLICES_SQL = """
WITH b AS (
  SELECT min(from_page) AS lo, max(from_page) AS hi FROM page_links
), s AS (
  SELECT lo, hi, hi - lo + 1 AS span,
         greatest(1, least(10, (hi - lo + 1) // 100)) AS n FROM b
), w AS (
  SELECT lo, hi, n, greatest(1, span // n) AS width FROM s
), slices AS (
  SELECT CAST(i AS INTEGER) AS slice_no,
         lo + (i - 1) * width AS start_page,
         CASE WHEN i = n THEN hi ELSE lo + i * width - 1 END AS end_page
  FROM w, range(1, n + 1) t(i)
)
SELECT slice_no, start_page, end_page,
       (SELECT count(*) FROM page_links p
        WHERE p.from_page BETWEEN start_page AND end_page) AS rows
FROM slices
"""


def preview_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten link rows, as stored, for a person checking a load."""
    return edges_of(spark, data_dir).limit(10)
