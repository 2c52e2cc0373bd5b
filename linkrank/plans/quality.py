"""Edge-table health jobs: profile, repeats, self-links, clean set and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import operators as ops
from linkrank import sources as src
from linkrank.plans.degrees import _DEGREES
from linkrank.plans.edges import edges_of
from linkrank.session import scratch_path


def edge_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health profile: nulls, self-links, repeats, pages, leaks, largest in-degree."""
    return ops.edge_quality_profile(edges_of(spark, data_dir))


EDGE_QUALITY_PROFILE_SQL = (
    _DEGREES
    + """
, raw AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE from_page IS NULL) AS null_from,
         count(*) FILTER (WHERE to_page IS NULL) AS null_to,
         count(*) FILTER (WHERE from_page = to_page) AS self_links,
         count(*) FILTER (WHERE from_page IS NOT NULL AND to_page IS NOT NULL) AS valid_rows
  FROM page_links
), pairs AS (SELECT count(*) AS n FROM (SELECT DISTINCT from_page, to_page FROM e))
SELECT total_rows, null_from, null_to, self_links,
       valid_rows - (SELECT n FROM pairs) AS duplicate_rows,
       (SELECT count(*) FROM deg) AS num_pages,
       (SELECT count(*) FROM deg WHERE out_links = 0) AS dangling_pages,
       (SELECT count(*) FROM deg WHERE in_links = 0) AS no_inlink_pages,
       (SELECT coalesce(max(in_links), 0) FROM deg) AS max_in_degree
FROM raw
"""
)


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links occurring more than once, with how often."""
    return ops.duplicate_links(edges_of(spark, data_dir))


DUPLICATE_LINKS_SQL = """
SELECT from_page, to_page, count(*) AS occurrences FROM page_links
WHERE from_page IS NOT NULL AND to_page IS NOT NULL
GROUP BY from_page, to_page HAVING count(*) >= 2
"""


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link to themselves, with how many such rows."""
    return ops.self_links(edges_of(spark, data_dir))


SELF_LINKS_SQL = """
SELECT from_page AS page_id, count(*) AS occurrences FROM page_links
WHERE from_page = to_page GROUP BY from_page
"""


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct proper links: no null end, no self-link, each pair once."""
    return ops.clean_edges(edges_of(spark, data_dir))


CLEAN_EDGES_SQL = """
SELECT DISTINCT from_page, to_page FROM page_links
WHERE from_page IS NOT NULL AND to_page IS NOT NULL AND from_page <> to_page
"""


def quarantine_edges_job(
    spark: SparkSession, source: str, clean_target: str, quarantine_target: str
) -> tuple[src.WriteResult, src.WriteResult]:
    """Write rankable rows and null-ended rows (with a reason) to two tables.

    Fails if the two written counts do not add up to the source row count.
    """
    edges = src.read_edges(spark, source)
    clean, bad = ops.split_bad_edges(edges)
    total = edges.count()
    clean_res = src.replace_table(clean, clean_target, sources=(source,))
    bad_res = src.replace_table(bad, quarantine_target, sources=(source,))
    if clean_res.rows_written + bad_res.rows_written != total:
        raise src.WriteCheckError(
            f"clean {clean_res.rows_written} + quarantined {bad_res.rows_written} != input {total}"
        )
    return clean_res, bad_res


def quarantine_bad_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written by ``quarantine_edges_job``, read back."""
    source = src.table_path(data_dir, src.EDGE_TABLE)
    _, bad = quarantine_edges_job(
        spark, source, scratch_path(spark, "clean_edges"), scratch_path(spark, "quarantine")
    )
    return src.read_back(spark, bad)


QUARANTINE_BAD_EDGES_SQL = """
SELECT from_page, to_page,
       CASE WHEN from_page IS NULL THEN 'null_from_page' ELSE 'null_to_page' END AS reason
FROM page_links WHERE from_page IS NULL OR to_page IS NULL
"""
