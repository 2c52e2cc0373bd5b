"""Streaming feed jobs run over a folder of tables (``(spark, data_dir)``).

Each function streams ``link_feed`` from ``data_dir`` to the end with an
``availableNow`` trigger, into fresh tables and checkpoints under the
session's shared folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import sources as src
from linkrank.functions import DAMPING, ITERATIONS
from linkrank.plans.feed import FEED_MERGE_INTO_LINKS_SQL
from linkrank.plans.ranking import pagerank_sql
from linkrank.session import scratch_path
from linkrank.streaming import feed_streams as fs


def _feed(data_dir: str) -> str:
    return src.table_path(data_dir, src.FEED_TABLE)


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated observations table, one row per valid ``feed_id``."""
    observations = scratch_path(spark, "observations")
    fs.ingest_feed(
        spark, _feed(data_dir), observations, scratch_path(spark, "quarantine"),
        scratch_path(spark, "ingest-checkpoint"),
    )
    return fs.read_batches(spark, observations)


FEED_INGEST_STREAM_SQL = """
SELECT DISTINCT feed_id, from_page, to_page, seen_at, received_at FROM link_feed
WHERE from_page IS NOT NULL AND to_page IS NOT NULL AND seen_at IS NOT NULL
"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations the ingest refused, each once, with the reason: ``feed_id, reason``."""
    quarantine = scratch_path(spark, "quarantine")
    fs.ingest_feed(
        spark, _feed(data_dir), scratch_path(spark, "observations"), quarantine,
        scratch_path(spark, "ingest-checkpoint"),
    )
    return fs.read_batches(spark, quarantine, fs.QUARANTINE_SCHEMA).select("feed_id", "reason")


FEED_QUARANTINE_SQL = """
SELECT DISTINCT feed_id, CASE WHEN from_page IS NULL THEN 'null_from_page'
    WHEN to_page IS NULL THEN 'null_to_page' ELSE 'null_seen_at' END AS reason
FROM link_feed WHERE from_page IS NULL OR to_page IS NULL OR seen_at IS NULL
"""


def feed_in_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running observation count per target page, as of the end of the feed."""
    table = scratch_path(spark, "feed_in_degree")
    fs.track_in_degree(spark, _feed(data_dir), table, scratch_path(spark, "in-degree-checkpoint"))
    return fs.current_in_degree(spark, table)


FEED_IN_DEGREE_STREAM_SQL = """
SELECT to_page AS page_id, count(DISTINCT feed_id) AS observations FROM link_feed
WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY to_page
"""


def feed_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting and observation count of every reported link."""
    table = scratch_path(spark, "link_state")
    fs.track_link_state(spark, _feed(data_dir), table, scratch_path(spark, "link-state-checkpoint"))
    return fs.current_link_state(spark, table)


FEED_LINK_STATE_SQL = """
WITH o AS (SELECT DISTINCT feed_id, from_page, to_page, seen_at FROM link_feed
           WHERE from_page IS NOT NULL AND to_page IS NOT NULL)
SELECT from_page, to_page, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS observations
FROM o GROUP BY from_page, to_page
"""


def feed_hourly_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and distinct links per hour of event time, 6-hour lateness limit."""
    table = scratch_path(spark, "hourly_counts")
    fs.count_hourly_links(spark, _feed(data_dir), table, scratch_path(spark, "hourly-checkpoint"))
    return fs.hourly_counts(spark, table, ended=True)


FEED_HOURLY_LINK_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT feed_id, from_page, to_page, seen_at, received_at FROM link_feed
           WHERE from_page IS NOT NULL AND to_page IS NOT NULL AND seen_at IS NOT NULL
             AND epoch_us(received_at) - epoch_us(seen_at) <= 21600000000)
SELECT time_bucket(INTERVAL 1 HOUR, seen_at) AS window_start, count(*) AS observations,
       count(DISTINCT (from_page, to_page)) AS distinct_links
FROM o GROUP BY 1
"""


def feed_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the link table with the feed's new links merged in."""
    ranks = scratch_path(spark, "ranks")
    fs.refresh_ranks(
        spark, src.table_path(data_dir, src.EDGE_TABLE), _feed(data_dir),
        scratch_path(spark, "added_links"), ranks, scratch_path(spark, "refresh-checkpoint"),
    )
    return spark.read.parquet(ranks)


FEED_RANK_REFRESH_SQL = pagerank_sql(ITERATIONS, DAMPING, edges_sql=FEED_MERGE_INTO_LINKS_SQL)


def feed_intermediate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks published after each micro-batch: ``batch_id, page_id, rank``."""
    ranks = scratch_path(spark, "ranks_by_batch")
    fs.refresh_ranks(
        spark, src.table_path(data_dir, src.EDGE_TABLE), _feed(data_dir),
        scratch_path(spark, "added_links"), ranks, scratch_path(spark, "intermediate-checkpoint"),
        keep_every_batch=True,
    )
    return spark.read.parquet(ranks).select(fs.BATCH_COLUMN, "page_id", "rank")
