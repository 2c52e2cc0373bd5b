"""Approximate reports (``(spark, data_dir)`` jobs) for very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import sketches
from linkrank.operators.reports import top_pages
from linkrank.plans.edges import edges_of
from linkrank.plans.feed import feed_of
from linkrank.plans.ranking import ranks_of

SAMPLED_TOP = 20


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct pages, one pass (HyperLogLog++)."""
    return sketches.approx_vertex_count(edges_of(spark, data_dir))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct links, one pass (HyperLogLog++)."""
    return sketches.approx_distinct_links(edges_of(spark, data_dir))


def approx_feed_daily_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct links reported by the feed per arrival day."""
    return sketches.approx_daily_distinct_links(feed_of(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of the saved ranks."""
    return sketches.approx_rank_quantiles(ranks_of(spark, data_dir))


def approx_top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least 0.1% of all edge rows (Misra-Gries, error below 0.025%)."""
    return sketches.heavy_in_degree(edges_of(spark, data_dir), min_share=0.001)


def approx_pagerank_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 top pages of PageRank over a quarter of the distinct links."""
    ranks = sketches.approx_pagerank_sampled(edges_of(spark, data_dir))
    return top_pages(ranks.withColumnRenamed("rank_estimate", "rank"), SAMPLED_TOP).withColumnRenamed(
        "rank", "rank_estimate"
    )
