"""Health checks of an edge table: nulls, repeats, self-links, leaks and degree shapes.

Each check is a grouped aggregation (combined map-side before its shuffle)
or a filter; none collects rows to the driver.  Top-k lists use
``orderBy(...).limit(k)``, which Spark runs as a per-task top-k followed by
a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import FROM, TO, both_ends
from linkrank.operators.graph import link_multiplicity, normalize_edges, page_degrees

NULL_FROM = "null_from_page"
NULL_TO = "null_to_page"


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct proper links: both ends present, no self-link, each pair once."""
    return normalize_edges(edges).where(F.col(FROM) != F.col(TO)).distinct()


def duplicate_links(edges: DataFrame) -> DataFrame:
    """Pairs occurring in two or more edge rows, with ``occurrences``."""
    return link_multiplicity(edges).where(F.col("occurrences") >= 2)


def self_links(edges: DataFrame) -> DataFrame:
    """Pages linking to themselves: ``page_id, occurrences``."""
    return (
        edges.where(F.col(FROM) == F.col(TO))
        .groupBy(F.col(FROM).alias("page_id"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def dangling_pages(edges: DataFrame) -> DataFrame:
    """Pages that receive links but send none: ``page_id, in_links``."""
    return (
        page_degrees(edges)
        .where(F.col("out_links") == 0)
        .select("page_id", "in_links")
    )


def pages_without_inlinks(edges: DataFrame) -> DataFrame:
    """Pages that send links but receive none: ``page_id, out_links``."""
    return (
        page_degrees(edges)
        .where(F.col("in_links") == 0)
        .select("page_id", "out_links")
    )


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """``in_links, num_pages``: pages per in-link count, zero included."""
    return page_degrees(edges).groupBy("in_links").agg(F.count(F.lit(1)).alias("num_pages"))


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """``out_links, num_pages``: pages per out-link count, zero included."""
    return page_degrees(edges).groupBy("out_links").agg(F.count(F.lit(1)).alias("num_pages"))


def top_by(df: DataFrame, value: str, k: int = 20, key: str = "page_id") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by smaller ``key``, in that order."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def top_in_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    degrees = (
        normalize_edges(edges)
        .groupBy(F.col(TO).alias("page_id"))
        .agg(F.count(F.lit(1)).alias("in_links"))
    )
    return top_by(degrees, "in_links", k)


def top_out_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    degrees = (
        normalize_edges(edges)
        .groupBy(F.col(FROM).alias("page_id"))
        .agg(F.count(F.lit(1)).alias("out_links"))
    )
    return top_by(degrees, "out_links", k)


def quarantine_reason() -> F.Column:
    return F.when(F.col(FROM).isNull(), F.lit(NULL_FROM)).otherwise(F.lit(NULL_TO))


def split_bad_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: rows with both ends, and rows with a null end plus a reason."""
    clean = edges.where(both_ends()).select(FROM, TO)
    bad = edges.where(~both_ends()).select(FROM, TO, quarantine_reason().alias("reason"))
    return clean, bad


def edge_quality_profile(edges: DataFrame) -> DataFrame:
    """One-row health profile of an edge table.

    Three aggregations, each one pass: raw row and null counts; the number of
    distinct edges; per-page degree totals.  Their one-row results are joined
    on a constant key.
    """
    raw = edges.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col(FROM).isNull(), 1)).alias("null_from"),
        F.count(F.when(F.col(TO).isNull(), 1)).alias("null_to"),
        F.count(F.when(both_ends() & (F.col(FROM) == F.col(TO)), 1)).alias("self_links"),
        F.count(F.when(both_ends(), 1)).alias("valid_rows"),
    ).withColumn("k", F.lit(0))
    distinct_pairs = (
        link_multiplicity(edges)
        .agg(F.count(F.lit(1)).alias("distinct_pairs"))
        .withColumn("k", F.lit(0))
    )
    pages = (
        page_degrees(edges)
        .agg(
            F.count(F.lit(1)).alias("num_pages"),
            F.count(F.when(F.col("out_links") == 0, 1)).alias("dangling_pages"),
            F.count(F.when(F.col("in_links") == 0, 1)).alias("no_inlink_pages"),
            F.coalesce(F.max("in_links"), F.lit(0)).alias("max_in_degree"),
        )
        .withColumn("k", F.lit(0))
    )
    return (
        raw.join(distinct_pairs, "k")
        .join(pages, "k")
        .select(
            "total_rows",
            "null_from",
            "null_to",
            "self_links",
            (F.col("valid_rows") - F.col("distinct_pairs")).alias("duplicate_rows"),
            "num_pages",
            "dangling_pages",
            "no_inlink_pages",
            F.col("max_in_degree").cast("bigint").alias("max_in_degree"),
        )
    )
