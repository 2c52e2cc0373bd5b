"""Readers for the link-graph tables.

Every reader returns a lazy DataFrame with only the columns a job needs, so
Spark prunes the Parquet read to those columns and pushes filters into the
scan.  Nothing is collected: the only values that reach the driver are the
scalars of an emptiness check or of the table profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import FROM, TO

EDGE_TABLE = "page_links"
RANK_TABLE = "saved_ranks"
FEED_TABLE = "link_feed"
SPEC_TABLE = "gen_specs"

EDGE_SCHEMA = "from_page BIGINT, to_page BIGINT"
RANK_SCHEMA = "page_id BIGINT, rank DOUBLE"
FEED_SCHEMA = (
    "feed_id BIGINT, from_page BIGINT, to_page BIGINT, seen_at TIMESTAMP, received_at TIMESTAMP"
)
SPEC_SCHEMA = "spec_id BIGINT, num_pages INT, min_links INT, max_links INT, seed BIGINT"


class EmptySourceError(ValueError):
    """Raised when a job is pointed at an edge table without rows."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """The two endpoint columns of an edge table, as stored (64-bit ids, nulls kept)."""
    return spark.read.parquet(path).select(
        F.col(FROM).cast("bigint").alias(FROM), F.col(TO).cast("bigint").alias(TO)
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("rank").cast("double").alias("rank")
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "feed_id", FROM, TO, "seen_at", "received_at"
    )


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("spec_id").cast("bigint").alias("spec_id"),
        F.col("num_pages").cast("int").alias("num_pages"),
        F.col("min_links").cast("int").alias("min_links"),
        F.col("max_links").cast("int").alias("max_links"),
        F.col("seed").cast("bigint").alias("seed"),
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptySourceError`` when it has no rows.

    ``isEmpty`` stops at the first row found, so the check costs one small task.
    """
    if df.isEmpty():
        raise EmptySourceError(f"{what} has no rows")
    return df


def scan_edges(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the edge table as stored; an empty table is an error."""
    return require_rows(read_edges(spark, path), f"edge table {path}")


def edge_stats(edges: DataFrame) -> DataFrame:
    """One row: smallest and largest non-null source id and the total row count."""
    return edges.agg(
        F.min(FROM).alias("min_page"),
        F.max(FROM).alias("max_page"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (nulls and repeats counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
