"""Key-range reads of an edge table.

A database is read by inclusive ranges of ``from_page``: they become the
``predicates`` of ``DataFrameReader.jdbc``, one query per partition.  Files need no
ranges, since Spark splits one scan of them by size.

Only the table profile (two ids and a count) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import FROM, TO
from linkrank.sources.tables import EmptySourceError, edge_stats, read_edges

# Shape of the default slicing: at most ten slices, each at least 100 ids wide.
DEFAULT_MAX_SLICES = 10
MIN_IDS_PER_SLICE = 100


@dataclass(frozen=True)
class SourceSlice:
    slice_no: int
    start_page: int
    end_page: int


def slice_bounds(
    lo: int, hi: int, num_slices: int | None = None
) -> list[SourceSlice]:
    """Inclusive ``from_page`` ranges covering ``lo..hi`` exactly once.

    Without ``num_slices`` the count is ``max(1, min(10, span // 100))``.  All
    slices have width ``span // n`` except the last, which ends at ``hi``.
    """
    if hi < lo:
        raise ValueError("upper bound below lower bound")
    span = hi - lo + 1
    if num_slices is None:
        n = max(1, min(DEFAULT_MAX_SLICES, span // MIN_IDS_PER_SLICE))
    else:
        if num_slices < 1:
            raise ValueError("num_slices must be at least 1")
        n = min(num_slices, span)
    width = max(1, span // n)
    out = []
    for i in range(n):
        start = lo + i * width
        end = hi if i == n - 1 else start + width - 1
        out.append(SourceSlice(i + 1, start, end))
    return out


def source_bounds(edges: DataFrame) -> tuple[int, int, int]:
    """``(min_page, max_page, total_rows)`` of the source column; empty is an error."""
    row = edge_stats(edges).first()
    if row["total_rows"] == 0:
        raise EmptySourceError("edge table has no rows")
    if row["min_page"] is None:
        raise EmptySourceError("edge table has no row with a source page")
    return int(row["min_page"]), int(row["max_page"]), int(row["total_rows"])


def read_edges_ranged(
    spark: SparkSession,
    path: str,
    num_slices: int | None = DEFAULT_MAX_SLICES,
    *,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Read every row with a non-null source exactly once, in parallel.

    The bounds are the table's own smallest and largest source id.  Files are read between them
    in one scan, which Spark splits by size.  With ``jdbc_url`` the table is read over JDBC with
    one predicate for each range of ids between the bounds.  A table without rows is an error.
    """
    if jdbc_url is not None:
        # The profile runs inside the database; only one row comes back.
        profile = (
            f"(SELECT MIN({FROM}) AS min_page, MAX({FROM}) AS max_page, "
            f"COUNT(*) AS total_rows FROM {jdbc_table}) profile"
        )
        row = spark.read.jdbc(jdbc_url, profile, properties=jdbc_properties or {}).first()
        if not row["total_rows"] or row["min_page"] is None:
            raise EmptySourceError(f"{jdbc_table} has no row with a source page")
        lo, hi = int(row["min_page"]), int(row["max_page"])
        predicates = [
            f"{FROM} >= {s.start_page} AND {FROM} <= {s.end_page}"
            for s in slice_bounds(lo, hi, num_slices)
        ]
        df = spark.read.jdbc(
            jdbc_url, jdbc_table, predicates=predicates, properties=jdbc_properties or {}
        )
        return df.select(F.col(FROM).cast("bigint"), F.col(TO).cast("bigint"))

    if num_slices is not None and num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    edges = read_edges(spark, path)
    bounds = edge_stats(edges).first()
    if not bounds["total_rows"]:
        raise EmptySourceError(f"edge table {path} has no rows")
    # Without any source, both bounds are null and no row lies between them.
    return edges.where(F.col(FROM).between(bounds["min_page"], bounds["max_page"]))


def source_slices(spark: SparkSession, edges: DataFrame, num_slices: int | None = None) -> DataFrame:
    """The ranges a ranged read uses, with the number of rows falling in each.

    One pass over the edges assigns each row its slice by arithmetic (no join
    against the ranges), then the per-slice counts are joined to the full
    slice list so empty slices still appear.
    """
    lo, hi, _ = source_bounds(edges)
    slices = slice_bounds(lo, hi, num_slices)
    n = len(slices)
    width = slices[0].end_page - slices[0].start_page + 1 if n > 1 else hi - lo + 1
    slice_no = F.least(
        F.lit(n).cast("bigint"), F.expr(f"({FROM} - ({lo})) div {width}") + F.lit(1)
    ).cast("int")
    counts = (
        edges.where(F.col(FROM).isNotNull())
        .select(slice_no.alias("slice_no"))
        .groupBy("slice_no")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    bounds = spark.createDataFrame(
        [(s.slice_no, s.start_page, s.end_page) for s in slices],
        "slice_no INT, start_page BIGINT, end_page BIGINT",
    )
    return (
        bounds.join(F.broadcast(counts), "slice_no", "left")
        .select(
            "slice_no",
            "start_page",
            "end_page",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )
