"""Edge-table building blocks: cleaning, vertices and degrees.

Conventions used throughout the package:

* An *edge* is a link row that names a page at both ends.  Rows with a null
  end are not part of the graph; repeated rows and self-links are edges and
  count with their multiplicity.
* A *page* (vertex) is any id at either end of an edge.  An id seen only next
  to a null partner is not a page.

Degree counts are grouped aggregations, never windows: Spark combines them
map-side before the shuffle, so a page holding a large share of all links
(the home page, a link farm) costs one partial row per task instead of one
oversized group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import FROM, TO, both_ends
from linkrank.session import stored

# Per-source values of at most this many hot sources are ever broadcast.
MAX_HOT_SOURCES = 1_000_000
# A source is never treated as hot below this out-degree.
MIN_HOT_DEGREE = 100_000


def normalize_edges(edges: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Keep the two endpoint columns as ``id_type`` ids and drop rows with a null end.

    The null filter is applied to the stored columns before the cast, so it
    reaches the Parquet scan as pushed ``IsNotNull`` filters.
    """
    return edges.where(both_ends()).select(
        F.col(FROM).cast(id_type).alias(FROM), F.col(TO).cast(id_type).alias(TO)
    )


def filter_source_range(edges: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose source lies in ``start..end`` (both inclusive); null sources excluded."""
    return edges.where((F.col(FROM) >= F.lit(start)) & (F.col(FROM) <= F.lit(end)))


def union_edges(*parts: DataFrame) -> DataFrame:
    """Concatenate edge sets by column name, keeping every duplicate."""
    out = parts[0].select(FROM, TO)
    for part in parts[1:]:
        out = out.unionByName(part.select(FROM, TO))
    return out


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """One row per endpoint occurrence of the (already clean) edges: ``page_id``."""
    return edges.select(F.explode(F.array(F.col(FROM), F.col(TO))).alias("page_id"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of a row with both ends present."""
    return endpoint_ids(normalize_edges(edges)).distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: ``num_pages``, the number of distinct pages (0 for no edges)."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("num_pages"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``from_page, num_links``: edge rows leaving each page with at least one."""
    return (
        normalize_edges(edges)
        .groupBy(FROM)
        .agg(F.count(F.lit(1)).alias("num_links"))
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """``page_id, in_links``: edge rows entering each page with at least one."""
    return (
        normalize_edges(edges)
        .groupBy(F.col(TO).alias("page_id"))
        .agg(F.count(F.lit(1)).alias("in_links"))
    )


def page_degrees(edges: DataFrame) -> DataFrame:
    """``page_id, in_links, out_links`` for every page, zeros included.

    One aggregation over both endpoints of each edge, so pages without
    in-links or without out-links need no outer join.
    """
    ends = normalize_edges(edges).select(
        F.explode(
            F.array(
                F.struct(F.col(FROM).alias("page_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col(TO).alias("page_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.page_id").alias("page_id")).agg(
        F.sum("e.i").cast("bigint").alias("in_links"),
        F.sum("e.o").cast("bigint").alias("out_links"),
    )


def hot_threshold(rows: int, hot_degree: int | None = None, max_hot_sources: int = MAX_HOT_SOURCES) -> int:
    """Out-degree above which a source is *hot*.

    At least ``rows / max_hot_sources``, so at most ``max_hot_sources``
    sources can be hot whatever the data; ``hot_degree`` overrides it.
    """
    return hot_degree or max(MIN_HOT_DEGREE, math.ceil(rows / max_hot_sources))


def hot_sources(
    degrees: DataFrame, hot_degree: int | None = None, max_hot_sources: int = MAX_HOT_SOURCES
) -> DataFrame | None:
    """Sources (``from_page, num_links``) whose out-degree is above the hot threshold, or None.

    Costs one aggregation over the degree table (one row per source); the
    result is checked to hold at most ``max_hot_sources`` rows, so it may be
    broadcast.
    """
    stats = degrees.agg(F.sum("num_links").alias("rows"), F.max("num_links").alias("top")).first()
    threshold = hot_threshold(int(stats["rows"] or 0), hot_degree, max_hot_sources)
    if int(stats["top"] or 0) <= threshold:
        return None
    hot = degrees.where(F.col("num_links") > threshold)
    count = hot.count()
    if count > max_hot_sources:
        raise ValueError(f"{count} sources exceed out-degree {threshold}; raise hot_degree")
    return hot


def join_source_table(edges: DataFrame, per_source: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Inner join of edge rows with a table keyed by ``from_page``, safe against hot sources.

    Rows of hot sources meet a broadcast of just those sources' rows of
    ``per_source`` (bounded by the hot check) and stay where they are; the
    remaining rows join by a shuffle in which no source has more than the
    hot threshold of rows.
    """
    if hot is None:
        return edges.join(per_source, FROM)
    hot_ids = F.broadcast(hot.select(FROM))
    hot_values = per_source.join(hot_ids, FROM, "left_semi")
    hot_rows = edges.join(hot_ids, FROM, "left_semi").join(F.broadcast(hot_values), FROM)
    cold_rows = edges.join(hot_ids, FROM, "left_anti").join(per_source, FROM)
    return hot_rows.unionByName(cold_rows)


def edges_with_degree(edges: DataFrame, hot_degree: int | None = None) -> DataFrame:
    """Each edge row with ``num_links``, the out-link count of its source.

    A link farm's rows are not gathered into one join task: sources above
    the hot threshold get their degree through a bounded broadcast.  Degrees are
    counted once and stored, for the search for such sources and for the join.
    """
    clean = normalize_edges(edges)
    degrees = stored(out_degrees(edges), "degrees")
    hot = hot_sources(degrees, hot_degree)
    return join_source_table(clean, degrees, hot).select(FROM, TO, "num_links")


def link_multiplicity(edges: DataFrame) -> DataFrame:
    """``from_page, to_page, occurrences`` for every distinct edge."""
    return (
        normalize_edges(edges)
        .groupBy(FROM, TO)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def distinct_referrers(edges: DataFrame) -> DataFrame:
    """Per linked page: rows received and distinct pages linking to it.

    Two grouped aggregations instead of ``countDistinct``: first per
    (source, target) pair, then per target, both combined map-side.
    """
    pairs = link_multiplicity(edges)
    return pairs.groupBy(F.col(TO).alias("page_id")).agg(
        F.sum("occurrences").cast("bigint").alias("in_links"),
        F.count(F.lit(1)).alias("referring_pages"),
    )
