"""Reports over a ranks table (``page_id, rank``) and its edge table.

Ordering rule used by every ranked list: rank descending, then page_id
ascending, so ties are always resolved the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import DAMPING, FROM, TO, floor_rank
from linkrank.operators.graph import in_degrees, normalize_edges, out_degrees, vertices
from linkrank.operators.positions import with_positions
from linkrank.session import stored

TOP_K = 20
REFERRERS = 10
SHARE_CUTS = (1, 10, 100, 1000)


def by_rank():
    return [F.col("rank").desc(), F.col("page_id").asc()]


def top_pages(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-ranked rows (top-k per task, then a k-row merge)."""
    return ranks.select("page_id", "rank").orderBy(*by_rank()).limit(k)


def leaderboard(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` with a 1-based ``position``; numbered after the limit, so k rows at most."""
    return top_pages(ranks, k).select(
        F.row_number().over(Window.orderBy(*by_rank())).cast("int").alias("position"),
        "page_id",
        "rank",
    )


def sorted_ranks(ranks: DataFrame) -> DataFrame:
    """All ranks in descending order (a range-partitioned distributed sort)."""
    return ranks.select("page_id", "rank").orderBy(*by_rank())


def rank_summary(ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Count, total, extremes, mean and pages exactly at the floor ``1 - d``."""
    return ranks.agg(
        F.count(F.lit(1)).alias("num_pages"),
        F.sum("rank").alias("total_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        (F.sum("rank") / F.count(F.lit(1))).alias("mean_rank"),
        F.count(F.when(F.col("rank") == F.lit(floor_rank(damping)), 1)).alias("floor_pages"),
    )


def rank_share_top(ranks: DataFrame, cuts=SHARE_CUTS) -> DataFrame:
    """Rank held by the top ``k`` pages and its share of all rank, for each cut ``k``.

    Only the largest cut's rows are ever ordered (a bounded top-k); the total
    is a separate global sum.
    """
    biggest = max(cuts)
    top = top_pages(ranks, biggest).withColumn(
        "pos", F.row_number().over(Window.orderBy(*by_rank()))
    )
    sums = top.agg(
        *[F.sum(F.when(F.col("pos") <= k, F.col("rank"))).alias(f"s{k}") for k in cuts]
    ).withColumn("k", F.lit(0))
    total = ranks.agg(F.sum("rank").alias("total")).withColumn("k", F.lit(0))
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("top_k"), F.coalesce(F.col(f"s{k}"), F.lit(0.0)).alias("rank_in_top"))
                for k in cuts
            ]
        )
    )
    return (
        sums.join(total, "k")
        .select(stacked.alias("c"), "total")
        .select(
            F.col("c.top_k").cast("int").alias("top_k"),
            F.col("c.rank_in_top").alias("rank_in_top"),
            (F.col("c.rank_in_top") / F.col("total")).alias("share"),
        )
    )


def rank_deciles(ranks: DataFrame, parts: int = 10) -> DataFrame:
    """Exact nearest-rank quantiles: for q in 1..parts, the smallest rank with at
    least ``ceil(q * n / parts)`` ranks at or below it.

    Uses distributed positions (see ``operators.positions``); only the row
    count and ``parts`` target positions pass through the driver.
    """
    placed = with_positions(ranks, [F.col("rank").asc(), F.col("page_id").asc()])
    n = placed.count()
    spark = ranks.sparkSession
    targets = spark.createDataFrame(
        [(q, (q * n + parts - 1) // parts) for q in range(1, parts + 1)] if n else [],
        "decile INT, pos BIGINT",
    )
    return (
        placed.join(F.broadcast(targets), "pos")
        .select("decile", F.col("rank").alias("rank_at"))
    )


def saved_in_links(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Each ranked page with ``in_links``: edge rows into it, 0 when none."""
    return ranks.join(in_degrees(edges), "page_id", "left").select(
        "page_id", "rank", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")
    )


def rank_vs_inlinks(ranks: DataFrame, edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` ranked pages with ``incoming_links``.

    In-links are counted only for those k pages: the edge rows are filtered
    against a broadcast of k ids before aggregating.
    """
    top = top_pages(ranks, k)
    counted = (
        edges.where(F.col("from_page").isNotNull())
        .join(F.broadcast(top.select(F.col("page_id").alias("to_page"))), "to_page", "left_semi")
        .groupBy(F.col("to_page").alias("page_id"))
        .agg(F.count(F.lit(1)).alias("incoming_links"))
    )
    return (
        top.join(F.broadcast(counted), "page_id", "left")
        .select(
            "page_id",
            "rank",
            F.coalesce("incoming_links", F.lit(0)).cast("bigint").alias("incoming_links"),
        )
        .orderBy(*by_rank())
    )


def top_page_referrers(ranks: DataFrame, edges: DataFrame, k: int = TOP_K, referrers: int = REFERRERS) -> DataFrame:
    """For each of the top ``k`` pages, the pages that pass it the most rank.

    Returns ``page_id, from_page, links, contribution, share`` for at most ``referrers`` a page,
    ties by lower ``from_page``.  ``share`` is the part of what all referrers with a rank pass on.

    Links are counted for the ``k`` pages only.  Every task keeps the best referrers of a page
    before they meet, so a home page that everything links to stays spread over the tasks.
    """
    top = top_pages(ranks, k).select(F.col("page_id").alias(TO))
    links = normalize_edges(edges).join(F.broadcast(top), TO, "left_semi").groupBy(FROM, TO).agg(F.count(F.lit(1)).alias("links"))
    sources = out_degrees(edges).join(ranks.select(F.col("page_id").alias(FROM), "rank"), FROM)
    passed = stored(
        links.join(sources, FROM).select(
            F.col(TO).alias("page_id"), FROM, "links", (F.col("links") * F.col("rank") / F.col("num_links")).alias("contribution")
        ),
        "referrers",
    )
    totals = passed.groupBy("page_id").agg(F.sum("contribution").alias("total"))
    best = Window.partitionBy("page_id").orderBy(F.col("contribution").desc(), F.col(FROM))
    leading = passed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= referrers)
    share = F.when(F.col("total") != 0, F.col("contribution") / F.col("total")).alias("share")
    # One total for each of the k pages.
    return leading.join(F.broadcast(totals), "page_id").select("page_id", FROM, "links", "contribution", share)


def avg_rank_by_inlinks(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Per in-link count (0 included): mean rank and number of ranked pages, ascending."""
    return (
        saved_in_links(ranks, edges)
        .groupBy(F.col("in_links").alias("link_count"))
        .agg(F.avg("rank").alias("avg_rank"), F.count(F.lit(1)).alias("num_pages"))
        .orderBy("link_count")
    )


def rank_coverage_gaps(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages in exactly one of graph and ranks: 'unranked' (graph only) or 'stale' (ranks only)."""
    graph = vertices(edges).select("page_id", F.lit(True).alias("in_graph"))
    saved = ranks.select("page_id", F.lit(True).alias("in_saved"))
    return (
        graph.join(saved, "page_id", "full_outer")
        .where(F.col("in_graph").isNull() | F.col("in_saved").isNull())
        .select(
            "page_id",
            F.when(F.col("in_saved").isNull(), F.lit("unranked")).otherwise(F.lit("stale")).alias("status"),
        )
    )


def rank_delta(new_ranks: DataFrame, old_ranks: DataFrame) -> DataFrame:
    """Per page in either table: ``old_rank, new_rank`` and ``change = new - old``."""
    old = old_ranks.select("page_id", F.col("rank").alias("old_rank"))
    new = new_ranks.select("page_id", F.col("rank").alias("new_rank"))
    return old.join(new, "page_id", "full_outer").select(
        "page_id", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change")
    )


def rank_movers(delta: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` pages whose rank changed most in either direction (pages in both tables).

    Ordered by absolute change descending, then page id; a bounded top-k.
    """
    return (
        delta.where(F.col("change").isNotNull())
        .select("page_id", "old_rank", "new_rank", "change")
        .orderBy(F.abs(F.col("change")).desc(), F.col("page_id").asc())
        .limit(k)
    )
