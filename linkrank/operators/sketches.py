"""One-pass estimates for link tables too large to count exactly.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), a
  mergeable sketch per task; relative standard deviation 1% by default.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries
  merged across tasks), with rank error at most ``n / accuracy``.
* Heavy in-degree pages use Misra-Gries summaries: each task keeps at most
  ``counters`` candidate pages (``mapInPandas`` over Arrow batches), the
  per-task summaries are summed with a grouped aggregation.  Every estimate
  is below the true count by at most ``m / (counters + 1)`` for ``m`` rows.
* Sampled PageRank ranks a hash-chosen share of the distinct links.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import DAMPING, FROM, ITERATIONS, TO, both_ends, utc_day
from linkrank.operators.graph import endpoint_ids, normalize_edges
from linkrank.operators.ranking import prepare_graph, run_rounds

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_COUNTERS = 4_000


def approx_vertex_count(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``num_pages_estimate``: distinct ids at either end of edge rows."""
    return endpoint_ids(normalize_edges(edges)).agg(
        F.approx_count_distinct("page_id", rsd).cast("bigint").alias("num_pages_estimate")
    )


def approx_distinct_links(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``distinct_links_estimate``: distinct (from, to) pairs among edge rows."""
    return normalize_edges(edges).agg(
        F.approx_count_distinct(F.struct(FROM, TO), rsd).cast("bigint").alias("distinct_links_estimate")
    )


def approx_daily_distinct_links(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC arrival day: estimated distinct (from, to) pairs reported that day."""
    return (
        feed.where(both_ends())
        .withColumn("day", utc_day(F.col("received_at")))
        .groupBy("day")
        .agg(F.approx_count_distinct(F.struct(FROM, TO), rsd).cast("bigint").alias("distinct_links_estimate"))
    )


def approx_rank_quantiles(
    ranks: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``quantile, rank_at`` for each probability, from one mergeable summary."""
    probs = [float(p) for p in probabilities]
    values = ranks.agg(F.percentile_approx("rank", probs, accuracy).alias("v"))
    pairs = F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("v").alias("rank_at")
    )
    return values.select(F.explode(pairs).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.rank_at").alias("rank_at")
    )


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["page_id"].value_counts()
            kept = kept.add(counts, fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept - cut
                kept = kept[kept > 0]
        yield pd.DataFrame({"page_id": kept.index.astype("int64"), "est": kept.values.astype("int64")})

    return summarise


def heavy_in_degree(
    edges: DataFrame, min_share: float = 0.001, counters: int = HEAVY_COUNTERS
) -> DataFrame:
    """Pages receiving about ``min_share`` of all edge rows or more, with estimates.

    With ``m`` edge rows and error bound ``e = m / (counters + 1)``, a page
    is reported when its estimate reaches ``min_share * m - e``: every page
    at or above the share is reported, and none below ``min_share * m - 2e``.
    """
    targets = normalize_edges(edges).select(F.col(TO).alias("page_id"))
    m = targets.count()
    bound = m / (counters + 1)
    summaries = targets.mapInPandas(_misra_gries(counters), "page_id BIGINT, est BIGINT")
    return (
        summaries.groupBy("page_id")
        .agg(F.sum("est").cast("bigint").alias("in_links_estimate"))
        .where(F.col("in_links_estimate") >= F.lit(min_share * m - bound))
    )


def sample_links(edges: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Edge rows of a hash-chosen ``fraction`` of the distinct links (all copies of each)."""
    buckets = 1_000_000
    pick = F.pmod(F.xxhash64(F.col(FROM), F.col(TO), F.lit(seed)), F.lit(buckets)) < F.lit(
        int(fraction * buckets)
    )
    return normalize_edges(edges).where(pick)


def approx_pagerank_sampled(
    edges: DataFrame,
    fraction: float = 0.25,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    seed: int = 42,
) -> DataFrame:
    """PageRank estimated by propagating rank along a sample of the links.

    Out-degrees and the page set come from one cheap aggregation over all
    rows; only a hash-chosen ``fraction`` of the links is then joined in each
    round, with every contribution scaled by ``1 / fraction`` (Horvitz-
    Thompson), so each round's expected inflow equals the full-graph inflow
    for the same ranks.  Returns ``page_id, rank_estimate`` for every page.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    clean = normalize_edges(edges)
    degrees = clean.groupBy(FROM).agg(F.count(F.lit(1)).alias("num_links"))
    graph = prepare_graph(
        sample_links(edges, fraction, seed), out_degrees=degrees, pages=endpoint_ids(clean).distinct()
    )
    try:
        ranks = run_rounds(graph, num_iterations, damping, inflow_scale=1.0 / fraction)
    finally:
        graph.release()
    return ranks.select("page_id", F.col("rank").alias("rank_estimate"))
