"""How rank relates to in-links: correlation, a log-linear fit and predictions.

All statistics are single-pass aggregates (``corr``, ``regr_*``) that Spark
computes as mergeable partial states, so they scale with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import DAMPING, floor_rank
from linkrank.operators.graph import in_degrees, vertices
from linkrank.operators.positions import average_positions
from linkrank.operators.reports import saved_in_links


def rank_inlink_correlation(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """``num_pages, pearson, spearman`` of rank against in-link rows over ranked pages.

    Spearman is the Pearson correlation of average positions (ties share the
    mean position), computed with distributed positions.  A correlation is null
    where one side does not vary.
    """
    joined = saved_in_links(ranks, edges)
    with_x = average_positions(joined, "rank", "page_id", "rank_pos")
    with_xy = average_positions(with_x, "in_links", "page_id", "link_pos")

    def correlation(x: str, y: str):
        x, y = f"cast({x} as double)", f"cast({y} as double)"
        return F.expr(f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))")

    return with_xy.agg(
        F.count(F.lit(1)).alias("num_pages"),
        correlation("rank", "in_links").alias("pearson"),
        correlation("rank_pos", "link_pos").alias("spearman"),
    )


def fit_rank_model(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Least squares of rank on ``ln(1 + in_links)``: ``intercept, slope, r2, num_pages``."""
    x = F.log1p(F.col("in_links").cast("double"))
    y = F.col("rank")
    joined = saved_in_links(ranks, edges)
    return joined.agg(
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
        F.count(F.lit(1)).alias("num_pages"),
    )


def predict_missing_ranks(
    ranks: DataFrame, edges: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Estimated rank for graph pages without a saved rank.

    ``predicted_rank = max(1 - d, intercept + slope * ln(1 + in_links))`` with
    the line fitted on the ranked pages; the two coefficients are the only
    values passed through the driver.
    """
    fit = fit_rank_model(ranks, edges).first()
    a = fit["intercept"] if fit["intercept"] is not None else 0.0
    b = fit["slope"] if fit["slope"] is not None else 0.0
    missing = vertices(edges).join(ranks.select("page_id"), "page_id", "left_anti")
    return (
        missing.join(in_degrees(edges), "page_id", "left")
        .select("page_id", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"))
        .withColumn(
            "predicted_rank",
            F.greatest(
                F.lit(floor_rank(damping)),
                F.lit(float(a)) + F.lit(float(b)) * F.log1p(F.col("in_links").cast("double")),
            ),
        )
    )
