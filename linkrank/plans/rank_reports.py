"""Reports over the saved ranks table and how it relates to the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import operators as ops
from linkrank.plans.edges import edges_of
from linkrank.plans.ranking import ranks_of

_IN_LINKS = """
WITH i AS (SELECT to_page AS page_id, count(*) AS n FROM page_links
           WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY to_page),
s AS (SELECT r.page_id, r.rank, coalesce(i.n, 0) AS in_links
      FROM saved_ranks r LEFT JOIN i USING (page_id))
"""


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest saved ranks, ties by lower page id."""
    return ops.top_pages(ranks_of(spark, data_dir))


TOP_PAGES_SQL = "SELECT page_id, rank FROM saved_ranks ORDER BY rank DESC, page_id LIMIT 20"


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest saved ranks with their 1-based position."""
    return ops.leaderboard(ranks_of(spark, data_dir))


LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page_id) AS INTEGER) AS position, page_id, rank
FROM saved_ranks ORDER BY rank DESC, page_id LIMIT 20
"""


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved ranks, highest first (the order is part of the result)."""
    return ops.sorted_ranks(ranks_of(spark, data_dir))


SORTED_RANKS_SQL = "SELECT page_id, rank FROM saved_ranks ORDER BY rank DESC, page_id"


def rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, extremes, mean and floor-rank pages of the saved ranks."""
    return ops.rank_summary(ranks_of(spark, data_dir))


RANK_SUMMARY_SQL = """
SELECT count(*) AS num_pages, sum(rank) AS total_rank, min(rank) AS min_rank, max(rank) AS max_rank,
       sum(rank) / count(*) AS mean_rank,
       count(*) FILTER (WHERE rank = 1 - 0.85::DOUBLE) AS floor_pages
FROM saved_ranks
"""


def rank_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank deciles of the saved ranks."""
    return ops.rank_deciles(ranks_of(spark, data_dir))


RANK_DECILES_SQL = """
WITH o AS (SELECT rank, row_number() OVER (ORDER BY rank, page_id) AS pos FROM saved_ranks),
n AS (SELECT count(*) AS n FROM saved_ranks)
SELECT CAST(q AS INTEGER) AS decile, o.rank AS rank_at
FROM range(1, 11) t(q), n, o
WHERE o.pos = (q * n.n + 9) // 10
"""


def rank_share_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all saved rank held by the top 1, 10, 100 and 1000 pages."""
    return ops.rank_share_top(ranks_of(spark, data_dir))


RANK_SHARE_TOP_SQL = """
WITH o AS (SELECT rank, row_number() OVER (ORDER BY rank DESC, page_id) AS pos FROM saved_ranks),
t AS (SELECT sum(rank) AS total FROM saved_ranks)
SELECT CAST(k AS INTEGER) AS top_k, coalesce(sum(o.rank), 0.0) AS rank_in_top,
       coalesce(sum(o.rank), 0.0) / any_value(t.total) AS share
FROM (VALUES (1), (10), (100), (1000)) c(k) CROSS JOIN t LEFT JOIN o ON o.pos <= c.k
GROUP BY k
"""


def rank_vs_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-ranked pages beside their incoming link rows."""
    return ops.rank_vs_inlinks(ranks_of(spark, data_dir), edges_of(spark, data_dir))


RANK_VS_INLINKS_SQL = (
    _IN_LINKS
    + "SELECT page_id, rank, in_links AS incoming_links FROM s ORDER BY rank DESC, page_id LIMIT 20"
)


def avg_rank_by_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean saved rank and page count per number of incoming link rows."""
    return ops.avg_rank_by_inlinks(ranks_of(spark, data_dir), edges_of(spark, data_dir))


AVG_RANK_BY_INLINKS_SQL = (
    _IN_LINKS
    + "SELECT in_links AS link_count, avg(rank) AS avg_rank, count(*) AS num_pages "
    "FROM s GROUP BY in_links ORDER BY link_count"
)


def rank_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph pages without a saved rank ('unranked') and saved pages gone from the graph ('stale')."""
    return ops.rank_coverage_gaps(ranks_of(spark, data_dir), edges_of(spark, data_dir))


RANK_COVERAGE_GAPS_SQL = """
WITH e AS (SELECT from_page, to_page FROM page_links
           WHERE from_page IS NOT NULL AND to_page IS NOT NULL),
g AS (SELECT from_page AS page_id FROM e UNION SELECT to_page FROM e)
SELECT page_id, 'unranked' AS status FROM g WHERE page_id NOT IN (SELECT page_id FROM saved_ranks)
UNION ALL
SELECT page_id, 'stale' FROM saved_ranks WHERE page_id NOT IN (SELECT page_id FROM g)
"""


def rank_inlink_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of saved rank and incoming link rows."""
    return ops.rank_inlink_correlation(ranks_of(spark, data_dir), edges_of(spark, data_dir))


RANK_INLINK_CORRELATION_SQL = (
    _IN_LINKS
    + """, a AS (SELECT rank, in_links,
              avg(pos_r) OVER (PARTITION BY rank) AS ar,
              avg(pos_l) OVER (PARTITION BY in_links) AS al
       FROM (SELECT rank, in_links,
                    row_number() OVER (ORDER BY rank, page_id) AS pos_r,
                    row_number() OVER (ORDER BY in_links, page_id) AS pos_l FROM s))
SELECT count(*) AS num_pages, corr(rank, in_links) AS pearson, corr(ar, al) AS spearman FROM a
"""
)


def rank_from_inlinks_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of saved rank on ln(1 + incoming link rows), with r2."""
    return ops.fit_rank_model(ranks_of(spark, data_dir), edges_of(spark, data_dir))


RANK_FROM_INLINKS_MODEL_SQL = (
    _IN_LINKS
    + """, f AS (SELECT ln(1 + in_links) AS x, rank AS y FROM s),
m AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(y) AS my, count(*) AS n FROM f)
SELECT a AS intercept, b AS slope,
       1 - sum((y - (a + b * x)) ^ 2) / sum((y - my) ^ 2) AS r2, any_value(n) AS num_pages
FROM f, m GROUP BY a, b
"""
)


def predict_missing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rank of unranked graph pages from the fitted line, floored at 1 - d."""
    return ops.predict_missing_ranks(ranks_of(spark, data_dir), edges_of(spark, data_dir))


PREDICT_MISSING_RANKS_SQL = (
    _IN_LINKS
    + """, m AS (SELECT regr_intercept(rank, ln(1 + in_links)) AS a,
              regr_slope(rank, ln(1 + in_links)) AS b FROM s),
e AS (SELECT from_page, to_page FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL),
g AS (SELECT from_page AS page_id FROM e UNION SELECT to_page FROM e),
ie AS (SELECT to_page AS page_id, count(*) AS n FROM e GROUP BY to_page)
SELECT g.page_id, coalesce(ie.n, 0) AS in_links,
       greatest(1 - 0.85::DOUBLE, m.a + m.b * ln(1 + coalesce(ie.n, 0))) AS predicted_rank
FROM g LEFT JOIN ie USING (page_id), m
WHERE g.page_id NOT IN (SELECT page_id FROM saved_ranks)
"""
)


def top_page_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the 20 highest-ranked pages, the ten pages that pass each the most rank."""
    return ops.top_page_referrers(ranks_of(spark, data_dir), edges_of(spark, data_dir))


TOP_PAGE_REFERRERS_SQL = """
WITH e AS (SELECT from_page, to_page FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL),
n AS (SELECT from_page, count(*) AS num_links FROM e GROUP BY from_page),
top AS (SELECT page_id FROM saved_ranks ORDER BY rank DESC, page_id LIMIT 20),
c AS (SELECT e.to_page AS page_id, e.from_page, count(*) AS links,
             count(*) * any_value(r.rank) / any_value(n.num_links) AS contribution
      FROM e JOIN top ON top.page_id = e.to_page JOIN n USING (from_page)
      JOIN saved_ranks r ON r.page_id = e.from_page GROUP BY 1, 2)
SELECT page_id, from_page, links, contribution,
       contribution / nullif(sum(contribution) OVER (PARTITION BY page_id), 0) AS share
FROM c QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY contribution DESC, from_page) <= 10
"""
