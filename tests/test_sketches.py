"""Approximate reports checked against exact counts on the test tables."""

import math

import pytest

from support import data_dir, duck_rows
from linkrank.operators import sketches, top_pages
from linkrank.plans import ranking
from linkrank.plans import sketches as plans
from linkrank.plans.edges import edges_of

SCALES = ["sf0.01", "odd"]
EDGES = "SELECT * FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL"


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_five_percent(spark, scale):
    folder = data_dir(scale)
    pages = duck_rows(folder, f"SELECT count(*) FROM (SELECT from_page FROM ({EDGES}) UNION SELECT to_page FROM ({EDGES}))")[0][0]
    links = duck_rows(folder, f"SELECT count(*) FROM (SELECT DISTINCT from_page, to_page FROM ({EDGES}))")[0][0]
    assert abs(plans.approx_vertex_count(spark, folder).first()[0] - pages) <= 0.05 * pages
    assert abs(plans.approx_distinct_links(spark, folder).first()[0] - links) <= 0.05 * links
    exact_daily = dict(duck_rows(folder, """
        SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT (from_page, to_page))
        FROM link_feed WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY 1"""))
    got = {r["day"]: r["distinct_links_estimate"] for r in plans.approx_feed_daily_distinct_links(spark, folder).collect()}
    assert got.keys() == exact_daily.keys()
    for day, n in exact_daily.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    ranks = sorted(r[0] for r in duck_rows(folder, "SELECT rank FROM saved_ranks"))
    n = len(ranks)
    rows = plans.approx_rank_quantiles(spark, folder).orderBy("quantile").collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        target = math.ceil(r["quantile"] * n)
        positions = [i + 1 for i, v in enumerate(ranks) if v == r["rank_at"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n
    assert [r["rank_at"] for r in rows] == sorted(r["rank_at"] for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_in_degree_guarantees(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck_rows(folder, f"SELECT to_page, count(*) FROM ({EDGES}) GROUP BY to_page"))
    m = sum(exact.values())
    got = {r["page_id"]: r["in_links_estimate"] for r in plans.approx_top_in_degree(spark, folder).collect()}
    for page, n in exact.items():
        if n >= 0.001 * m:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= 0.0005 * m
        assert abs(est - exact[page]) <= 0.0005 * m


def test_heavy_hitters_on_a_skewed_column(spark):
    # made-up column: one page holds a third of all rows, the rest are spread thin
    rows = [(i, 0) for i in range(3000)] + [(i, i % 4000 + 1) for i in range(6000)]
    edges = spark.createDataFrame(rows, "from_page BIGINT, to_page BIGINT").repartition(7)
    got = {r["page_id"]: r["in_links_estimate"] for r in sketches.heavy_in_degree(edges, 0.01, counters=200).collect()}
    assert list(got) == [0] and abs(got[0] - 3000) <= 9000 / 201


def test_sampled_pagerank_at_full_fraction_is_exact(spark):
    folder = data_dir("sf0.001")
    est = {r["page_id"]: r["rank_estimate"] for r in sketches.approx_pagerank_sampled(edges_of(spark, folder), fraction=1.0).collect()}
    exact = {r["page_id"]: r["rank"] for r in ranking.pagerank(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for page, rank in exact.items():
        assert est[page] == pytest.approx(rank, rel=1e-9)


def test_sampled_pagerank_finds_the_top_page(spark):
    folder = data_dir("sf0.01")
    est = plans.approx_pagerank_sampled(spark, folder).collect()
    exact = top_pages(ranking.pagerank(spark, folder)).collect()
    assert est[0]["page_id"] == exact[0]["page_id"]
    overlap = {r["page_id"] for r in est} & {r["page_id"] for r in exact}
    assert len(overlap) >= 4
