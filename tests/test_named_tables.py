"""Tables addressed by name, stored link lists, and what a read of them costs."""

import pytest

from linkrank import operators as ops
from linkrank import sources as src
from linkrank.plans import named_tables
from support import assert_same_rows, data_dir, duck_rows, edges_df


def rows_scanned(df):
    """Rows that the table scan of ``df`` handed on, and the rows of the result."""
    rows = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value(), rows


def test_a_named_table_is_replaced_as_a_whole(spark):
    links = edges_df(spark, [(1, 2), (1, 2), (2, None), (None, 3), (3, 1)])
    assert src.store_links(links, "crawl_links").rows_read_back == 3
    # The new rows come from the table that they replace.
    src.store_links(spark.table("crawl_links").where("from_page = 1"), "crawl_links")
    assert [tuple(r) for r in spark.table("crawl_links").collect()] == [(1, 2), (1, 2)]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("crawl_links_replaced_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 3


def test_a_failed_write_leaves_the_named_table(spark):
    src.store_links(edges_df(spark, [(1, 2)]), "steady_links")
    broken = spark.range(5).selectExpr("id AS from_page", "IF(id = 3, raise_error('stop'), id) AS to_page")
    with pytest.raises(Exception, match="stop"):
        src.store_links(broken, "steady_links")
    assert spark.table("steady_links").count() == 1


def test_reports_use_the_two_tables(spark):
    src.store_links(edges_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (4, 1)]), "small_links")
    report = named_tables.ranking_reports_job(spark, "small_links", "small_ranks")
    assert dict(spark.table("small_ranks").dtypes) == {"page_id": "bigint", "rank": "double"}
    assert report.written.rows_read_back == 4
    assert [r["page_id"] for r in report.top] == [2, 1, 3, 4]
    assert [(r["page_id"], r["incoming_links"]) for r in report.top_with_links] == [(2, 4), (1, 1), (3, 0), (4, 0)]
    by_links = report.by_in_links.collect()
    assert [(r["link_count"], r["num_pages"]) for r in by_links] == [(0, 2), (1, 1), (4, 1)]
    assert by_links[0]["avg_rank"] == 1 - 0.85


def test_an_empty_link_table_is_refused(spark):
    src.store_links(edges_df(spark, []), "no_links")
    with pytest.raises(src.EmptySourceError):
        named_tables.ranking_reports_job(spark, "no_links", "no_ranks")
    with pytest.raises(src.EmptySourceError):
        named_tables.link_list_job(spark, edges_df(spark, []), "no_lists")


def test_looking_up_pages_reads_little_of_the_stored_lists(spark):
    pages = 40_000
    links = spark.range(pages).selectExpr("id * 3 AS from_page", "id AS to_page")
    lists = named_tables.link_list_job(spark, links.union(links.limit(10)), "many_lists", buckets=4, batch_size=500)
    scanned, rows = rows_scanned(ops.links_of_page(lists, 15))
    assert [tuple(r) for r in rows] == [(15, [5, 5], 2)] and scanned <= 500
    scanned, rows = rows_scanned(ops.filter_source_range(lists, 60_000, 60_300))
    assert len(rows) == 101 and scanned <= 4 * 2 * 500
    assert lists.count() == pages


def test_link_lists_are_ranked_where_they_lie(spark):
    links = edges_df(spark, [(a, (a * 7 + k) % 50) for a in range(40) for k in range(a % 5)] + [(1, 1), (1, 1), (9, None)])
    lists = named_tables.link_list_job(spark, links, "ranked_lists", buckets=8)
    assert_same_rows(ops.rank_link_lists(lists).collect(), ops.pagerank(links).collect())
    # A round shuffles what pages receive, not the stored lists.
    grouped = lists.groupBy("from_page").count()
    grouped.collect()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (named_tables.average_rank_by_in_links, named_tables.AVERAGE_RANK_BY_IN_LINKS_SQL),
        (named_tables.stored_link_lists, named_tables.STORED_LINK_LISTS_SQL),
    ],
    ids=["average_rank_by_in_links", "stored_link_lists"],
)
def test_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck_rows(data_dir(scale), sql))
