"""Physical plans: filters reach the scan, top-k stays bounded, no Python in the hot path."""

import pytest

from support import data_dir
from linkrank.operators import initial_ranks, prepare_graph, propagate
from linkrank.plans import degrees, edges, rank_reports
from linkrank.plans.edges import edges_of


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_filters_reach_the_scan(spark, capsys):
    folder = data_dir("sf0.001")
    text = plan_text(edges.filter_source_range(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(from_page), GreaterThanOrEqual(from_page,100)" in text
    text = plan_text(edges.normalize_edges(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(from_page), IsNotNull(to_page)]" in text


@pytest.mark.parametrize("job", [rank_reports.top_pages, degrees.top_in_degree, degrees.top_out_degree])
def test_top_k_is_bounded(spark, capsys, job):
    assert "TakeOrderedAndProject(limit=20" in plan_text(job(spark, data_dir("sf0.001")), capsys)


def test_rounds_run_without_python(spark, capsys):
    graph = prepare_graph(edges_of(spark, data_dir("sf0.001")))
    try:
        text = plan_text(propagate(graph, propagate(graph, initial_ranks(graph.pages))), capsys)
    finally:
        graph.release()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_scan_reads_only_link_columns(spark, capsys):
    text = plan_text(degrees.in_degree(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<from_page:bigint,to_page:bigint>" in text
