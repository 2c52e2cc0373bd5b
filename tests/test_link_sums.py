"""Sums over links travel as bare numbers and come out right however pages are dealt."""

from collections import defaultdict

import numpy as np
import pytest

from linkrank import operators as ops
from support import edges_df

LINKS = [(n, n * 7 % 40) for n in range(60)] + [(5, n) for n in range(40)] + [(5, 6), (5, 6), (8, 8), (None, 3), (-4, 1 << 40)]


@pytest.mark.parametrize("hot_degree", [None, 2])
def test_sums_match_a_loop(spark, hot_degree):
    links = [(a, b) for a, b in LINKS if a is not None]
    given = {n: 1.0 + n / 3 for n in range(0, 60, 2)}
    degree, want = defaultdict(int), {page: 0.5 for pair in links for page in pair}
    for a, _ in links:
        degree[a] += 1
    for a, b in links:
        want[b] += 2 * given.get(a, 1.0) / degree[a]
    graph = ops.lay_out(edges_df(spark, LINKS), num_partitions=5, hot_degree=hot_degree)
    start = graph.scores(spark.createDataFrame([*given.items(), (999, 7.0)], "page_id BIGINT, rank DOUBLE"))
    got = graph.table(graph.next_scores(start, 0.5, 2.0, shared=True), "total").collect()
    assert {r["page_id"]: r["total"] for r in got} == pytest.approx(want) and len(got) == len(want)
    graph.release()


def test_a_round_shuffles_eight_bytes_a_sum(spark):
    graph = ops.lay_out(edges_df(spark, LINKS), num_partitions=3)
    sent = graph.next_scores(graph.scores()).sent.map(lambda item: len(item[1][2])).sum()
    sums = graph.links.map(lambda item: len(item[1].starts)).sum()
    assert sent == 8 * sums and sums < len(LINKS)
    graph.release()


def test_figures_of_two_rounds_are_taken_where_they_lie(spark):
    graph = ops.lay_out(edges_df(spark, LINKS), num_partitions=4, hot_degree=2)
    first = graph.scores()
    parts = graph.measured(lambda a, b: (len(a), float(np.sum(b - a))), first, graph.next_scores(first))
    pages = {page for a, b in LINKS if a is not None for page in (a, b)}
    assert sum(n for n, _ in parts) == len(pages)
    assert sum(change for _, change in parts) == pytest.approx(len([1 for a, _ in LINKS if a is not None]) - len(pages))
    graph.release()
