"""PageRank on tiny graphs with known ranks, parameter checks and laws."""

import time

import pytest
from pyspark.sql import functions as F

from support import edges_df
from linkrank.operators import pagerank, pagerank_step, rank_mass_trace, ranking
from linkrank.session import free_shuffles

FLOOR = 1 - 0.85

# name: (edges, ranks after 1 round, ranks after 10 rounds), ranks by ascending page_id
TINY = {
    "cycle": ([(0, 1), (1, 2), (2, 0)], [1, 1, 1], [1, 1, 1]),
    "diamond": (
        [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2)],
        [1, 0.575, 2.275, 0.15],
        [1.500217529, 0.779748235, 1.570034235, 0.15],
    ),
    "chain": ([(0, 1), (1, 2)], [0.15, 1, 1], [0.15, 0.2775, 0.385875]),
    "star": ([(1, 0), (2, 0), (3, 0)], [2.7, 0.15, 0.15, 0.15], [0.5325, 0.15, 0.15, 0.15]),
    "multi": (
        [(0, 1), (0, 1), (0, 2), (1, 0), (2, 0)],
        [1.85, 0.716666667, 0.433333333],
        [1.369003652, 1.037330899, 0.593665449],
    ),
    "loop": ([(0, 0), (0, 1), (1, 0)], [1.425, 0.575], [1.298188273, 0.701811727]),
    "islands": ([(10, 20), (20, 10), (-5, 1000000), (1000000, -5)], [1, 1, 1, 1], [1, 1, 1, 1]),
}


def ranks_list(df):
    return [r["rank"] for r in df.orderBy("page_id").collect()]


@pytest.mark.parametrize("name", sorted(TINY))
@pytest.mark.parametrize("hot_degree", [None, 1])
def test_tiny_graphs(spark, name, hot_degree):
    pairs, one, ten = TINY[name]
    edges = edges_df(spark, pairs)
    assert ranks_list(pagerank(edges, 1, hot_degree=hot_degree)) == pytest.approx(one, abs=1e-9)
    assert ranks_list(pagerank(edges, 10, hot_degree=hot_degree)) == pytest.approx(ten, abs=1e-9)


def test_floor_is_exact(spark):
    ranks = pagerank(edges_df(spark, TINY["diamond"][0]), 10)
    assert ranks.where("page_id = 3").first()["rank"] == FLOOR
    assert FLOOR == 0.15000000000000002


def test_null_ends_are_dropped(spark):
    pairs = TINY["chain"][0] + [(None, 1), (2, None)]
    assert ranks_list(pagerank(edges_df(spark, pairs), 10)) == pytest.approx(TINY["chain"][2], abs=1e-12)


def test_zero_rounds_and_zero_damping(spark):
    edges = edges_df(spark, TINY["diamond"][0])
    assert ranks_list(pagerank(edges, 0)) == [1.0] * 4
    assert ranks_list(pagerank(edges, 5, damping=0.0)) == [1.0] * 4


@pytest.mark.parametrize("k,d", [(-1, 0.85), (10, 1.5), (10, -0.1)])
def test_bad_parameters(spark, k, d):
    with pytest.raises(ValueError):
        pagerank(edges_df(spark, TINY["cycle"][0]), k, d)


def test_big_ids_stay_64_bit(spark):
    big = 3_000_000_000
    ranks = pagerank(edges_df(spark, [(big, 1), (1, big)]), 3)
    assert sorted(r["page_id"] for r in ranks.collect()) == [1, big]


def test_relabel_and_double_leave_ranks(spark):
    pairs = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (2, 2), (4, 0)]
    base = {r["page_id"]: r["rank"] for r in pagerank(edges_df(spark, pairs), 10).collect()}
    relabeled = pagerank(edges_df(spark, [(a * 7 + 100, b * 7 + 100) for a, b in pairs]), 10)
    doubled = pagerank(edges_df(spark, pairs + pairs), 10)
    for r in relabeled.collect():
        assert r["rank"] == pytest.approx(base[(r["page_id"] - 100) // 7], abs=1e-12)
    for r in doubled.collect():
        assert r["rank"] == pytest.approx(base[r["page_id"]], abs=1e-12)


def test_mass_recurrence(spark):
    pairs = [(0, 1), (1, 2), (2, 3), (3, 1), (4, 1), (1, 5)]
    edges = edges_df(spark, pairs)
    _, trace = rank_mass_trace(edges, 10, 0.85)
    assert [t for t, _, _ in trace] == [2, 4, 6, 8, 10]
    prev = pagerank(edges, 1)
    for t in range(2, 4):
        cur = pagerank(edges, t)
        s_prev = prev.agg(F.sum("rank")).first()[0]
        dangling = prev.where("page_id = 5").first()["rank"]
        assert cur.agg(F.sum("rank")).first()[0] == pytest.approx(0.15 * 6 + 0.85 * (s_prev - dangling))
        prev = cur


def test_step_uses_only_ranked_sources(spark):
    edges = edges_df(spark, [(0, 1), (2, 1), (1, 0)])
    saved = spark.createDataFrame([(0, 2.0), (9, 5.0)], "page_id BIGINT, rank DOUBLE")
    got = {r["page_id"]: r["rank"] for r in pagerank_step(edges, saved).collect()}
    assert got == pytest.approx({0: FLOOR, 1: FLOOR + 0.85 * 2.0, 2: FLOOR})


def test_link_farm_split_matches_plain_layout(spark):
    # made-up graph: source 0 holds a third of all link rows
    farm = [(0, i) for i in range(1, 3001)]
    rest = [(i, (i * 7919) % 3001) for i in range(1, 3001)] + [(i, (i * 104729) % 2999 + 1) for i in range(1, 3001)]
    edges = edges_df(spark, farm + rest).repartition(6)
    plain = {r["page_id"]: r["rank"] for r in pagerank(edges, 10).collect()}
    split = {r["page_id"]: r["rank"] for r in pagerank(edges, 10, hot_degree=100).collect()}
    assert plain.keys() == split.keys()
    for page, rank in plain.items():
        assert split[page] == pytest.approx(rank, rel=1e-12)


def test_link_farm_ranks_join_by_broadcast(spark, capsys):
    from linkrank.operators import initial_ranks, prepare_graph, propagate

    farm = [(0, i) for i in range(1, 500)] + [(i, 0) for i in range(1, 500)]
    graph = prepare_graph(edges_df(spark, farm), hot_degree=100)
    try:
        assert graph.hot_links is not None
        capsys.readouterr()
        propagate(graph, initial_ranks(graph.pages)).explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
    finally:
        graph.release()


def test_plan_size_does_not_grow_with_rounds(spark, capsys):
    from linkrank.operators import initial_ranks, prepare_graph, propagate

    graph = prepare_graph(edges_df(spark, TINY["diamond"][0]))
    try:
        r1 = propagate(graph, initial_ranks(graph.pages))
        one = r1.checkpoint()
        two = propagate(graph, one)
        three = propagate(graph, propagate(graph, one).checkpoint())
        capsys.readouterr()
        two.explain()
        plan2 = capsys.readouterr().out
        three.explain()
        plan3 = capsys.readouterr().out
        assert len(plan2.splitlines()) == len(plan3.splitlines())
    finally:
        graph.release()


def test_hot_source_joins_match_plain_joins(spark):
    from linkrank.operators import contributions, edges_with_degree

    # made-up graph: source 0 holds a third of all link rows
    pairs = [(0, i) for i in range(1, 301)] + [(i, i % 50) for i in range(1, 601)] + [(None, 3)]
    edges = edges_df(spark, pairs)
    ranks = spark.createDataFrame([(i, 1.0 + i / 7) for i in range(0, 400, 2)], "page_id BIGINT, rank DOUBLE")
    for fn, args in ((edges_with_degree, ()), (contributions, (ranks,))):
        plain = sorted(tuple(r) for r in fn(edges, *args).collect())
        split = sorted(tuple(r) for r in fn(edges, *args, hot_degree=10).collect())
        assert plain == split and len(plain) > 0


def test_mass_trace_same_with_and_without_hot_sources(spark):
    pairs = [(0, i) for i in range(1, 40)] + [(i, (i * 3) % 40) for i in range(1, 40)] + [(39, 41)]
    edges = edges_df(spark, pairs)
    _, plain = rank_mass_trace(edges, 10, 0.85)
    _, split = rank_mass_trace(edges, 10, 0.85, hot_degree=5)
    assert [t for t, _, _ in plain] == [t for t, _, _ in split] == [2, 4, 6, 8, 10]
    for (_, a, n), (_, b, m) in zip(plain, split):
        assert a == pytest.approx(b, rel=1e-12) and n == m


def test_shuffle_files_of_earlier_rounds_are_deleted(spark, monkeypatch):
    """A run of many rounds keeps the files of the last ones only."""
    left = []

    def free_and_count(session):
        free_shuffles(session)
        time.sleep(0.5)
        left.append(session._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size())

    monkeypatch.setattr(ranking, "free_shuffles", free_and_count)
    pagerank(edges_df(spark, TINY["diamond"][0]), 12, checkpoint_every=1)
    # Each of the last ten rounds shuffled at least once.
    assert len(left) == 12 and left[-1] - left[1] < 10
