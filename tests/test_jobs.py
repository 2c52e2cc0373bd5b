"""End-to-end jobs: ranking (plain, ranged, restartable), loading, merging, quarantine."""

import glob
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import data_dir, edges_df
from linkrank.operators import pagerank
from linkrank.plans import jobs
from linkrank.sources import EmptySourceError, read_edges, read_feed, table_path


def brute_force_ranks(pairs, rounds=10, d=0.85):
    edges = [(a, b) for a, b in pairs if a is not None and b is not None]
    pages = {p for e in edges for p in e}
    out = {p: 0 for p in pages}
    for a, _ in edges:
        out[a] += 1
    ranks = {p: 1.0 for p in pages}
    for _ in range(rounds):
        inflow = {p: 0.0 for p in pages}
        for a, b in edges:
            inflow[b] += ranks[a] / out[a]
        ranks = {p: (1 - d) + d * inflow[p] for p in pages}
    return ranks


ids = st.one_of(st.none(), st.integers(-3, 6), st.just(5_000_000_000))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=25))
def test_pagerank_matches_brute_force(spark, pairs):
    want = brute_force_ranks(pairs)
    got = {r["page_id"]: r["rank"] for r in pagerank(edges_df(spark, pairs), 10).collect()}
    assert got.keys() == want.keys()
    for page, rank in want.items():
        assert got[page] == pytest.approx(rank, rel=1e-12, abs=1e-12)


@pytest.fixture(scope="module")
def links_path():
    return table_path(data_dir("odd"), "page_links")


def test_empty_link_table_fails(spark, scratch):
    source = os.path.join(scratch, "empty")
    edges_df(spark, []).write.parquet(source)
    with pytest.raises(EmptySourceError):
        jobs.ranking_job(spark, source, os.path.join(scratch, "out"))
    with pytest.raises(EmptySourceError):
        jobs.distributed_ranking_job(spark, source, os.path.join(scratch, "out"))
