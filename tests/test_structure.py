"""Click depth, neighbourhoods, hubs and referrers against brute force and laws on small graphs."""

import math
import random
from collections import defaultdict

import pytest

from linkrank import operators as ops
from support import assert_same_rows, edges_df


def random_links(seed, pages=30, links=90):
    rng = random.Random(seed)
    pairs = [(rng.randrange(pages), min(rng.randrange(pages), rng.randrange(pages))) for _ in range(links)]
    # Repeated rows, self-links and rows without an end, as extracted.
    return pairs + pairs[:5] + [(3, 3), (77, 77), (None, 4), (88, None), (500, 501), (501, 502), (502, 500)]


def whole(pairs):
    return [(a, b) for a, b in pairs if a is not None and b is not None]


def neighbours_of(pairs):
    near = defaultdict(set)
    for a, b in whole(pairs):
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def test_referrers_share_what_they_pass_on(spark):
    links = edges_df(spark, [(1, 9), (1, 9), (1, 8), (2, 9), (3, 9), (9, 9), (4, 7), (None, 9)])
    ranks = spark.createDataFrame([(9, 5.0), (7, 4.0), (1, 3.0), (2, 1.0)], "page_id BIGINT, rank DOUBLE")
    got = ops.top_page_referrers(ranks, links, k=2, referrers=2).collect()
    # Page 1 passes two thirds of 3.0, page 2 passes 1.0, page 9 passes 5.0 to itself; 3 and 4 have no rank.
    assert_same_rows(got, [(9, 9, 1, 5.0, 5 / 8), (9, 1, 2, 2.0, 2 / 8)])


def test_best_referrers_are_picked_before_the_shuffle(spark):
    links = edges_df(spark, [(1, 9), (2, 9)])
    ranks = spark.createDataFrame([(9, 5.0), (1, 3.0)], "page_id BIGINT, rank DOUBLE")
    plan = ops.top_page_referrers(ranks, links)._jdf.queryExecution().toString()
    assert "row_number(), 10, Partial" in plan
