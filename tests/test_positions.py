"""Distributed positions against a single-machine sort."""

from pyspark.sql import functions as F

from linkrank.operators import average_positions, with_positions


def test_positions_match_sorted_order(spark):
    # made-up values with many ties, spread over several partitions
    rows = [(i, float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "page_id BIGINT, rank DOUBLE").repartition(5)
    got = {r["page_id"]: r["pos"] for r in with_positions(df, [F.col("rank"), F.col("page_id")], num_partitions=4).collect()}
    want = {pid: i + 1 for i, (pid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_average_positions_share_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0), (4, 9.0)], "page_id BIGINT, rank DOUBLE")
    got = {r["page_id"]: r["avg"] for r in average_positions(df, "rank", "page_id", "avg").collect()}
    assert got == {3: 1.0, 1: 2.5, 2: 2.5, 4: 4.0}
