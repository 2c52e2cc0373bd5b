"""Feed streams: exactly-once results across restarts, replays and lateness."""

import datetime as dt
import os

from support import assert_same_rows
from linkrank.sources.tables import FEED_SCHEMA
from linkrank.streaming import feed_streams as fs

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up feed deliveries for the test, in arrival order, split into three files.
# Feed 3 is replayed in a later file; feed 5 has no target; feed 6 is 7 hours late;
# feed 7 was seen after it arrived (clock skew).
FILES = [
    [(1, 10, 20, at(0), at(1)), (2, 10, 20, at(5), at(6)), (3, 11, 20, at(8), at(9))],
    [(4, 12, 0, at(61), at(62)), (3, 11, 20, at(8), at(9)), (5, 12, None, at(63), at(64))],
    [(6, 13, 0, at(10), at(70 + 7 * 60)), (7, 14, 20, at(130), at(129)), (8, 10, 21, None, at(131))],
]
ALL = [row for rows in FILES for row in rows]


def land(spark, folder, upto):
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            staging = os.path.join(os.path.dirname(folder), f"staging-{i}")
            spark.createDataFrame(FILES[i], FEED_SCHEMA).coalesce(1).write.parquet(staging)
            written = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
            os.rename(os.path.join(staging, written), path)


def distinct_observations():
    seen, out = set(), []
    for row in ALL:
        if row[0] not in seen:
            seen.add(row[0])
            out.append(row)
    return out


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    obs, bad, ckpt = (os.path.join(scratch, n) for n in ("obs", "bad", "ckpt"))
    for upto in (1, 2, 2, 3):
        land(spark, landing, upto)
        fs.ingest_feed(spark, landing, obs, bad, ckpt, max_files_per_trigger=1)
    got = [tuple(r) for r in fs.read_batches(spark, obs).collect()]
    want = [r for r in distinct_observations() if r[1] is not None and r[2] is not None and r[3] is not None]
    assert_same_rows(got, want)
    quarantined = sorted(r["feed_id"] for r in fs.read_batches(spark, bad, fs.QUARANTINE_SCHEMA).collect())
    assert quarantined == [5, 8]


def test_in_degree_and_link_state_resume(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    deg, state = os.path.join(scratch, "deg"), os.path.join(scratch, "state")
    for upto in (2, 3):
        land(spark, landing, upto)
        fs.track_in_degree(spark, landing, deg, os.path.join(scratch, "c1"))
        fs.track_link_state(spark, landing, state, os.path.join(scratch, "c2"))
    counts = {r["page_id"]: r["observations"] for r in fs.current_in_degree(spark, deg).collect()}
    assert counts == {20: 4, 0: 2, 21: 1}
    links = {(r["from_page"], r["to_page"]): r["observations"] for r in fs.current_link_state(spark, state).collect()}
    assert links[(10, 20)] == 2 and links[(11, 20)] == 1 and (12, None) not in links


def test_hourly_counts_drop_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, 3)
    table = os.path.join(scratch, "hourly")
    fs.count_hourly_links(spark, landing, table, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    def counts(ended):
        return {r["window_start"]: (r["observations"], r["distinct_links"]) for r in fs.hourly_counts(spark, table, ended=ended).collect()}

    assert counts(True) == {at(0): (3, 2), at(60): (1, 1), at(120): (1, 1)}
    assert counts(False) == {}


def test_clock_skew_does_not_drop_rows_the_rule_keeps(spark, scratch):
    # made-up feed: a row seen 50 minutes after it arrived, an on-time row, then a row
    # 5.5 hours late (kept by the rule), then a much later row that closes the hours
    files = [
        [(1, 1, 2, at(470), at(420))],
        [(2, 7, 8, at(425), at(426))],
        [(3, 3, 4, at(430 - 330), at(430))],
        [(4, 5, 6, at(2000), at(2000))],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(files):
        staging = os.path.join(scratch, f"staging-{i}")
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staging, written), os.path.join(landing, f"part-{i:03d}.parquet"))
    table = os.path.join(scratch, "hourly")
    fs.count_hourly_links(spark, landing, table, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    emitted = {r["window_start"]: r["observations"] for r in fs.hourly_counts(spark, table).collect()}
    assert emitted == {at(60): 1, at(420): 2}


def test_table_folder_with_a_file_days_behind_loses_nothing(spark, scratch):
    # made-up feed: the second file arrived 91 hours before the first one
    feed, obs, bad, ckpt = (os.path.join(scratch, n) for n in ("feed.parquet", "obs", "bad", "ckpt"))
    for rows in ([(1, 1, 2, at(91 * 60), at(91 * 60))], [(2, 3, 4, at(0), at(0)), (1, 1, 2, at(91 * 60), at(91 * 60))]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        fs.ingest_feed(spark, feed, obs, bad, ckpt)
    assert sorted(r["feed_id"] for r in fs.read_batches(spark, obs).collect()) == [1, 2]


def test_refresh_with_an_empty_feed_ranks_the_link_table(spark, scratch):
    links, feed, added, ranks, ckpt = (os.path.join(scratch, n) for n in ("links", "feed", "added", "ranks", "ckpt"))
    spark.createDataFrame([(1, 2)], "from_page BIGINT, to_page BIGINT").write.parquet(links)
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed)
    fs.refresh_ranks(spark, links, feed, added, ranks, ckpt)
    assert {r["page_id"] for r in spark.read.parquet(ranks).collect()} == {1, 2}
    # A later run swaps the table; the old ranks stay beside it.
    fs.refresh_ranks(spark, links, feed, added, ranks, ckpt)
    assert [name for name in os.listdir(scratch) if name.startswith("ranks.replaced-")]


def test_batches_release_their_cached_rows(spark, scratch):
    feed, degrees, ckpt = (os.path.join(scratch, n) for n in ("feed", "degrees", "ckpt"))
    spark.createDataFrame(ALL, FEED_SCHEMA).write.parquet(feed)
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    fs.track_in_degree(spark, feed, degrees, ckpt)
    assert set(cached()) <= before
