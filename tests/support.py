"""Helpers shared by the tests: reference rows from DuckDB and row comparison."""

import math
import os

import duckdb

TABLES = ("page_links", "saved_ranks", "link_feed", "gen_specs", "farm_links")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _plain(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def assert_same_rows(got, want, rel=1e-9, ordered=False):
    got = [tuple(_plain(v) for v in r) for r in got]
    want = [tuple(_plain(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "from_page BIGINT, to_page BIGINT")
