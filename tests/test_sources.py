"""Scans, key-range reads and table replacement."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from support import edges_df
from linkrank.sources import (
    EmptySourceError,
    read_edges_ranged,
    scan_edges,
    slice_bounds,
)


@pytest.mark.parametrize("lo,hi", [(5, 5), (0, 98), (0, 999), (-3, 1001), (10, 1000000)])
@pytest.mark.parametrize("n", [None, 1, 3, 10, 64])
def test_slices_cover_each_id_once(lo, hi, n):
    slices = slice_bounds(lo, hi, n)
    assert slices[0].start_page == lo and slices[-1].end_page == hi
    for a, b in zip(slices, slices[1:]):
        assert b.start_page == a.end_page + 1


def test_ranged_read_returns_each_sourced_row_once(spark, scratch):
    rows = [(10, 20), (20, 10), (-5, 1000000), (1000000, -5), (10, 20), (None, 3), (7, None)]
    path = os.path.join(scratch, "edges")
    edges_df(spark, rows).write.parquet(path)
    want = sorted([r for r in rows if r[0] is not None], key=str)
    for n in (1, 2, 7, 10):
        got = sorted([tuple(r) for r in read_edges_ranged(spark, path, n).collect()], key=str)
        assert got == want


def test_empty_table_is_an_error(spark, scratch):
    path = os.path.join(scratch, "empty")
    edges_df(spark, []).write.parquet(path)
    with pytest.raises(EmptySourceError):
        scan_edges(spark, path)
    with pytest.raises(EmptySourceError):
        read_edges_ranged(spark, path)


def test_table_with_only_null_sources_gives_no_rows(spark, scratch):
    path = os.path.join(scratch, "edges")
    edges_df(spark, [(None, 1)]).write.parquet(path)
    assert read_edges_ranged(spark, path).collect() == []
