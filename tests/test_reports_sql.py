"""Reports and jobs compared with their reference SQL, run by DuckDB on the same tables."""

import pytest

from support import assert_same_rows, data_dir, duck_rows
from linkrank.plans import  ranking


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rank_movers_matches_sql(spark, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in ranking.rank_movers(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, ranking.RANK_MOVERS_SQL), ordered=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rank_convergence_matches_sql(spark, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in ranking.rank_convergence(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, ranking.RANK_CONVERGENCE_SQL), rel=1e-6)
