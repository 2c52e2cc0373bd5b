"""Generator laws, determinism under repartitioning and the popularity curve."""

import pytest
from pyspark.sql import functions as F

from support import data_dir
from linkrank.operators import generate_links, rejected_specs
from linkrank.sources import read_specs

SPEC_SCHEMA = "spec_id BIGINT, num_pages INT, min_links INT, max_links INT, seed BIGINT"


@pytest.fixture(scope="module")
def specs(spark):
    return read_specs(spark, f"{data_dir('sf0.001')}/gen_specs.parquet")


def test_laws(spark, specs):
    links = generate_links(specs).cache()
    joined = links.join(specs, "spec_id")
    assert links.where("from_page = to_page").count() == 0
    assert links.count() == links.distinct().count()
    assert joined.where("from_page < 0 OR to_page < 0 OR from_page >= num_pages OR to_page >= num_pages").count() == 0
    per_page = joined.groupBy("spec_id", "from_page", "max_links", "num_pages").count()
    assert per_page.where(F.col("count") > F.least("max_links", F.col("num_pages") - 1)).count() == 0
    # every page of a spec with min_links >= 1 and at least two pages has a link
    expected = specs.where("min_links >= 1 AND num_pages >= 2 AND min_links <= max_links").agg(F.sum("num_pages")).first()[0]
    got = per_page.join(specs.where("min_links >= 1"), "spec_id").count()
    assert got == expected
    # specs 1 page, 0 pages, or min above max give nothing
    assert links.where("spec_id IN (2, 7, 8)").count() == 0
    links.unpersist()


def test_default_workload_distribution(spark, specs):
    links = generate_links(specs.where("spec_id = 1"))
    total = links.count()
    into_zero = links.where("to_page = 0").count()
    assert abs(total - 12342) <= 0.03 * 12342
    assert abs(into_zero - 182) <= 0.25 * 182


def test_same_rows_under_any_partitioning(spark, specs):
    small = specs.where("spec_id IN (1, 4, 11, 12)")
    a = generate_links(small, num_partitions=3, pages_per_chunk=70)
    b = generate_links(small.repartition(5), num_partitions=11, pages_per_chunk=1000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejects_min_above_max(spark):
    specs = spark.createDataFrame([(1, 10, 5, 3, 1), (2, 10, 1, 3, 1)], SPEC_SCHEMA)
    assert [r["spec_id"] for r in rejected_specs(specs).collect()] == [1]
    assert generate_links(specs).where("spec_id = 1").count() == 0
    assert generate_links(specs).where("spec_id = 2").count() > 0


def test_a_draw_whose_attempts_all_fail_still_gives_a_link(spark):
    specs = spark.createDataFrame([(1, 6, 3, 3, 1), (2, 2, 1, 1, 1)], SPEC_SCHEMA)
    links = [tuple(r) for r in generate_links(specs, attempts=0, extra_attempts=0).collect()]
    assert {(spec, page) for spec, page, _ in links} == {(1, n) for n in range(6)} | {(2, 0), (2, 1)}
    assert all(a != b and 0 <= b < (6 if spec == 1 else 2) for spec, a, b in links)
