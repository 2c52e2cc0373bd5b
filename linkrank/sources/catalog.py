"""Tables that are addressed by name in Spark's catalog.

A table is replaced the way a folder is (see ``sources.sinks``): the new one is written in
full and counted under a name of its own, then takes over the name.  Its files lie in a
folder of their own below the database, so nothing in the table it replaces is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import FROM, both_ends
from linkrank.sources.sinks import EDGE_COLUMNS, RANK_COLUMNS, ROW_GROUP_LIMIT, WriteCheckError, WriteResult, with_schema
from linkrank.sources.tables import require_rows


def replace_named_table(
    df: DataFrame, name: str, *, buckets: int | None = None, bucket_by: str = FROM, batch_size: int | None = None
) -> WriteResult:
    """Replace the catalog table ``name`` with ``df`` once all of it is written and counted.

    A table that had the name is called ``<name>_replaced_<id>`` from then on, until its owner
    drops it; it may be one that ``df`` reads from.

    With ``buckets``, rows are hashed to that many files by ``bucket_by`` and lie in its order in
    each.  Jobs that join or group by that column then read the rows where they belong, without a
    shuffle, and a filter on it skips most of the table: all but one bucket for a single value, and
    in a bucket all row groups of another range (``batch_size`` is the most rows of one).  Rows that
    are already partitioned that way give one file for each bucket.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    database, _, table = name.rpartition(".")
    place = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    written = Observation("rows_written")
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.format("parquet").option("path", f"{place}/{table}-{run}")
    if buckets is not None:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    if batch_size is not None:
        writer = writer.option(ROW_GROUP_LIMIT, batch_size)
    fresh = f"{name}_new_{run}"
    writer.saveAsTable(fresh)
    rows = int(written.get["rows"])
    back = spark.table(fresh).count()
    if back != rows:
        raise WriteCheckError(f"{fresh}: wrote {rows} rows but read back {back}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{run}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    return WriteResult(name, rows, back)


def store_links(edges: DataFrame, name: str) -> WriteResult:
    """Replace the named link table with the rows of ``edges`` that name a page at both ends."""
    return replace_named_table(with_schema(edges.where(both_ends()), EDGE_COLUMNS), name)


def store_ranks(ranks: DataFrame, name: str) -> WriteResult:
    """Replace the named ranks table under the schema ``page_id BIGINT, rank DOUBLE``."""
    return replace_named_table(with_schema(ranks, RANK_COLUMNS), name)


def named_links(spark: SparkSession, name: str) -> DataFrame:
    """Rows of the link table ``name`` with 64-bit ids; a table without rows is an error."""
    return require_rows(with_schema(spark.table(name), EDGE_COLUMNS), f"link table {name}")
