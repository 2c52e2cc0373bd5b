"""Exact positions in a total order, computed without a single-partition sort.

``with_positions`` numbers the rows of a DataFrame 1..n in the order of some
columns.  The rows are range-partitioned on those columns (Spark samples the
bounds) and sorted inside each partition; each partition's row count is
aggregated, turned into a starting offset (one small row per partition), and
added to the row's index inside its partition.  No step ever holds more than
one range partition, so order statistics of billions of rows stay parallel.

The ordering must be a total order (end it with a unique key), so that many
equal values are spread over several range partitions instead of landing in
one task.  The numbered rows are checkpointed, so the numbering a caller sees
is fixed even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir

_PART = "_part"
_LOCAL = "_local"


def with_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "pos",
    num_partitions: int | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """``df`` plus a column ``name``: the 1-based position of each row in ``order``.

    With ``keep_partition`` the range partition of each row is kept as ``_part``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    # One row per partition: safe to order in one task and to broadcast.
    offsets = (
        tagged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PART, "_offset")
    )
    extra = [F.col(_PART)] if keep_partition else []
    return tagged.join(F.broadcast(offsets), _PART).select(
        *[c for c in df.columns],
        *extra,
        (F.col("_offset") + F.col(_LOCAL) + F.lit(1)).alias(name),
    )


def average_positions(
    df: DataFrame, value: str, key: str, name: str
) -> DataFrame:
    """``df`` plus ``name``: the mean 1-based position of its ``value`` among all rows.

    Equal values share the mean of the positions they occupy, the tie rule of
    Spearman's rank correlation.  ``key`` must be unique; it only orders ties.

    A value held by many rows spans several range partitions, so its span is
    first taken per (partition, value), then per value (at most one row per
    partition), and joined back on (partition, value): no task ever holds
    more than one range partition's rows of a value.
    """
    placed = with_positions(
        df, [F.col(value).asc(), F.col(key).asc()], "_pos", keep_partition=True
    )
    local = placed.groupBy(_PART, value).agg(F.min("_pos").alias("_lo"), F.max("_pos").alias("_hi"))
    spans = local.groupBy(value).agg(((F.min("_lo") + F.max("_hi")) / F.lit(2.0)).alias(name))
    keyed = local.select(_PART, value).join(spans, value)
    return placed.join(keyed, [_PART, value]).drop(_PART, "_pos")
