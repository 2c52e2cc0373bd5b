"""Structured Streaming jobs over the link feed.

Each job reads the feed as files arrive and keeps its offsets in a checkpoint folder, so
a stopped or crashed job resumes exactly where it stopped.

The feed repeats deliveries.  A copy has the ``feed_id`` and ``received_at`` of its
original, so each job notes the ids it has taken by arrival day, under ``seen`` in its
checkpoint folder, and a micro-batch is compared only with the days that occur in it.
That is exact however late a delivery comes, and keeps no state on the executors.

Every micro-batch writes the folder ``batch_id=<n>`` of its table.  A batch that runs
again after a failure replaces its own earlier, partial output.  Running figures are
stored as what each batch adds and summed when read, so a write is as large as its batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import operators as ops
from linkrank.functions import DAMPING, FROM, ITERATIONS, TO, both_ends
from linkrank.session import hadoop_path
from linkrank.sources.sinks import write_ranks
from linkrank.sources.tables import FEED_SCHEMA

LATENESS_LIMIT_SECONDS = 6 * 3600
HOUR_SECONDS = 3600
BATCH_COLUMN = "batch_id"
QUARANTINE_SCHEMA = f"{FEED_SCHEMA}, reason STRING"
IN_DEGREE_SCHEMA = "page_id BIGINT, observations BIGINT"
LINK_STATE_SCHEMA = (
    f"{FROM} BIGINT, {TO} BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, observations BIGINT"
)
HOURLY_SCHEMA = (
    f"window_start TIMESTAMP, {FROM} BIGINT, {TO} BIGINT, observations BIGINT, arrived TIMESTAMP"
)


def feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed at ``path``, a folder of Parquet files or a single file, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, location = hadoop_path(spark, path)
    if files.getFileStatus(location).isFile():
        # A stream reads folders; this one takes a single file of its folder.
        return reader.option("pathGlobFilter", location.getName()).load(location.getParent().toString())
    return reader.load(path)


def _batch_dir(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={batch_id}"


def _stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of ``table`` with their ``batch_id``; no rows if none was written yet."""
    schema = f"{schema}, {BATCH_COLUMN} BIGINT"
    files, location = hadoop_path(spark, table)
    if not files.exists(location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def read_batches(spark: SparkSession, table: str, schema: str = FEED_SCHEMA) -> DataFrame:
    """All rows of a per-batch table, without the batch column."""
    return _stored(spark, table, schema).drop(BATCH_COLUMN)


@contextmanager
def new_observations(batch: DataFrame, batch_id: int, seen: str) -> Iterator[DataFrame]:
    """One row per observation of ``batch`` that no earlier batch had; its id is noted under ``seen``.

    The rows are cached for the jobs that read them and released at the end of the block.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["feed_id"]).withColumn("arrival_day", F.to_date("received_at")).persist()
    fresh = None
    try:
        # At most one value per day of the feed.
        days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
        earlier = _stored(spark, seen, "feed_id BIGINT, arrival_day DATE").where(
            (F.col(BATCH_COLUMN) < batch_id) & (F.col("arrival_day").isin(days) | F.col("arrival_day").isNull())
        )
        known = earlier.select(F.col("feed_id").alias("known_id"))
        fresh = rows.join(known, F.col("feed_id").eqNullSafe(F.col("known_id")), "left_anti").persist()
        fresh.select("feed_id", "arrival_day").write.partitionBy("arrival_day").mode("overwrite").parquet(
            _batch_dir(seen, batch_id)
        )
        yield fresh.drop("arrival_day")
    finally:
        if fresh is not None:
            fresh.unpersist()
        rows.unpersist()


def _run(feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _keep_additions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    tables: dict[str, Callable[[DataFrame], DataFrame]],
    max_files_per_trigger: int | None,
    available_now: bool,
):
    """Write what the new observations of each micro-batch add to each of ``tables``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with new_observations(batch, batch_id, f"{checkpoint}/seen") as fresh:
            for table, additions in tables.items():
                additions(fresh).write.mode("overwrite").parquet(_batch_dir(table, batch_id))

    return _run(feed_stream(spark, source, max_files_per_trigger), write, checkpoint, available_now)


def ingest_feed(
    spark: SparkSession,
    source: str,
    observations: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append each new observation once to ``observations``; bad rows to ``quarantine``.

    Valid rows name both pages and a ``seen_at``; the others go to the
    quarantine with a reason.  Both tables get one folder per micro-batch.
    """
    valid = both_ends() & F.col("seen_at").isNotNull()
    reason = (
        F.when(F.col(FROM).isNull(), F.lit("null_from_page"))
        .when(F.col(TO).isNull(), F.lit("null_to_page"))
        .otherwise(F.lit("null_seen_at"))
    )
    tables = {
        observations: lambda rows: rows.where(valid),
        quarantine: lambda rows: rows.where(~valid).withColumn("reason", reason),
    }
    return _keep_additions(spark, source, checkpoint, tables, max_files_per_trigger, available_now)


def track_in_degree(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep in ``table`` what every micro-batch adds to the observations per target page."""

    def additions(rows: DataFrame) -> DataFrame:
        pages = rows.where(both_ends()).groupBy(F.col(TO).alias("page_id"))
        return pages.agg(F.count(F.lit(1)).alias("observations"))

    return _keep_additions(spark, source, checkpoint, {table: additions}, max_files_per_trigger, available_now)


def current_in_degree(spark: SparkSession, table: str) -> DataFrame:
    """Observations per target page, over all batches so far."""
    return read_batches(spark, table, IN_DEGREE_SCHEMA).groupBy("page_id").agg(
        F.sum("observations").alias("observations")
    )


def track_link_state(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep in ``table`` each micro-batch's sightings of every reported link."""

    def additions(rows: DataFrame) -> DataFrame:
        return rows.where(both_ends()).groupBy(FROM, TO).agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )

    return _keep_additions(spark, source, checkpoint, {table: additions}, max_files_per_trigger, available_now)


def current_link_state(spark: SparkSession, table: str) -> DataFrame:
    """First and last sighting and number of observations of every link so far."""
    return read_batches(spark, table, LINK_STATE_SCHEMA).groupBy(FROM, TO).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
    )


def count_hourly_links(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    limit_seconds: int = LATENESS_LIMIT_SECONDS,
):
    """Keep in ``table`` each micro-batch's observations per UTC hour of ``seen_at`` and link.

    Rows that arrived more than ``limit_seconds`` after they were seen are dropped.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("seen_at")
    on_time = both_ends() & F.col("seen_at").isNotNull() & (delay <= limit_seconds * 1_000_000)

    def additions(rows: DataFrame) -> DataFrame:
        hour = F.window("seen_at", "1 hour").start.alias("window_start")
        return rows.where(on_time).groupBy(hour, FROM, TO).agg(
            F.count(F.lit(1)).alias("observations"), F.max("received_at").alias("arrived")
        )

    return _keep_additions(spark, source, checkpoint, {table: additions}, max_files_per_trigger, available_now)


def hourly_counts(
    spark: SparkSession, table: str, *, ended: bool = False, limit_seconds: int = LATENESS_LIMIT_SECONDS
) -> DataFrame:
    """``window_start, observations, distinct_links`` of every hour that can no longer change.

    An hour is closed once rows arrive that late that none of its own could still be on
    time.  When the feed has ``ended`` all hours are.
    """
    stored = read_batches(spark, table, HOURLY_SCHEMA)
    if not ended:
        newest = stored.agg(F.max("arrived").alias("newest"))
        closed_at = F.unix_micros("window_start") + (HOUR_SECONDS + limit_seconds) * 1_000_000
        stored = stored.join(F.broadcast(newest), closed_at <= F.unix_micros("newest"), "left_semi")
    links = stored.groupBy("window_start", FROM, TO).agg(F.sum("observations").alias("n"))
    return links.groupBy("window_start").agg(
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("distinct_links")
    )


def refresh_ranks(
    spark: SparkSession,
    links_path: str,
    source: str,
    added: str,
    ranks_table: str,
    checkpoint: str,
    *,
    keep_every_batch: bool = False,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge new feed links into the link set and rank all pages again.

    Links with both ends that neither the link table nor an earlier batch has are appended
    once to ``added``.  A run over what is available ranks once, when all of it is merged,
    and replaces ``ranks_table``; a run without end does so after every micro-batch.  With
    ``keep_every_batch`` the ranks after each one are kept under ``ranks_table/batch_id=<n>``.
    """
    base = ops.normalize_edges(spark.read.parquet(links_path).select(FROM, TO))
    pair_schema = f"{FROM} BIGINT, {TO} BIGINT"

    def rank(upto: int | None, target: str) -> None:
        extra = _stored(spark, added, pair_schema)
        if upto is not None:
            extra = extra.where(F.col(BATCH_COLUMN) <= upto)
        ranks = ops.pagerank(base.unionByName(extra.select(FROM, TO)), num_iterations, damping)
        if target == ranks_table:
            # Readers find the old ranks until the new ones are complete.
            write_ranks(ranks, target)
        else:
            ranks.write.mode("overwrite").parquet(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _stored(spark, added, pair_schema).where(F.col(BATCH_COLUMN) < batch_id)
        fresh = batch.where(both_ends()).select(FROM, TO).distinct()
        for known in (earlier, base):
            fresh = fresh.join(known.select(FROM, TO), [FROM, TO], "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_dir(added, batch_id))
        if keep_every_batch:
            rank(batch_id, _batch_dir(ranks_table, batch_id))
        elif not available_now:
            rank(batch_id, ranks_table)

    query = _run(feed_stream(spark, source, max_files_per_trigger), write, checkpoint, available_now)
    if available_now and not keep_every_batch:
        rank(None, ranks_table)
    return query


def latest_ranks(spark: SparkSession, ranks_table: str) -> DataFrame:
    """The ranks published after the newest micro-batch of a kept-per-batch table."""
    published = spark.read.parquet(ranks_table)
    newest = published.agg(F.max(BATCH_COLUMN)).first()[0]
    return published.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
