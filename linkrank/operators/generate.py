"""Synthetic power-law link graphs, generated on the executors.

For a parameter set with ``N = num_pages``:

* pages are ``0..N-1``;
* page ``p`` draws a count ``c`` uniformly from ``min_links..max_links``
  (inclusive), capped at ``N - 1``; ``c <= 0`` gives no links;
* it then draws ``c`` destinations with replacement from the other pages,
  page ``j`` having weight ``(j + 1) ** -0.5``, and keeps each distinct
  destination once.  Low ids are therefore popular, page 0 most of all.

Sampling is rejection sampling with O(1) work per draw: propose
``j = floor(N * u1**2)``, whose probability is proportional to
``sqrt(j + 1) - sqrt(j)``, and accept with probability
``(1 + sqrt(j / (j + 1))) / 2``; their product is proportional to
``(j + 1) ** -0.5``.  A proposal equal to ``p`` is rejected, which conditions
the draw on "another page".  Each attempt succeeds with probability about
one half, so the first ``attempts`` proposals are tried for every draw and a
further ``extra_attempts`` only for the rare draw that failed them all.  If those
fail as well, the draw takes a proposal among the other pages without a test, so
none is lost.

Every uniform is a hash of ``(seed, page, slot, attempt)``, so the same spec
produces the same rows under any partitioning or cluster size.  Pages are
produced in chunks that are spread over tasks, so a spec with millions of
pages is generated in parallel with no shuffle of the links themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import hash_uniform_pair

PAGES_PER_CHUNK = 1_000
ATTEMPTS = 8
EXTRA_ATTEMPTS = 192


def valid_specs(specs: DataFrame) -> DataFrame:
    """Parameter sets that can be generated (``min_links <= max_links``)."""
    return specs.where(F.col("min_links") <= F.col("max_links"))


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Parameter sets refused because ``min_links`` exceeds ``max_links``."""
    return specs.where(~(F.col("min_links") <= F.col("max_links"))).select(
        "spec_id", F.lit("min_links above max_links").alias("reason")
    )


def _proposal(seed: Column, n: Column, page: Column, slot: Column, attempt) -> Column:
    """Proposal ``attempt`` of draw ``slot`` if accepted, else null."""
    u1, u2 = hash_uniform_pair(seed, page, slot, F.lit(attempt) if isinstance(attempt, int) else attempt)
    j = F.floor(n.cast("double") * u1 * u1).cast("bigint")
    accept_at = (F.lit(1.0) + F.sqrt(j / (j + F.lit(1)))) / F.lit(2.0)
    return F.when((j != page) & (u2 < accept_at), j)


def _draw(seed: Column, n: Column, page: Column, slot: Column, attempts: int, extra: int) -> Column:
    """First accepted proposal of a draw, or an untested one if all ``attempts + extra`` fail.

    The first ``attempts`` proposals are plain expressions inside one
    ``coalesce`` (compiled, evaluated only until one is accepted); the extra
    attempts are an array expression reached only by draws that failed them.
    """
    first = [_proposal(seed, n, page, slot, a) for a in range(1, attempts + 1)]
    if extra > 0:
        tried = F.transform(
            F.sequence(F.lit(attempts + 1), F.lit(attempts + extra)),
            lambda a: _proposal(seed, n, page, slot, a),
        )
        first.append(F.get(F.filter(tried, lambda x: x.isNotNull()), 0))
    last, _ = hash_uniform_pair(seed, page, slot, F.lit(0))
    other = F.floor((n - 1).cast("double") * last * last).cast("bigint")
    # Numbers from the page's own on stand for the pages after it.
    return F.coalesce(*first, F.when(other >= page, other + 1).otherwise(other))


def generate_links(
    specs: DataFrame,
    *,
    pages_per_chunk: int = PAGES_PER_CHUNK,
    attempts: int = ATTEMPTS,
    extra_attempts: int = EXTRA_ATTEMPTS,
    num_partitions: int | None = None,
) -> DataFrame:
    """``spec_id, from_page, to_page`` (ids INT) for every valid parameter set.

    Chunks of pages are hash-partitioned by ``(spec_id, chunk)``; every draw
    stays in its chunk's task, so removing repeated destinations is an
    aggregation Spark runs without a shuffle.
    """
    spark = specs.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    usable = valid_specs(specs).where(F.col("num_pages") >= 2)
    chunk_count = F.ceil(F.col("num_pages") / F.lit(pages_per_chunk)).cast("int")
    chunks = usable.select(
        "spec_id",
        "num_pages",
        "min_links",
        "max_links",
        "seed",
        F.explode(F.sequence(F.lit(0), chunk_count - 1)).alias("chunk"),
    ).repartition(parts, "spec_id", "chunk")
    pages = chunks.select(
        "spec_id",
        "chunk",
        "num_pages",
        "min_links",
        "max_links",
        "seed",
        F.explode(
            F.sequence(
                F.col("chunk") * pages_per_chunk,
                F.least(F.col("num_pages"), (F.col("chunk") + 1) * pages_per_chunk) - 1,
            )
        ).alias("page"),
    )
    span = (F.col("max_links") - F.col("min_links")).cast("bigint") + 1
    count_hash = F.xxhash64(F.col("seed"), F.col("page"), F.lit("count"))
    draws = F.least(
        F.col("min_links").cast("bigint") + F.pmod(count_hash, span),
        (F.col("num_pages") - 1).cast("bigint"),
    )
    slots = (
        pages.withColumn("draws", draws)
        .where(F.col("draws") >= 1)
        .select(
            "spec_id",
            "chunk",
            "seed",
            "num_pages",
            "page",
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("draws"))).alias("slot"),
        )
    )
    picked = slots.select(
        "spec_id",
        "chunk",
        "page",
        _draw(
            F.col("seed"),
            F.col("num_pages").cast("bigint"),
            F.col("page").cast("bigint"),
            F.col("slot"),
            attempts,
            extra_attempts,
        ).alias("dest"),
    )
    return (
        picked.groupBy("spec_id", "chunk", "page", "dest")
        .count()
        .select(
            F.col("spec_id").cast("bigint").alias("spec_id"),
            F.col("page").cast("int").alias("from_page"),
            F.col("dest").cast("int").alias("to_page"),
        )
    )
