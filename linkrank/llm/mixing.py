"""Mixes the documents of several sources to target weights, as whole documents.

A source's target says how often its documents are taken on average, for example 1.4 times.
The whole part is certain: every document is taken once.  For the rest, documents are drawn
by Pareto order sampling: each gets a random number between 0 and 1, and documents are taken
in the order of the odds of that number divided by the odds of being included.

The sample's size is fixed in words, and a long document could miss or exceed it by much.  So
a source's longest documents are drawn first, and the odds of shorter ones are set to what is
then left to take: they make up for the difference.

All random numbers are hashes of document ids, so a rerun takes the same documents.  Running
totals are summed up over ranges of the order, so a source that holds most of all documents
is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.components import discard, saved
from linkrank.operators.positions import with_positions
from linkrank.sources.tables import read_table

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MOST_COPIES = 2
# Documents are drawn by length: each span is this many times as long as the next.
SPAN = 8.0
WORDS = r"[^\x20\x09-\x0D]+"
# A source's documents are dealt over so many parts when they meet its figures.
PARTS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, place, source_size, target`` for rows of ``source, size``; ``place`` numbers the sources.

    Sources in ascending order, null last, have the ``weights`` in turn and share ``volume``
    times all sizes by them.  No target exceeds ``most_copies`` times the source's size: what is
    above goes to the others by weight, as often as needed.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_positions(sums, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = saved(placed.select("source", "place", "source_size", turn.alias("weight")), "sources")
    ceiling = most_copies * F.col("source_size")
    level, full = 0.0, -1
    while True:
        # Words for each unit of weight, without the sources that have reached their ceiling.
        at_ceiling = F.col("weight") * level >= ceiling
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(at_ceiling, ceiling)).alias("given"),
            F.sum(F.when(~at_ceiling, F.col("weight"))).alias("open"),
            F.count(F.when(at_ceiling, 1)).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full = row["full"]
        level = (volume * row["all"] - (row["given"] or 0)) / row["open"]
    return sources.select("source", "place", "source_size", F.least(F.col("weight") * level, ceiling.cast("double")).alias("target"))


def beside(rows: DataFrame, figures: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``figures`` of their source, found by ``key``; a null is a key as well.

    Figures are repeated for each part of a source, so that the rows of a large one are joined
    in many tasks where Spark doesn't broadcast the figures.
    """
    repeated = figures.withColumnRenamed(key, "its_key").withColumn("its_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("draw", "doc_id"), F.lit(PARTS))
    return rows.join(repeated, F.col(key).eqNullSafe(F.col("its_key")) & (part == F.col("its_part"))).drop("its_key", "its_part")


def with_running_total(rows: DataFrame) -> DataFrame:
    """``rows`` with ``total``, the words of their source and span up to and with them in the order of ``draw``."""
    placed = with_positions(rows, [F.col(c) for c in ("place", "span", "draw", "doc_id", "size")], "number", keep_partition=True)
    placed = placed.withColumnRenamed("_part", "stretch")
    stretches = placed.groupBy("place", "span", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place", "span").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select("place", "span", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("place", "span", "stretch").orderBy("number"))
    return placed.withColumn("inside", inside).join(before, ["place", "span", "stretch"]).select(*rows.columns, (F.col("before") + F.col("inside")).alias("total"))


def drawn(rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """``rows`` with ``extra``: 1 for the documents drawn to fill their source's ``room``, else 0.

    Rows have ``doc_id, place, size, draw``, sources ``place, room, source_size``.
    """
    ordered = saved(with_running_total(rows.withColumn("span", F.floor(F.log(SPAN, F.col("size"))))), "ordered")
    words = saved(ordered.groupBy("place", "span").agg(F.sum("size").alias("words")), "spans")
    # Words still to be taken, and words of the documents not yet drawn.
    left = rooms.select("place", "room", F.col("source_size").alias("undrawn"))
    decided = [ordered.limit(0).withColumn("extra", F.lit(0)).select(*rows.columns, "extra")]
    for span in sorted((r["span"] for r in words.select("span").distinct().collect()), reverse=True):
        left = left.join(words.where(F.col("span") == span).drop("span"), "place", "left").na.fill(0, ["words"])
        left = saved(left.withColumn("part", F.greatest("room", F.lit(0.0)) * F.col("words") / F.greatest("undrawn", F.lit(1))), "left")
        # A document is taken if that comes nearer to the span's part than stopping before it.
        taken = (F.col("total") - F.col("size") / 2 <= F.col("part")).cast("int")
        group = saved(beside(ordered.where(F.col("span") == span), left.select("place", "part"), "place").withColumn("extra", taken), "drawn")
        decided.append(group.select(*rows.columns, "extra"))
        used = group.groupBy("place").agg(F.sum(F.col("size") * F.col("extra")).alias("used"))
        left = left.join(used, "place", "left").na.fill(0, ["used"]).select(
            "place", (F.col("room") - F.col("used")).alias("room"), (F.col("undrawn") - F.col("words")).alias("undrawn")
        )
    discard(ordered)
    return reduce(DataFrame.unionByName, decided)


def mix_sources(
    documents: DataFrame,
    *,
    weights: tuple[float, ...] = WEIGHTS,
    volume: float = VOLUME,
    most_copies: int = MOST_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How many words of each row of ``documents`` (``doc_id, text, source``) the mix takes.

    Returns ``doc_id, size`` (words), ``source_size``, ``target`` (of the source) and ``taken``,
    a multiple of ``size``.  ``preference``, above 0, multiplies a document's odds of being
    included; by default they are the same for a source's documents of similar length.

    Null texts have no words.  A null source is a source of its own, the last in order.
    Repeated rows are documents of their own, and an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    odds = chance / (1 - chance) / (F.lit(1.0) if preference is None else preference)
    rows = saved(documents.select("doc_id", "source", size.alias("size"), odds.alias("draw")), "sizes")
    copies = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    figures = source_targets(rows, weights, volume, most_copies).withColumn("sure", F.floor(copies))
    figures = saved(figures.withColumn("room", F.col("target") - F.col("sure") * F.col("source_size")), "targets")
    rows = saved(beside(rows, figures.select("source", "place", "room"), "source").drop("source"), "documents")
    open_rows = (F.col("room") > 0) & (F.col("size") > 0)
    rest = rows.where(~open_rows).withColumn("extra", F.lit(0))
    mixed = rest.drop("room").unionByName(drawn(rows.where(open_rows).drop("room"), figures))
    return beside(mixed, figures.select("place", "source_size", "target", "sure"), "place").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("sure") + F.col("extra"))).alias("taken")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: weights 5, 2, 1 in turn, one and a half times the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"))
