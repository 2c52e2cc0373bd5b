"""PageRank as an iterated Spark join and aggregation.

The recurrence (unnormalised, fixed rounds, as in Brin and Page 1998)::

    V        = pages at either end of an edge
    out(u)   = edge rows leaving u (repeats and self-links count)
    r0(v)    = 1.0                      (or a caller-given start)
    r+1(v)   = (1 - d) + d * sum over edge rows (u, v) of r(u) / out(u)

Rank held by pages without out-links is not redistributed, ranks are not
divided by |V|, and exactly K rounds run.  A page nobody links to ends at
``1 - d`` exactly (0.15000000000000002 for d = 0.85).

How the work is laid out
------------------------
``pagerank`` takes its rounds' sums as ``operators.link_sums`` does, which shuffles
bare numbers.  Jobs that need the links themselves beside the ranks, such as
searches and updates, work on rows, which ``prepare_graph`` lays out once per graph:

* out-degrees come from one aggregation (combined map-side), which also
  finds the hot sources;
* the link rows of ordinary sources are hash-partitioned by ``from_page``
  into the session's shuffle-partition count (the only shuffle of the link
  rows), repeated rows collapse into one weighted link ``(from, to,
  occurrences)`` inside each partition, and each link carries its source's
  out-degree, so no round joins degrees again.  The result is persisted.
  The ranks produced by a round come out of the aggregation hash-partitioned
  by ``page_id`` into the same count, so the next round joins links and
  ranks without moving links;
* links of *hot* sources (out-degree above a threshold, e.g. link farms) are
  kept spread by (from, to) instead, and join the ranks of hot sources
  through a broadcast.  The threshold is at least ``rows / max_hot_sources``,
  so at most ``max_hot_sources`` ranks are broadcast, whatever the data.

Each round is one shuffle of partial sums by destination (map-side combined,
which absorbs very popular destinations).  Every few rounds, and after the
last, the ranks are checkpointed to the shared checkpoint folder, which cuts
the lineage and lets a lost executor's work be recomputed from the last
checkpoint instead of from round 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import DAMPING, FROM, ITERATIONS, TO, damped_rank, floor_rank
from linkrank.operators.graph import (
    MAX_HOT_SOURCES,
    endpoint_ids,
    hot_sources,
    join_source_table,
    normalize_edges,
    out_degrees,
)
from linkrank.operators.link_sums import LinkSums, Scores, lay_out
from linkrank.session import ensure_checkpoint_dir, free_shuffles, stored

# Rounds between checkpoints of the ranks.  Hot sources read the ranks twice
# per round, so their plans are cut more often to keep plans small.
CHECKPOINT_EVERY = 5
CHECKPOINT_EVERY_WITH_HOT = 2

RoundHook = Callable[[int, DataFrame], DataFrame]


def validate_parameters(num_iterations: int, damping: float) -> None:
    """Reject a negative round count or a damping factor outside 0..1."""
    if not isinstance(num_iterations, int) or isinstance(num_iterations, bool):
        raise ValueError("num_iterations must be an integer")
    if num_iterations < 0:
        raise ValueError("num_iterations must be >= 0")
    if not (0.0 <= float(damping) <= 1.0):
        raise ValueError("damping must lie in 0..1")


@dataclass
class RankGraph:
    """An edge set laid out for repeated propagation rounds (see module doc)."""

    links: DataFrame  # from_page, to_page, occurrences, num_links; hash(from_page)
    hot_links: DataFrame | None  # same columns, sources above the hot threshold
    hot_sources: DataFrame | None  # page_id of hot sources, at most max_hot_sources rows
    pages: DataFrame  # page_id of every vertex
    num_partitions: int
    _persisted: tuple = ()

    def release(self) -> None:
        """Drop the cached layout once the ranks that need it are materialised."""
        for df in self._persisted:
            df.unpersist()


def prepare_graph(
    edges: DataFrame,
    *,
    num_partitions: int | None = None,
    hot_degree: int | None = None,
    max_hot_sources: int = MAX_HOT_SOURCES,
    out_degrees: DataFrame | None = None,
    pages: DataFrame | None = None,
) -> RankGraph:
    """Lay out ``edges`` (raw link rows; null ends are dropped) for ranking.

    ``out_degrees`` (``from_page, num_links``) and ``pages`` (``page_id``)
    replace the degrees and page set derived from ``edges``, for ranking a
    sample of a larger graph's links with that graph's true out-degrees.
    """
    spark = edges.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = normalize_edges(edges)
    if out_degrees is None:
        degrees = clean.groupBy(FROM).agg(F.count(F.lit(1)).alias("num_links"))
    else:
        degrees = out_degrees.select(FROM, "num_links")
    # One row per source; read by the hot check and, for given degrees, the join.
    degrees = degrees.persist(StorageLevel.MEMORY_AND_DISK)
    hot = hot_sources(degrees, hot_degree, max_hot_sources)

    persisted = [degrees]
    hot_links = hot_pages = None
    cold = clean
    if hot is not None:
        hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(hot)
        hot_ids = F.broadcast(hot.select(FROM))
        hot_pages = hot.select(F.col(FROM).alias("page_id"))
        # A hot source's rows are spread by (from, to) when repeats collapse.
        hot_links = (
            clean.join(hot_ids, FROM, "left_semi")
            .groupBy(FROM, TO)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .join(F.broadcast(hot), FROM)
            .select(FROM, TO, "occurrences", "num_links")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        persisted.append(hot_links)
        cold = clean.join(hot_ids, FROM, "left_anti")

    # The one shuffle of the link rows: co-locate each ordinary source's rows
    # (none above the hot threshold), then collapse repeats and attach the
    # out-degree inside each partition, without another exchange.
    by_source = Window.partitionBy(FROM)
    placed = (
        cold.repartition(n, FROM)
        .groupBy(FROM, TO)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    if out_degrees is None:
        placed = placed.withColumn("num_links", F.sum("occurrences").over(by_source))
    else:
        placed = placed.join(degrees, FROM)
    links = placed.select(FROM, TO, "occurrences", "num_links").persist(StorageLevel.MEMORY_AND_DISK)
    # Filled by the first round that reads them.
    if pages is None:
        pages = endpoint_ids(clean).distinct()
    pages = pages.select("page_id").persist(StorageLevel.MEMORY_AND_DISK)
    persisted.extend([links, pages])
    return RankGraph(links, hot_links, hot_pages, pages, n, tuple(persisted))


def initial_ranks(pages: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Rank 1.0 for every page, or the rank in ``start`` where it has one.

    Pages of ``start`` outside ``pages`` are ignored.
    """
    if start is None:
        return pages.select("page_id", F.lit(1.0).alias("rank"))
    return pages.join(start.select("page_id", F.col("rank").alias("r0")), "page_id", "left").select(
        "page_id", F.coalesce("r0", F.lit(1.0)).alias("rank")
    )


def propagate(
    graph: RankGraph, ranks: DataFrame, damping: float = DAMPING, inflow_scale: float = 1.0
) -> DataFrame:
    """One synchronous round: the next rank of every page of ``graph``.

    Sources absent from ``ranks`` send nothing; ranks of pages outside the
    graph are ignored; a page receiving nothing gets exactly ``1 - d``.
    ``inflow_scale`` multiplies every contribution (used to re-weight a
    sampled graph); at 1.0 the arithmetic is exactly the recurrence.
    """
    share = F.col("rank") * F.col("occurrences") / F.col("num_links")
    if inflow_scale != 1.0:
        share = share * F.lit(float(inflow_scale))
    return received(graph, ranks, share).select(
        "page_id", damped_rank(F.col("total_contribution"), damping).alias("rank")
    )


def received(graph: RankGraph, ranks: DataFrame, share: Column) -> DataFrame:
    """``page_id, total_contribution`` of every page: ``share`` summed over the links into it.

    ``share`` is made of a link's ``occurrences``, its source's ``num_links`` and ``rank``.
    """
    r = ranks.select(F.col("page_id").alias("src_page"), "rank")
    share = share.alias("contribution")
    parts = [
        graph.links.join(r.hint("shuffle_hash"), F.col(FROM) == F.col("src_page")).select(
            F.col(TO).alias("page_id"), share
        )
    ]
    if graph.hot_links is not None:
        hot_ranks = r.join(
            F.broadcast(graph.hot_sources.withColumnRenamed("page_id", "src_page")),
            "src_page",
            "left_semi",
        )
        parts.append(
            graph.hot_links.join(F.broadcast(hot_ranks), F.col(FROM) == F.col("src_page")).select(
                F.col(TO).alias("page_id"), share
            )
        )
    parts.append(graph.pages.select("page_id", F.lit(0.0).alias("contribution")))
    incoming = parts[0]
    for part in parts[1:]:
        incoming = incoming.unionByName(part)
    return incoming.groupBy("page_id").agg(F.sum("contribution").alias("total_contribution"))


def checkpoint_round(_: int, ranks: DataFrame) -> DataFrame:
    """Default per-round hook: materialise the ranks in the shared checkpoint folder.

    Rounds before the last checkpoint are no longer needed by then, so their shuffle files go first.
    """
    ensure_checkpoint_dir(ranks.sparkSession)
    free_shuffles(ranks.sparkSession)
    return ranks.checkpoint(eager=True)


def store_round(ranks: DataFrame, name: str) -> DataFrame:
    """``ranks`` in a table that ``discard`` can delete, for rounds whose results are soon replaced.

    Shuffle files of rounds before the last stored one go first, as in ``checkpoint_round``.
    """
    free_shuffles(ranks.sparkSession)
    return stored(ranks, name)


def run_rounds(
    graph: RankGraph,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    first_round: int = 1,
    on_round: RoundHook = checkpoint_round,
    inflow_scale: float = 1.0,
) -> DataFrame:
    """Apply rounds ``first_round..num_iterations`` to ``start`` (1.0 if None).

    ``on_round(t, ranks)`` runs after each round and returns the DataFrame
    the next round reads, usually a checkpointed or written copy.
    """
    validate_parameters(num_iterations, damping)
    ranks = initial_ranks(graph.pages) if start is None else start
    for t in range(first_round, num_iterations + 1):
        ranks = on_round(t, propagate(graph, ranks, damping, inflow_scale))
    return ranks


def pagerank(
    edges: DataFrame,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    num_partitions: int | None = None,
    hot_degree: int | None = None,
    on_round: RoundHook | None = None,
    inflow_scale: float = 1.0,
    checkpoint_every: int | None = None,
) -> DataFrame:
    """Ranks ``page_id, rank`` of every page after exactly ``num_iterations`` rounds.

    ``edges`` are raw link rows; rows with a null end are dropped, repeats and
    self-links count.  ``start`` (``page_id, rank``) replaces the initial 1.0
    for the pages it lists (a warm start).  The result is materialised in the
    checkpoint folder, so the cached layout is released before returning.
    Ranks are checkpointed every ``checkpoint_every`` rounds and after the
    last; rounds in between are planned as one query, which saves a job and
    a write per round while keeping any recomputation short.
    """
    validate_parameters(num_iterations, damping)
    graph = lay_out(edges, num_partitions=num_partitions, hot_degree=hot_degree)
    try:
        return rank_links(graph, num_iterations, damping, start=start, on_round=on_round, inflow_scale=inflow_scale, checkpoint_every=checkpoint_every)
    finally:
        graph.release()


def rank_links(
    graph: LinkSums,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    on_round: RoundHook | None = None,
    on_scores: Callable[[int, Scores, Scores], None] | None = None,
    inflow_scale: float = 1.0,
    checkpoint_every: int | None = None,
) -> DataFrame:
    """``pagerank`` of links laid out for sums; the caller releases them.

    ``on_scores(t, before, after)`` runs after each round, for figures about its ranks
    that ``LinkSums.measured`` finds where they lie.
    """
    if on_round is None:
        on_round = checkpoint_some(num_iterations, checkpoint_every or CHECKPOINT_EVERY)
    scores = graph.scores(start)
    if num_iterations == 0:
        return on_round(0, graph.table(scores, "rank"))
    for t in range(1, num_iterations + 1):
        before, scores = scores, graph.next_scores(scores, floor_rank(damping), damping * inflow_scale, shared=True)
        if on_scores is not None:
            on_scores(t, before, scores)
        ranks = graph.table(scores, "rank")
        kept = on_round(t, ranks)
        if kept is not ranks and t < num_iterations:
            scores = graph.scores(kept)
    return kept


def checkpoint_some(num_iterations: int, every: int) -> RoundHook:
    """Checkpoints the ranks of every ``every``-th and the last round."""

    def on_round(t: int, ranks: DataFrame) -> DataFrame:
        if t % every == 0 or t == num_iterations:
            return checkpoint_round(t, ranks)
        return ranks

    return on_round


def rank_graph(
    graph: RankGraph,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    on_round: RoundHook | None = None,
    inflow_scale: float = 1.0,
    checkpoint_every: int | None = None,
) -> DataFrame:
    """``pagerank`` of a graph that is already laid out; the caller releases it."""
    validate_parameters(num_iterations, damping)
    if on_round is None:
        every = CHECKPOINT_EVERY if graph.hot_links is None else CHECKPOINT_EVERY_WITH_HOT
        on_round = checkpoint_some(num_iterations, checkpoint_every or every)

    ranks = initial_ranks(graph.pages, start)
    if num_iterations == 0:
        return on_round(0, ranks)
    return run_rounds(graph, num_iterations, damping, start=ranks, on_round=on_round, inflow_scale=inflow_scale)


def rank_mass_trace(
    edges: DataFrame,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    every: int = 2,
    hot_degree: int | None = None,
) -> tuple[DataFrame, list[tuple[int, float, int]]]:
    """PageRank plus ``(iteration, total_rank, num_pages)`` after every ``every``-th and the last round.

    The ranks of each reported round are totalled where they lie, a pass over
    one number per page; the edges are not read again.
    """
    validate_parameters(num_iterations, damping)
    trace: list[tuple[int, float, int]] = []

    def record(t: int, _: Scores, ranks: Scores) -> None:
        if t % every == 0 or t == num_iterations:
            parts = graph.measured(lambda numbers: (float(numbers.sum()), len(numbers)), ranks)
            trace.append((t, math.fsum(total for total, _ in parts), sum(pages for _, pages in parts)))

    graph = lay_out(edges, hot_degree=hot_degree)
    try:
        return rank_links(graph, num_iterations, damping, on_scores=record), trace
    finally:
        graph.release()


def rank_convergence(
    edges: DataFrame,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    hot_degree: int | None = None,
) -> list[tuple[int, float, float]]:
    """``(iteration, l1_change, max_change)`` of the ranks after each round.

    Shows how far the fixed round count is from a fixed point: the change is
    measured against the previous round's ranks (round 0 is all 1.0), where
    both lie.
    """
    validate_parameters(num_iterations, damping)
    changes: list[tuple[int, float, float]] = []

    def moved(before: np.ndarray, after: np.ndarray) -> tuple[float, float]:
        change = np.abs(after - before)
        return float(change.sum()), float(change.max())

    def record(t: int, before: Scores, after: Scores) -> None:
        parts = graph.measured(moved, before, after)
        changes.append((t, math.fsum(total for total, _ in parts), max((largest for _, largest in parts), default=0.0)))

    graph = lay_out(edges, hot_degree=hot_degree)
    try:
        rank_links(graph, num_iterations, damping, on_scores=record)
    finally:
        graph.release()
    return changes


def contributions(edges: DataFrame, ranks: DataFrame, hot_degree: int | None = None) -> DataFrame:
    """``page_id, contribution`` per edge row whose source has a rank: rank(u) / out(u).

    One output row per edge row (repeats keep their multiplicity).  Degree
    and rank meet per source first (one row per source), then join the edge
    rows once, with hot sources served from a bounded broadcast.  Degrees are
    counted once and stored.
    """
    clean = normalize_edges(edges)
    degrees = stored(out_degrees(edges), "degrees")
    per_source = degrees.join(ranks.select(F.col("page_id").alias(FROM), "rank"), FROM)
    hot = hot_sources(degrees, hot_degree)
    return join_source_table(clean, per_source, hot).select(
        F.col(TO).alias("page_id"), (F.col("rank") / F.col("num_links")).alias("contribution")
    )


def inflow(edges: DataFrame, ranks: DataFrame, hot_degree: int | None = None) -> DataFrame:
    """``page_id, total_contribution``: rank received by each page in one round."""
    return contributions(edges, ranks, hot_degree).groupBy("page_id").agg(
        F.sum("contribution").alias("total_contribution")
    )


def pagerank_step(edges: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One round from ``ranks`` over the pages of ``edges``."""
    validate_parameters(1, damping)
    graph = prepare_graph(edges)
    try:
        return checkpoint_round(1, propagate(graph, ranks, damping))
    finally:
        graph.release()
