"""Connected components of a graph of similar items, and joins with lists of ids.

Components are found by distributed union-find, with DataFrame operations only: every
node points to its smallest neighbour, pointers are doubled until they end at a root,
and links between nodes of one root are dropped.  What is left is a much smaller graph
of roots, which goes through the same steps until no link remains.  Each step is written
to the shared folder, which cuts the lineage, and deleted once the next one is there; only
whether rows remain reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import discard
from linkrank.session import stored as saved

# Ids are broadcast up to this many (about 40 MB) and joined by shuffle beyond.
BROADCAST_IDS = 1_000_000


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``doc_id`` is (``left_semi``) or is not (``left_anti``) in ``ids`` (one column).

    Few ids are broadcast, so the texts stay where they are; more are joined by shuffle.
    """
    # Longer than any column of the rows, so it can't be one of them.
    listed = "listed_" + max(rows.columns, key=len)
    ids = ids.toDF(listed)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col("doc_id") == F.col(listed), how)


def relabelled(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` replaced by its component in ``labels`` where it has one."""
    names = rows.columns
    component = labels.select(F.col("id").alias("label_id"), F.col("component").alias("label"))
    rows = rows.join(component, F.col(column) == F.col("label_id"), "left")
    return rows.withColumn(column, F.coalesce("label", column)).select(*names)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (``a, b``); the component is its smallest id.

    Links count in both directions; repeated links are harmless, and ids that are only
    linked to themselves are left out.
    """
    def between(edges: DataFrame) -> DataFrame:
        edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return saved(edges.where("a <> b").distinct(), "links")

    edges, labels = between(links), None
    while True:
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        parents = saved(
            ends.groupBy(F.col("e.a").alias("id")).agg(F.least(F.col("e.a"), F.min("e.b")).alias("component")), "parents"
        )
        while True:
            above = parents.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
            moved = saved(parents.join(above, F.col("component") == F.col("via")).drop("via"), "parents")
            discard(parents)
            parents = moved.select("id", F.col("beyond").alias("component"))
            if moved.where("component <> beyond").isEmpty():
                break
        left = between(relabelled(relabelled(edges, parents, "a"), parents, "b"))
        discard(edges)
        edges = left
        if labels is None:
            labels = parents
        else:
            # Roots of earlier steps are nodes of this one; every node was in the first.
            moved = saved(relabelled(labels, parents, "component"), "labels")
            discard(labels)
            discard(parents)
            labels = moved
        if edges.isEmpty():
            discard(edges)
            return labels
