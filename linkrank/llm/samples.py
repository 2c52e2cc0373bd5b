"""Folds of document ids and bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold number ``crc32(id as text) mod folds``: the same for a document in every run."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, *, rows_per_class: int) -> tuple[list[str], list[int]]:
    """At most ``rows_per_class`` whole texts of each class of ``labels.<label>``, with their classes.

    Rows are picked by a hash of the id, so the sample does not depend on the order of the
    tables.  Null texts, null labels and repeated ids are left out.
    """
    picked = None
    for value in (0, 1):
        rows = (
            labels.where(F.col(label) == value)
            .select(F.col("doc_id").alias("picked_id"), F.lit(value).alias("picked_label"))
            .dropDuplicates(["picked_id"])
            .orderBy(F.xxhash64("picked_id"), "picked_id")
            .limit(rows_per_class)
        )
        picked = rows if picked is None else picked.unionByName(rows)
    rows = (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id"))
        .select("doc_id", "picked_label", "text")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], [r["picked_label"] for r in rows]


def logistic_fit(x, y, *, steps: int = 60, ridge: float = 1e-3):
    """Weights of a logistic regression of ``y`` on the columns of ``x`` (Newton steps).

    Classes are weighted to equal shares, so 0.5 separates them whatever their counts.
    """
    import numpy as np

    x, y = np.asarray(x, float), np.asarray(y, float)
    share = np.where(y == 1, 0.5 / max(1.0, (y == 1).sum()), 0.5 / max(1.0, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty @ w
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
