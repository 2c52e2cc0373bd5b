"""Toxic language by subword embeddings averaged into a linear softmax.

Every word is a bag of hashed character n-grams (with marks for its ends), so a
misspelt or newly coined insult shares most of its vectors with the words seen in
training.  The vectors of a run of words are averaged and go through a linear
softmax; embeddings and softmax are trained together.  A few insults in a long
text would vanish in an average over the whole of it, so a text is read in
overlapping runs of ``RUN_WORDS`` words and scores as its most toxic run.

Since the softmax is linear, each n-gram's embedding is projected onto it once
after training; scoring then averages plain numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.samples import fold, labelled_sample
from linkrank.sources.tables import read_table

# Labelled texts of each class that a model learns from.
SAMPLE_ROWS = 2500
BUCKETS = 1 << 17
DIMENSIONS = 8
RUN_WORDS = 4
EPOCHS = 12
# Epochs that average whole texts before single runs are picked out.
WARM_EPOCHS = 4
STEP = 20.0
# Words of a text that are scored at once; a multiple of half a run.
BLOCK_WORDS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` (n-gram bucket by dimension) and ``softmax`` (dimension by class)."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    def projected(self) -> np.ndarray:
        """Evidence for the toxic class carried by each n-gram bucket."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3- to 5-character n-grams of every ``<word>``, and where each word's end.

    The buckets of word ``n`` are those from ``ends[n]`` to ``ends[n + 1]``.
    """
    marked = "".join([f"<{w}>" for w in words])
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    bounds = np.r_[0, np.cumsum(sizes)]
    rest = np.repeat(bounds[1:], sizes) - np.arange(len(codes))
    padded = np.r_[codes, np.zeros(4, np.uint32)]
    buckets = np.empty((len(codes), 3), np.int32)
    mixed = codes
    for n in range(1, 5):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1) + padded[n : n + len(codes)]
        if n >= 2:
            last = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x85EBCA6B)
            buckets[:, n - 2] = (last ^ (last >> np.uint32(16))) & np.uint32(BUCKETS - 1)
    inside = rest[:, None] >= np.array([3, 4, 5])
    return buckets[inside], np.r_[0, np.cumsum(inside.sum(axis=1))][bounds]


def _run_starts(words: int) -> np.ndarray:
    """First words of the overlapping runs that together cover ``words`` words."""
    return np.arange(0, max(1, words - RUN_WORDS // 2), RUN_WORDS // 2)


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The distinct ``ids``, the share of all that each makes up, and how many all are."""
    distinct, counts = np.unique(ids, return_counts=True)
    return distinct, (counts / len(ids)).astype(np.float32), len(ids)


def fit_toxicity(texts: list[str], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly by gradient steps on one text at a time.

    The first epochs average whole texts.  Later ones learn from the run of each
    text that the model so far finds most toxic: in a toxic text that is where the
    insults are, in a clean one it is the likeliest false alarm.  Clean texts are
    then also learnt whole, since every run of them is clean.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = 0.0
    bags = []
    for text, label in zip(texts, labels):
        words = text.lower().split()
        if words:
            ids, ends = subwords(words)
            bags.append((ids, ends, _distinct(ids), label))
    positive = sum(bag[-1] for bag in bags)
    if not positive or positive == len(bags):
        return ToxicityModel(np.zeros((BUCKETS, DIMENSIONS)), softmax, -5.0)
    weight = {1: len(bags) / (2 * positive), 0: len(bags) / (2 * (len(bags) - positive))}
    for epoch in range(EPOCHS):
        value = embeddings @ (softmax[:, 1] - softmax[:, 0])
        step = STEP * (1 - epoch / EPOCHS)
        for n in rng.permutation(len(bags)):
            ids, ends, whole, label = bags[n]
            lessons = [whole]
            if epoch >= WARM_EPOCHS:
                first = _run_starts(len(ends) - 1)
                last = np.minimum(first + RUN_WORDS, len(ends) - 1)
                sums = np.r_[0, np.cumsum(value[ids])]
                k = np.argmax((sums[ends[last]] - sums[ends[first]]) / (ends[last] - ends[first]))
                worst = _distinct(ids[ends[first[k]] : ends[last[k]]])
                lessons = [worst] if label else [worst, whole]
            for lesson, shares, size in lessons:
                vectors = embeddings[lesson]
                mean = shares @ vectors
                direction = softmax[:, 1] - softmax[:, 0]
                error = 1 / (1 + np.exp(-np.clip(mean @ direction + bias, -30, 30))) - label
                error *= weight[label]
                embeddings[lesson] = vectors - np.float32(step * error / size) * direction
                softmax[:, 1] -= 0.02 * error * mean
                softmax[:, 0] += 0.02 * error * mean
                bias -= 0.02 * error
    return ToxicityModel(embeddings, softmax, float(bias))


def text_score(text: str, value: np.ndarray, bias: float) -> float:
    """Probability that the most toxic run of ``text`` is toxic; 0 for a text without words.

    ``value`` has the evidence of each n-gram bucket.  Long texts are gone through in
    blocks of words, which hold the same runs as the text in one piece.
    """
    words = text.lower().split()
    if not words:
        return 0.0
    most = -np.inf
    for begin in range(0, max(1, len(words) - RUN_WORDS // 2), BLOCK_WORDS):
        ids, ends = subwords(words[begin : begin + BLOCK_WORDS + RUN_WORDS // 2])
        sums = np.r_[0, np.cumsum(value[ids], dtype=np.float64)]
        first = _run_starts(len(ends) - 1)
        last = np.minimum(first + RUN_WORDS, len(ends) - 1)
        most = max(most, ((sums[ends[last]] - sums[ends[first]]) / (ends[last] - ends[first])).max())
    return float(1 / (1 + np.exp(-np.clip(most + bias, -30, 30))))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Score column, 0 to 1, higher for more toxic; null and empty texts score 0."""
    value, bias = model.projected(), model.bias

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_score(t.as_py() or "", value, bias) for t in batch], pa.float64())

    return score(text)


def fit_on_tables(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from at most ``SAMPLE_ROWS`` labelled texts a class, outside held-out fold 1 of 3."""
    return fit_toxicity(
        *labelled_sample(
            documents,
            labels.where(fold("doc_id", 3) != 1),
            "toxic",
            rows_per_class=SAMPLE_ROWS,
        )
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted`` (1 from 0.7).

    ``held_out`` marks the third of the documents whose labels the model never saw.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_tables(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
