"""Text quality by compression: is a text shorter next to good writing or next to bad?

Two Zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text is cut into blocks and every block is compressed
with both; a block that resembles good writing compresses better with the good
dictionary.  The difference of the two total sizes, divided by their sum, is the
evidence, and a logistic curve fitted on labelled texts that were not used for
the dictionaries turns it into a score from 0 to 1.

Blocks keep the dictionaries decisive throughout a long text: without them a
text would soon compress against its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.samples import fold, labelled_sample, logistic_fit
from linkrank.sources.tables import read_table

# Labelled texts of each class that a model learns from.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 512
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the calibration ``(intercept, slope)`` of the size difference."""

    good: bytes
    bad: bytes
    calibration: tuple[float, float]


def _compressors(good: bytes, bad: bytes):
    import zstandard

    out = []
    for content in (good, bad):
        if len(content) < 8:
            out.append(zstandard.ZstdCompressor(level=LEVEL))
            continue
        d = zstandard.ZstdCompressionDict(content)
        d.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d))
    return out


def _evidence(text: str, compressors) -> float:
    """Normalised size difference in -1..1, positive for good writing; 0 for an empty text."""
    data = text.encode("utf-8", "replace")
    if not data:
        return 0.0
    good = bad = 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        good += len(compressors[0].compress(block))
        bad += len(compressors[1].compress(block))
    return (bad - good) / (bad + good)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary of ``texts``; too few texts to train on become its raw content."""
    import zstandard

    data = [t.encode("utf-8", "replace") for t in texts]
    blocks = [d[at : at + BLOCK_BYTES] for d in data for at in range(0, len(d), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8, f=20, accel=4).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[:DICTIONARY_BYTES]


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Dictionaries from the even rows of each class, calibration from the odd ones.

    With one class missing there is nothing to tell apart and every score is 0.5.
    """
    good = [t for t, y in zip(texts, labels) if y == 1]
    bad = [t for t, y in zip(texts, labels) if y == 0]
    if not good or not bad:
        return QualityModel(b"", b"", (0.0, 0.0))
    dictionaries = [_dictionary(part[::2]) for part in (good, bad)]
    compressors = _compressors(*dictionaries)
    held = [(t, 1) for t in good[1::2] or good] + [(t, 0) for t in bad[1::2] or bad]
    x = [(1.0, 100 * _evidence(t, compressors)) for t, _ in held]
    intercept, slope = logistic_fit(x, [y for _, y in held])
    return QualityModel(*dictionaries, (float(intercept), 100 * float(slope)))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Score column, 0 to 1, higher for better writing; null texts count as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import math

        compressors = _compressors(model.good, model.bad)
        intercept, slope = model.calibration
        for batch in batches:
            yield pa.array(
                [
                    1 / (1 + math.exp(-max(-30.0, min(30.0, intercept + slope * _evidence(t.as_py() or "", compressors)))))
                    for t in batch
                ],
                pa.float64(),
            )

    return score(text)


def fit_on_tables(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Model from at most ``SAMPLE_ROWS`` labelled texts a class, outside held-out fold 1 of 3."""
    return fit_quality(
        *labelled_sample(
            documents,
            labels.where(fold("doc_id", 3) != 1),
            "quality",
            rows_per_class=SAMPLE_ROWS,
        )
    )


def keep_good_documents(
    documents: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, unchanged.

    The model learns from the texts of ``labelled``, or of ``documents`` themselves.
    All columns pass through, whatever their names.  Null and empty texts score
    as the calibration's intercept says.
    """
    model = fit_on_tables(documents if labelled is None else labelled, labels)
    return documents.where(quality_score("text", model) >= threshold)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the third of the documents whose labels the model never saw.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_tables(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
