"""Document fingerprints that stay close when a text is edited.

Byte triplets are hashed into buckets and counted; each bucket is encoded by the
quartile its count falls in, two bits a bucket, behind a code for the length.
Digests are compared bucket by bucket: the differences in quartile add up, large
ones counting more, and the sum is scaled to a likeness from 0 to 1.

Triplets take their bytes from a window instead of side by side.  Neighbouring
letters mostly tell a text's language; letters a few places apart tell the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_path
from linkrank.sources.tables import read_table

BUCKETS = 256
# Distances of a triplet's second and third byte from its first.
TRIPLETS = ((4, 9), (5, 11), (7, 13))
# Cost of two buckets that are 0 to 3 quartiles apart.
QUARTILE_COST = np.array([0, 1, 2, 6])
# Mean cost a bucket at which two digests have nothing in common.
UNLIKE = 1.75
LENGTH_COST = 4


def fingerprint(text: str) -> str:
    """Digest of ``text`` in lower-case hexadecimal; texts too short for a triplet keep their bytes' hash.

    Equal texts have equal digests.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (second, third) in enumerate(TRIPLETS, 1):
        n = len(data) - third
        if n > 0:
            mixed = data[:n] * np.uint32(0x9E3779B1) + data[second : second + n] * np.uint32(0x85EBCA6B)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35 + 2 * salt)
            mixed += data[third:] * np.uint32(0x27D4EB2F)
            mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x165667B1)
            counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    if not counts.any():
        body = np.frombuffer((sha256(data.tobytes()).digest() * 2)[: BUCKETS // 4], np.uint8)
    else:
        quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8)
        body = codes[0::4] << 6 | codes[1::4] << 4 | codes[2::4] << 2 | codes[3::4]
    length = min(255, round(8 * np.log2(1 + len(data))))
    return f"{length:02x}" + body.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 for digests of unrelated texts."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    cost = 0
    for shift in (0, 2, 4, 6):
        p, q = ((v[1:] >> shift & 3).astype(int) for v in (x, y))
        cost += QUARTILE_COST[np.abs(p - q)].sum()
    cost += min(LENGTH_COST * abs(int(x[0]) - int(y[0])), BUCKETS // 4)
    return float(max(0.0, 1 - cost / (UNLIKE * BUCKETS)))


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = pa.schema(
    [
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compare(text: str, own: str, following: str, next_print: str) -> dict:
    edited = half_replaced(text, following)
    edited_print = fingerprint(edited)
    return {
        "n_chars": len(text),
        "edited_sha256": sha256(edited.encode("utf-8", "replace")).hexdigest(),
        "fingerprint": own,
        "edited_fingerprint": edited_print,
        "near_edited": likeness(own, edited_print),
        "near_next": likeness(own, next_print),
    }


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text, of an edited copy, and how close it is to that and to the next text.

    Documents are taken in ascending ``doc_id`` (repeated ids by their text), the
    first following the last; an edited copy has its last half replaced by the start
    of the next text.  Null texts count as empty.

    The texts are range-partitioned by id once.  A task compares each text with the
    next one as they stream by; only the last text of each partition waits for the
    first one of the next, and those few pairs are compared in a second step.
    """
    id_type = documents.schema["doc_id"].dataType
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, schema = None, None
        for batch in batches:
            ids, part = batch.column("doc_id"), batch.column("part")
            schema = pa.schema(
                [("doc_id", ids.type), ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string()), *RESULT]
            )
            out = []
            for n, value in enumerate(batch.column("text")):
                text = value.as_py()
                own = fingerprint(text)
                if last is None:
                    out.append({"doc_id": ids[n].as_py(), "part": part[n].as_py(), "first_text": text})
                else:
                    out.append({"doc_id": last[0], "part": last[1]} | _compare(last[2], last[3], text, own))
                last = ids[n].as_py(), part[n].as_py(), text, own
            yield pa.RecordBatch.from_pylist(out, schema)
        if last:
            yield pa.RecordBatch.from_pylist([{"doc_id": last[0], "part": last[1], "last_text": last[2]}], schema)

    fields = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    path = scratch_path(documents.sparkSession, "fingerprints")
    ordered.mapInArrow(
        compare, f"doc_id {id_type.simpleString()}, part int, first_text string, last_text string, {fields}"
    ).write.parquet(path)
    done = documents.sparkSession.read.parquet(path)
    names = [f.name for f in RESULT]
    complete = done.where("fingerprint is not null").select("doc_id", *names)

    # One number per partition that has rows; each is followed by the next, the last by the first.
    parts = sorted(r[0] for r in done.where("first_text is not null").select("part").collect())
    if not parts:
        return complete
    follows = documents.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int"
    )
    firsts = done.where("first_text is not null").select(F.col("part").alias("next_part"), "first_text")
    pairs = done.where("last_text is not null").select("doc_id", "part", "last_text").join(follows, "part").join(firsts, "next_part")

    @F.arrow_udf(f"struct<{fields.replace(', ', ',').replace(' ', ':')}>")
    def compare_pair(last: pa.Array, first: pa.Array) -> pa.Array:
        texts = zip(last.to_pylist(), first.to_pylist())
        return pa.array([_compare(a, fingerprint(a), b, fingerprint(b)) for a, b in texts], pa.struct(list(RESULT)))

    seams = pairs.select("doc_id", compare_pair("last_text", "first_text").alias("r")).select("doc_id", "r.*")
    return complete.unionByName(seams)


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
