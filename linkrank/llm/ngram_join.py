"""Documents that share most of their word n-grams, joined exactly at any scale.

Two documents link when their sets of word n-grams have a Jaccard similarity of at
least ``threshold`` percent.  The join is a sparse product of the document-by-n-gram
matrix with itself.  Blocks of n-grams are multiplied apart, the overlap counts of each
pair of documents are added up over all blocks, and pairs whose count is below what their
sizes ask for are dropped before any full set is read.  Nothing is lost by what keeps the
product small:

* documents with equal sets are one row of the matrix (its smallest id stands for all);
* only the first n-grams of each set, rarest first, take part: sets that are similar
  enough must meet in those.  How common an n-gram is comes from a hashed count over
  all documents, so a passage that thousands of documents share is never looked up
  unless it is nearly all that a document has.  All that two sets can share beyond
  their last counted n-gram is what follows it in both;
* where many documents meet in an n-gram, each is first compared with one of them only,
  that with which it has most in common.  Pairs within one component add nothing, so just
  the pairs that still lie in different components are multiplied, all of them but those
  whose sets are told apart by parities: two sets differ in at least as many n-grams as
  in parities of hashed n-gram counts.

The remaining pairs are decided on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, discard, relabelled, saved, with_ids
from linkrank.sources.tables import read_table

WORDS = 4
THRESHOLD = 85
# Entries of the hashed n-gram counts, a table of fixed size whatever the data.
COUNT_BITS = 20
COUNT_CHUNK = 1 << 16
# Documents in more numbers than this meet a leader before they meet each other.
FEW_DOCUMENTS = 16
# Numbers of 64 parities each that are kept of such a document's set.
PARITIES = 8
# Words a task remembers the hashes of; the table starts afresh when full.
WORDS_KEPT = 250_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word sequences of ``text``, A-Z in lower case.

    Words are separated by ASCII white space.  A text with fewer words is one
    sequence; one without words has an empty set.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(codes))
    if not size:
        return codes
    mixed = codes[: len(codes) - size + 1] + np.uint64(size)
    for n in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[n : len(codes) - size + 1 + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def summarise_sets(documents: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Per row ``doc_id, n_shingles, set_key``, and in how many documents each n-gram bucket occurs."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes, counts, id_kind = WordHashes(), np.zeros(1 << COUNT_BITS, np.uint32), pa.int64()
        for batch in batches:
            id_kind = batch.column("doc_id").type
            sizes, keys, waiting = [], [], []
            for text in batch.column("text"):
                grams = shingle_set(text.as_py(), hashes, words)
                sizes.append(len(grams))
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                waiting.append(_bucket(grams))
                if len(waiting) == 2000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                    waiting = []
            if waiting:
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())],
                ["doc_id", "n_shingles", "set_key", "chunk", "counts"],
            )
        chunks = range(0, len(counts), COUNT_CHUNK)
        none = pa.nulls(len(chunks))
        yield pa.RecordBatch.from_arrays(
            [none.cast(id_kind), none.cast(pa.int64()), none.cast(pa.binary()), pa.array(chunks, pa.int32()), pa.array([counts[c : c + COUNT_CHUNK].tobytes() for c in chunks], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "chunk", "counts"],
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                part = np.frombuffer(counts.as_py(), np.uint32).astype(np.uint64)
                sums[chunk] = sums[chunk] + part if chunk in sums else part
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(list(sums), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())}
        )

    described = saved(
        documents.select("doc_id", "text").mapInArrow(
            describe, f"doc_id {id_type}, n_shingles bigint, set_key binary, chunk int, counts binary"
        ),
        "shingle-sets",
    )
    totals = np.zeros(1 << COUNT_BITS, np.uint64)
    parts = described.where("chunk is not null").select("chunk", "counts").repartition((1 << COUNT_BITS) // COUNT_CHUNK, "chunk")
    for row in parts.mapInArrow(add_up, "chunk int, counts binary").toLocalIterator():
        totals[row["chunk"] : row["chunk"] + COUNT_CHUNK] += np.frombuffer(row["counts"], np.uint64)
    return described.where("chunk is null").select("doc_id", "n_shingles", "set_key"), totals


def leading_grams(documents: DataFrame, counts: np.ndarray, words: int, threshold: int) -> DataFrame:
    """``gram, id, size, place`` of the n-grams in which similar enough sets must meet."""
    rarity = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column("doc_id")
            for begin in range(0, len(ids), 2000):
                grams, owners, sizes, places = [], [], [], []
                for n in range(begin, min(begin + 2000, len(ids))):
                    own = shingle_set(batch.column("text")[n].as_py(), hashes, words)
                    # A partner has at least threshold percent of this set, so it cannot miss all of these.
                    first = len(own) - (threshold * len(own) + 99) // 100 + 1 if len(own) else 0
                    order = np.lexsort((own, rarity[_bucket(own)]))[:first]
                    grams.append(own[order].view(np.int64))
                    owners.append(np.full(len(order), n))
                    sizes.append(np.full(len(order), len(own), np.int32))
                    places.append(np.arange(len(order), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams)), ids.take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places))],
                    ["gram", "id", "size", "place"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(lead, f"gram bigint, id {id_type}, size int, place int")


def set_parities(documents: DataFrame, words: int) -> DataFrame:
    """``id, parities``: for each bucket of hashed n-grams, whether the set has an odd number of them."""

    @F.arrow_udf("array<bigint>")
    def parities(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            rows = []
            for text in batch:
                buckets = (shingle_set(text.as_py(), hashes, words) % np.uint64(64 * PARITIES)).astype(np.int64)
                odd = np.bincount(buckets, minlength=64 * PARITIES) % 2
                rows.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.array(rows, pa.list_(pa.int64()))

    return documents.select(F.col("doc_id").alias("id"), parities("text").alias("parities"))


def _parities_allow(threshold: int) -> Column:
    """False only if the parities of both sides rule the threshold out; true where a side has none."""
    differing = sum((F.bit_count(F.get("l.parities", F.lit(n)).bitwiseXOR(F.get("r.parities", F.lit(n)))) for n in range(PARITIES)), F.lit(0))
    return F.coalesce(differing * (100 + threshold) <= (F.col("l.size") + F.col("r.size")) * (100 - threshold), F.lit(True))


def several_components(meetings: DataFrame) -> DataFrame:
    """``gram, main`` of n-grams whose documents lie in several components, with that of one of them."""
    mains = meetings.groupBy("gram").agg(
        F.min_by("component", F.xxhash64("id")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    return mains.where("low <> high").select("gram", "main")


def decide_pairs(pairs: DataFrame, documents: DataFrame, words: int, threshold: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose full sets reach the threshold."""

    @F.arrow_udf("binary")
    def full_set(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            yield pa.array([shingle_set(t.as_py(), hashes, words).tobytes() for t in batch], pa.binary())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(a, b):
            x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (left, right))
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= threshold * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    pairs = saved(pairs, "pairs")
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    texts = with_ids(documents.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
    sets = saved(texts.select("doc_id", full_set("text").alias("grams")), "pair-sets")
    found = pairs.join(sets.toDF("b", "grams_b"), "b").join(sets.toDF("a", "grams_a"), "a")
    found = saved(found.where(similar("grams_a", "grams_b")).select("a", "b"), "similar-pairs")
    for part in (pairs, ids, sets):
        discard(part)
    return found


def _sizes_allow(threshold: int) -> Column:
    return F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * threshold


def pairs_with_leaders(meetings: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: each document ``b`` with that leader of its n-grams which it meets most often.

    An n-gram's leader is the one of its documents in whose set it comes first.
    """
    # Rare n-grams of its own push the others back, so the least changed copy has them first.
    leader = F.min_by(F.struct("id", "size"), F.struct("place", F.xxhash64("id")))
    leaders = meetings.groupBy("gram").agg(leader.alias("l")).select("gram", "l.*")
    met = leaders.alias("l").join(meetings.alias("r"), "gram").where(_sizes_allow(threshold) & (F.col("l.id") != F.col("r.id")))
    overlaps = met.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b")).agg(F.count(F.lit(1)).alias("common"))
    return overlaps.groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a")).select("a", "b")


def pairs_apart(meetings: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: documents of different components whose overlap count leaves the threshold in reach."""
    # Of two documents in different components, one is outside the main component of their n-gram.
    apart = meetings.join(several_components(meetings), "gram")
    once = (F.col("r.component") == F.col("l.main")) | (F.col("l.id") < F.col("r.id"))
    met = apart.where("component <> main").alias("l").join(
        meetings.alias("r"),
        (F.col("l.gram") == F.col("r.gram")) & (F.col("l.component") != F.col("r.component")) & once & _sizes_allow(threshold) & _parities_allow(threshold),
    )
    turned = F.col("l.id") > F.col("r.id")

    def end(column: str, first: bool) -> Column:
        return F.when(turned == F.lit(first), F.col(f"r.{column}")).otherwise(F.col(f"l.{column}"))

    # What follows the last n-gram they meet in is all that a pair can share besides those counted.
    rest = [end("size", first) - end("place", first) - 1 for first in (True, False)]
    overlaps = met.groupBy(end("id", True).alias("a"), end("id", False).alias("b")).agg(
        F.count(F.lit(1)).alias("common"),
        F.min(rest[0]).alias("rest_a"),
        F.min(rest[1]).alias("rest_b"),
        F.max(F.col("l.size") + F.col("r.size")).alias("sizes"),
    )
    return overlaps.where((F.col("common") + F.least("rest_a", "rest_b")) * (100 + threshold) >= F.col("sizes") * threshold).select("a", "b")


def similar_documents(documents: DataFrame, *, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null texts and
    texts without words have no n-grams and link with nothing.  Rows that repeat an id
    count as one document and must have the same text.
    """
    sets, counts = summarise_sets(documents, words)
    owners = saved(
        sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("component_id")), "set-owners"
    )
    # Of equal sets only the owner's is looked at.
    distinct = with_ids(documents.select("doc_id", "text"), owners.select("component_id"))
    leading = saved(leading_grams(distinct, counts, words, threshold), "leading-grams")
    shared = leading.groupBy("gram").agg(F.count(F.lit(1)).alias("n_documents")).where("n_documents > 1")
    meetings = saved(leading.join(shared, "gram"), "meetings")
    discard(leading)

    members = meetings.select("*", F.col("id").alias("component"), F.lit(None).cast("array<bigint>").alias("parities"))
    crowded = members.where(F.col("n_documents") > FEW_DOCUMENTS)
    links = None
    if not crowded.isEmpty():
        links = decide_pairs(pairs_with_leaders(crowded, threshold), documents, words, threshold)
        labels = connected_components(links)
        crowded = relabelled(crowded, labels, "component")
        apart = saved(crowded.join(several_components(crowded), "gram").select("id").distinct(), "documents-apart")
        parities = set_parities(with_ids(documents.select("doc_id", "text"), apart).dropDuplicates(["doc_id"]), words)
        known = saved(labels.join(parities, "id", "full"), "labels")
        members = meetings.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        members = saved(members, "members")
    found = decide_pairs(pairs_apart(members, threshold), documents, words, threshold)
    labels = connected_components(found if links is None else links.unionByName(found))

    owners = saved(relabelled(owners, labels, "component_id"), "set-components")
    linked = sets.where("n_shingles > 0").join(owners, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def keep_one_per_group(documents: DataFrame, *, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``documents`` without those similar to one with a smaller id; rows are unchanged."""
    groups = similar_documents(documents, words=words, threshold=threshold)
    copies = saved(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return with_ids(documents, copies, "left_anti")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar_documents(read_table(spark, data_dir, "documents"))
