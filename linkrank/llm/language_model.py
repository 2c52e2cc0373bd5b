"""Log-probability of texts by logistic context mixing over the bits of their words.

A text is modelled as its lower-case words, each spelt out byte by byte with a mark at
its end, and one end of text.  Every bit is predicted by several counters, one for the
whole word so far and others for its last few bytes, kept in hashed tables.  A logistic
mixer combines them with weights from a gate that knows how much the longest contexts
have seen, and a last table refines the mixed probability by how such predictions
turned out.  Mixer and refinement learn online, word by word in small batches.

Since no such context reaches beyond a word, all that these predictors learn from a
corpus follows from its word counts: every occurrence in every training document counts,
but each distinct word is learnt, and later scored, only once per task.

Before a word is spelt, one more bit says whether it is the word that the words before
it foretell.  Hashed tables of all training texts remember which word followed the last
three words, and which the last one.  How far they are trusted depends on how often they
were right, for the text at hand and on training texts that join the tables only after
that.  So copies and quotations of known passages cost few bits.

The plain baseline beside it is a unigram model of the words with add-one smoothing.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import saved
from linkrank.llm.samples import fold
from linkrank.sources.tables import read_table

# Bytes of each predictor's context; 0 is the whole word so far.
ORDERS = (0, 4, 3, 2, 1)
TABLE_BITS = 21
GATES, LEVELS = 64, 33
WORDS_PER_TASK = 250_000
SLICE = 1 << 17
BATCH_WORDS = 20_000
# The commonest words go to every task with their counts; all others are joined.
COMMON_WORDS = 500_000
WORDS_KEPT = 500_000
# Counts are sent to the tasks in steps of a tenth of their size, up to the largest 64-bit number.
COUNT_STEPS = 2 ** (np.arange(8 * 64 + 1) / 8) - 1
WORD_END, TEXT_END = b" ", b"\n"
# Preceding words of each context that foretells a word, and the bits of its table's rows.
PAST = ((3, 22), (1, 18))
# A row holds 6 bits of confidence above 26 bits of the foretold word's hash.
SURE, WORD_BITS = 63, 26
SURENESS = np.array([0, 1, 2, 5, 17])
TRUST_LEVELS = len(SURENESS) ** 2 * 4
# One training document of so many joins these tables last, to see before how far to trust them.
KEPT_OUT = 8
DOCS_AT_ONCE = 500


def tokens(text: str | None) -> list[bytes]:
    """Words of ``text`` between ASCII white space, A-Z in lower case, then the end of text."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), TEXT_END]


@dataclass(frozen=True)
class Spelling:
    """Bytes of some words laid end to end, with each byte's word, context hashes and table rows."""

    data: np.ndarray
    word: np.ndarray
    contexts: list[np.ndarray]

    @classmethod
    def of(cls, words: list[bytes]) -> Spelling:
        data = np.frombuffer(b"".join(w + WORD_END for w in words), np.uint8).astype(np.uint64)
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.arange(len(data)) - start
        contexts = []
        for order in ORDERS:
            if order:
                mixed = np.full(len(data), order, np.uint64)
                for back in range(1, order + 1):
                    byte = np.zeros(len(data), np.uint64)
                    byte[back:] = data[:-back] if back < len(data) else 0
                    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ (np.where(place >= back, byte, 0).astype(np.uint64) + np.uint64(1))
            else:
                # Prefix sums of bytes times powers hash every prefix in one go; odd numbers have inverses.
                base = 0x9E3779B97F4A7C15
                powers = np.cumprod(np.full(len(data), base, np.uint64))
                inverse = np.cumprod(np.full(len(data), pow(base, -1, 1 << 64), np.uint64))
                sums = np.cumsum((data + np.uint64(1)) * powers) - (data + np.uint64(1)) * powers
                mixed = (sums - sums[start]) * inverse[start]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            contexts.append(mixed ^ (mixed >> np.uint64(29)))
        return cls(data, word, contexts)

    def steps(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each of the 8 bits of every byte: the bit, and the row of each predictor's table."""
        known = np.ones(len(self.data), np.uint64)
        for n in range(7, -1, -1):
            bit = (self.data >> np.uint64(n)) & np.uint64(1)
            spread = known * np.uint64(0x94D049BB133111EB)
            yield bit.astype(np.int64), [((c ^ spread) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for c in self.contexts]
            known = known * np.uint64(2) + bit


class Shipped:
    """An array that goes to the tasks compressed; young tables are mostly empty."""

    def __init__(self, array: np.ndarray):
        self.shape, self.dtype = array.shape, array.dtype
        self.data = zlib.compress(array.tobytes(), 1)

    def array(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.data), self.dtype).reshape(self.shape)


@dataclass(frozen=True)
class MixingModel:
    """``counts`` (predictor, table row, bit) in steps, mixer ``weights`` and the refining table's counts."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _count_bits(words: list[bytes], times: np.ndarray, counts: np.ndarray) -> None:
    spelling = Spelling.of(words)
    weight = times[spelling.word]
    for bit, rows in spelling.steps():
        for table, row in zip(counts, rows):
            np.add.at(table, (row, bit), weight)


def _in_steps(counts: np.ndarray) -> np.ndarray:
    return np.rint(8 * np.log2(counts + 1.0)).astype(np.uint16)


def _inputs(rows: list[np.ndarray], bit: np.ndarray, counts: np.ndarray, leave_out: int):
    """Each predictor's log-odds, and the gate; ``leave_out`` occurrences of the bit are taken off."""
    x = np.empty((len(bit), len(ORDERS) + 1))
    x[:, -1] = 0.3
    gate = np.zeros(len(bit), np.int64)
    for n, (table, row) in enumerate(zip(counts, rows)):
        seen = COUNT_STEPS[table[row]]
        if leave_out:
            seen[np.arange(len(bit)), bit] = np.maximum(0, seen[np.arange(len(bit)), bit] - leave_out)
        x[:, n] = np.log((seen[:, 1] + 0.02) / (seen[:, 0] + 0.02))
        if n < 2:
            gate = gate * 8 + np.minimum(np.log2(seen.sum(axis=1) + 1), 7).astype(np.int64)
    return x, gate


def _level(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(logit * 2) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def _squash(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -14, 14)))


def fit_mixer(words: list[bytes], times: np.ndarray, counts: np.ndarray, seed: int = 5):
    """Weights and refining counts learnt online from ``words``, each seen as if met anew.

    Each gate keeps the curvature of its errors so far, so its weights settle in one pass.
    """
    size = len(ORDERS) + 1
    weights = np.full((GATES, size), 0.25)
    curve = np.tile(np.eye(size), (GATES, 1, 1))
    refined = np.zeros((GATES, LEVELS, 2))
    order = np.random.default_rng(seed).permutation(len(words))
    step = min(BATCH_WORDS // 10, max(1, len(words) // 20))
    for begin in range(0, len(order), step):
        batch = order[begin : begin + step]
        spelling = Spelling.of([words[n] for n in batch])
        weight = times[batch][spelling.word].astype(np.float64)
        for bit, rows in spelling.steps():
            x, gate = _inputs(rows, bit, counts, 1)
            logit = (x * weights[gate]).sum(axis=1)
            chance = _squash(logit)
            np.add.at(refined, (gate, _level(logit), bit), weight)
            error, bend = weight * (bit - chance), weight * chance * (1 - chance)
            gradient = np.stack([np.bincount(gate, error * x[:, n], GATES) for n in range(size)], axis=1)
            for n in range(size):
                for m in range(n, size):
                    added = np.bincount(gate, bend * x[:, n] * x[:, m], GATES)
                    curve[:, n, m] += added
                    curve[:, m, n] = curve[:, n, m]
            weights += np.linalg.solve(curve, gradient[:, :, None])[:, :, 0]
    return weights, refined


def word_scores(words: list[bytes], model: MixingModel) -> np.ndarray:
    """log10 probability of each word under the model."""
    out = np.zeros(len(words))
    for begin in range(0, len(words), BATCH_WORDS):
        part = words[begin : begin + BATCH_WORDS]
        spelling = Spelling.of(part)
        total = np.zeros(len(spelling.data))
        for bit, rows in spelling.steps():
            x, gate = _inputs(rows, bit, model.counts, 0)
            logit = (x * model.weights[gate]).sum(axis=1)
            mixed = _squash(logit)
            seen = model.refined[gate, _level(logit)]
            history = seen.sum(axis=1)
            # The refinement has as much say as it has seen, half at most.
            share = 0.5 * history / (history + 100)
            one = (1 - share) * mixed + share * (seen[:, 1] + mixed) / (history + 1)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        out[begin : begin + BATCH_WORDS] = np.bincount(spelling.word, total, len(part))
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """``word, times`` over all rows of ``texts`` (``text``), ends of text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "times"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(tokens(text.as_py()))
                if len(found) > WORDS_KEPT:
                    yield rows()
                    found.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def _gathered(tables: DataFrame, size: int, combine: np.ufunc, kind: type = np.uint32, finish=np.asarray) -> np.ndarray:
    """One array of ``size`` numbers made of the partial ones of ``kind`` that tasks yield as ``at, part``.

    ``finish`` is applied to the combined numbers before they leave the tasks.
    """

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column("at").to_pylist(), batch.column("part")):
                part = np.frombuffer(part.as_py(), kind)
                joined[at] = combine(joined[at], part) if at in joined else part
        for at, part in joined.items():
            yield pa.RecordBatch.from_pydict({"at": pa.array([at]), "part": pa.array([finish(part).tobytes()], pa.binary())})

    whole = finish(np.zeros(size, kind))
    for row in tables.repartition(8, "at").mapInArrow(join_parts, "at bigint, part binary").toLocalIterator():
        part = np.frombuffer(row["part"], whole.dtype)
        whole[row["at"] : row["at"] + len(part)] = part
    return whole


def _slices(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(table), SLICE):
        part = table[at : at + SLICE]
        if part.any():
            yield pa.RecordBatch.from_pydict({"at": pa.array([at]), "part": pa.array([part.tobytes()], pa.binary())})


def fit_language_model(counted: DataFrame, distinct: int) -> MixingModel:
    """Model of all ``distinct`` words of ``counted``; tasks build partial tables that are added up."""
    shape = (len(ORDERS), 1 << TABLE_BITS, 2)

    def partial_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.uint64)
        for batch in batches:
            times = batch.column("times").to_numpy()
            for begin in range(0, len(times), BATCH_WORDS):
                words = batch.column("word").slice(begin, BATCH_WORDS).to_pylist()
                _count_bits(words, times[begin : begin + BATCH_WORDS].astype(np.uint64), counts)
        yield from _slices(counts.reshape(-1))

    spread = counted.repartition(max(1, -(-distinct // WORDS_PER_TASK)), "word")
    tables = spread.mapInArrow(partial_tables, "at bigint, part binary")
    counts = _gathered(tables, int(np.prod(shape)), np.add, np.uint64, _in_steps).reshape(shape)
    shipped = Shipped(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times = [], []
        for batch in batches:
            words += batch.column("word").to_pylist()
            times += batch.column("times").to_pylist()
        if words:
            weights, refined = fit_mixer(words, np.array(times), shipped.array())
            yield pa.RecordBatch.from_pydict(
                {"share": pa.array([float(sum(times))]), "weights": pa.array([weights.tobytes()], pa.binary()), "refined": pa.array([refined.tobytes()], pa.binary())}
            )

    weights, refined, total = np.zeros((GATES, len(ORDERS) + 1)), np.zeros((GATES, LEVELS, 2)), 0.0
    for row in spread.mapInArrow(learn, "share double, weights binary, refined binary").collect():
        weights += row["share"] * np.frombuffer(row["weights"]).reshape(weights.shape)
        refined += np.frombuffer(row["refined"]).reshape(refined.shape)
        total += row["share"]
    return MixingModel(counts, weights / total if total else weights + 0.25, refined)


class Lexicon:
    """Numbers of the words met in a task, with each one's hash and whatever ``describe`` adds.

    It starts afresh when it holds ``WORDS_KEPT`` words.
    """

    def __init__(self, describe=None):
        self.describe, self.number = describe, {}
        self.hashes, self.more = np.zeros(0, np.uint64), None

    def read(self, texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
        """Tokens of each text, and for all tokens in a row their word numbers and places in the text."""
        import xxhash

        split = [tokens(t) for t in texts]
        flat = [w for words in split for w in words]
        if len(self.number) > WORDS_KEPT:
            self.__init__(self.describe)
        new = [w for w in dict.fromkeys(flat) if w not in self.number]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new))
        self.hashes = np.concatenate([self.hashes, hashes])
        if self.describe:
            more = self.describe(new)
            self.more = more if self.more is None else np.concatenate([self.more, more], axis=1)
        sizes = np.array([len(words) for words in split])
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return split, np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat)), place


def past_rows(hashes: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """For each context of ``PAST``, the table row of every token; tables lie end to end."""
    out, offset = [], 0
    for words, bits in PAST:
        mixed = np.full(len(hashes), words, np.uint64)
        for back in range(1, words + 1):
            before = np.zeros(len(hashes), np.uint64)
            before[back:] = hashes[:-back]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.where(place >= back, before, np.uint64(back))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
        out.append((mixed >> np.uint64(64 - bits)).astype(np.int64) + offset)
        offset += 1 << bits
    return out


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.uint32)


def remember_words(hashes: np.ndarray, place: np.ndarray, foretold: np.ndarray, sure: np.ndarray) -> None:
    """Note in ``foretold`` which word follows each context; a word holds its row while it leads."""
    word = _short(hashes)
    for row in past_rows(hashes, place):
        same = foretold[row] == word
        np.add.at(sure, row[same], 1)
        np.subtract.at(sure, row[~same], 1)
        free = ~same & (sure[row] < 0)
        row, follows = row[free], word[free]
        foretold[row], sure[row] = follows, 0
        np.add.at(sure, row[foretold[row] == follows], 1)


def foretell(hashes: np.ndarray, place: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token is the one foretold, and the trust level; level 0 is no foretelling."""
    word = _short(hashes)
    long, short = (table[row] for row in past_rows(hashes, place))
    levels = [np.searchsorted(SURENESS, t >> WORD_BITS, side="right") - 1 for t in (long, short)]
    mask = np.uint32((1 << WORD_BITS) - 1)
    levels[1] = np.where((levels[0] > 0) & ((long ^ short) & mask != 0), 0, levels[1])
    hit = (np.where(levels[0] > 0, long, short) & mask) == word
    known = (levels[0] > 0) | (levels[1] > 0)
    hit &= known
    right = np.zeros(len(hit), np.int64)
    for back in (1, 2):
        right[back:] += back * (hit[:-back] & (place[back:] >= back))
    return hit, np.where(known, (levels[0] * len(SURENESS) + levels[1]) * 4 + right, 0)


def learn_sequences(training: DataFrame) -> tuple[Shipped, np.ndarray]:
    """Table of the words that contexts foretell, and per trust level how often they are right."""
    kept_out = F.pmod(F.xxhash64("doc_id"), F.lit(KEPT_OUT)) == 0
    size = sum(1 << bits for _, bits in PAST)

    def remember(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, foretold, sure = Lexicon(), np.zeros(size, np.uint32), np.full(size, -1, np.int32)
        for batch in batches:
            for begin in range(0, len(batch), DOCS_AT_ONCE):
                _, numbers, place = lexicon.read(batch.column("text").slice(begin, DOCS_AT_ONCE).to_pylist())
                remember_words(lexicon.hashes[numbers], place, foretold, sure)
        # The surer of two tasks' words wins, whatever order they come in.
        yield from _slices(np.clip(sure, 0, SURE).astype(np.uint32) << np.uint32(WORD_BITS) | np.where(sure > 0, foretold, 0).astype(np.uint32))

    def told(texts: DataFrame) -> np.ndarray:
        return _gathered(texts.select("text").mapInArrow(remember, "at bigint, part binary"), size, np.maximum)

    known = told(training.where(~kept_out))
    table = Shipped(known)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen, right = Lexicon(), np.zeros(TRUST_LEVELS, np.int64), np.zeros(TRUST_LEVELS, np.int64)
        foretold = table.array()
        for batch in batches:
            for begin in range(0, len(batch), DOCS_AT_ONCE):
                _, numbers, place = lexicon.read(batch.column("text").slice(begin, DOCS_AT_ONCE).to_pylist())
                hit, level = foretell(lexicon.hashes[numbers], place, foretold)
                seen += np.bincount(level, minlength=TRUST_LEVELS)
                right += np.bincount(level[hit], minlength=TRUST_LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(TRUST_LEVELS), "seen": seen, "right": right})

    judged = training.where(kept_out).select("text").mapInArrow(judge, "level bigint, seen bigint, right bigint")
    trust = np.full(TRUST_LEVELS, 0.1)
    for row in judged.groupBy("level").agg(F.sum("seen").alias("seen"), F.sum("right").alias("right")).collect():
        trust[row["level"]] = (row["right"] + 0.1) / (row["seen"] + 1)
    trust[0] = 0
    return Shipped(np.maximum(known, told(training.where(kept_out)))), trust


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Both models' log10 probability of every text of ``documents`` (``doc_id, text``).

    Everything is learnt from all of ``training`` (``doc_id, text``).  Returns ``doc_id,
    n_tokens, n_known`` (tokens that occur in training), ``train_tokens, base_score,
    score, bits_per_byte``.  Null texts count as empty: one end of text.
    """
    counted = saved(count_words(training), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    model = fit_language_model(counted, distinct)
    table, trust = learn_sequences(training)
    common = counted.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toLocalIterator()
    times = {bytes(r["word"]): r["times"] for r in common}
    counts, weights, refined = Shipped(model.counts), model.weights, model.refined
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        foretold, mixing = table.array(), MixingModel(counts.array(), weights, refined)
        lexicon = Lexicon(lambda words: np.stack([word_scores(words, mixing), np.array([times.get(w, 0) for w in words], float)]))
        for batch in batches:
            for begin in range(0, len(batch), DOCS_AT_ONCE):
                split, numbers, place = lexicon.read(batch.column("text").slice(begin, DOCS_AT_ONCE).to_pylist())
                spelt, seen = lexicon.more[:, numbers]
                hit, level = foretell(lexicon.hashes[numbers], place, foretold)
                chance = trust[level]
                found = np.log10(np.where(hit, chance, 0) + (1 - chance) * 10**spelt)
                starts = np.flatnonzero(place == 0)
                rows = {
                    "n_tokens": np.diff(np.r_[starts, len(place)]),
                    "n_common": np.add.reduceat((seen > 0).astype(np.int64), starts),
                    "common_score": np.add.reduceat(np.where(seen > 0, np.log10(seen + 1), 0), starts),
                    "score": np.add.reduceat(found, starts),
                    "n_bytes": np.array([sum(map(len, words)) + len(words) - 1 for words in split]),
                }
                ends = np.cumsum(rows["n_tokens"] - rows["n_common"])
                unseen = [w for words in split for w in words]
                unseen = [unseen[n] for n in np.flatnonzero(seen == 0)]
                rare = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(unseen, pa.binary()))
                ids = batch.column("doc_id").slice(begin, DOCS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rows.values()), rare], ["doc_id", *rows, "rare"])

    scored = documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_common bigint, common_score double, score double, n_bytes bigint, rare array<binary>"
    )
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counted, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("times") + 1)).alias("rare_score"))
    )
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from all but the held-out seventh."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_texts(documents, documents.where(fold("doc_id", 7) != 2))
    return scores.withColumn("held_out", fold("doc_id", 7) == 2)
