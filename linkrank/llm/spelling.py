"""Groups the spelling variants of a corpus's vocabulary: words that are one edit apart.

Two words one edit apart agree in their first half or in their last half.  So every word
is filed under both halves, and only words of one file are compared: what is left of them
beside the shared half is sorted and searched as follows.

In a sorted list, words with the same beginning lie side by side, and the common prefixes of
neighbours tell where such a range ends.  The edit distances between a searched word and a
prefix form a row of a matrix, of which three cells around the diagonal can be one or less.
That row is computed once for a range and carried on to the longer prefixes in it; a range
whose cells all exceed one is skipped with everything in it.  The search takes all words of
many files a letter at a time, in numpy.

A file with very many words is divided again by the halves of what is left, until no file is
large, so one popular beginning never becomes one large task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import discard, saved
from linkrank.sources.tables import read_table

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# One distinct word of a document in this many has a letter removed.
MISPELT = 97
SHORTEST_WORD = 5
FEWEST_USES = 3
# A form is used at least this many times as often as its variant.
DOMINANCE = 2
# A task hands on its word counts when it holds this many.
COUNTED_WORDS = 200_000
# Files with more words than this are divided again.
LARGEST_FILE = 50_000
# Words searched at once, which bounds the memory of a task.
BLOCK = 8_192


def words_of(doc_id: object, text: str) -> Iterator[tuple[str, int]]:
    """Words of a text with their number, A to Z in lower case, some of them misspelt.

    Where 97 divides the CRC-32 of ``<doc_id>:<word>``, the letter at that number modulo the
    word's length is missing.
    """
    lowered = text.encode("utf-8", "replace").lower().decode()
    for word, times in Counter(LETTERS.findall(lowered)).items():
        code = crc32(f"{doc_id}:{word}".encode())
        if code % MISPELT == 0:
            gap = code % len(word)
            word = word[:gap] + word[gap + 1 :]
        yield word, times


def vocabulary(documents: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_USES) -> DataFrame:
    """``word, n`` of the words with ``shortest`` letters and ``fewest`` uses or more; null texts have none."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for word, times in words_of(doc_id, text.as_py()):
                    if len(word) >= shortest:
                        counts[word] += times
                if len(counts) >= COUNTED_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def filed(rows: DataFrame) -> DataFrame:
    """Rows of a file (``file, rest, shorter, word, n``) filed under the halves of ``rest``.

    ``shorter`` is the length of the shorter one of two words that may meet in the file;
    a ``rest`` has that length or one letter more.
    """
    half = F.floor(F.col("shorter") / 2).cast("int")
    length = F.length("rest")
    first = F.struct(
        F.concat("file", F.lit("<"), F.substring("rest", F.lit(1), half)).alias("file"),
        F.substring("rest", half + 1, length).alias("rest"),
        (F.col("shorter") - half).alias("shorter"),
    )
    cut = length - F.col("shorter") + half
    last = F.struct(
        F.concat("file", F.lit(">"), F.substring("rest", cut + 1, length)).alias("file"),
        F.substring("rest", F.lit(1), cut).alias("rest"),
        half.alias("shorter"),
    )
    return rows.select(F.explode(F.array(first, last)).alias("f"), "word", "n").select("f.*", "word", "n")


def files(words: DataFrame, largest: int = LARGEST_FILE) -> DataFrame:
    """``file, rest, shorter, word, n``: ``words`` in each file that they may share with a word one edit away."""
    length = F.length("word")
    rows = words.select(F.explode(F.array(length, length - 1)).alias("shorter"), F.col("word").alias("rest"), "word", "n")
    rows = filed(rows.withColumn("file", F.col("shorter").cast("string")))
    done = None
    while True:
        rows = saved(rows, "word_files")
        # With one letter left, a file holds at most the alphabet and its pairs.
        sizes = rows.groupBy("file").agg(F.count(F.lit(1)).alias("words"), F.max("shorter").alias("left"))
        large = saved(sizes.where(f"words > {largest} and left > 1").select("file"), "large_files")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, "file", "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = filed(rows.join(large, "file", "left_semi"))


def one_edit_apart(keys: list[str], rests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ordered pairs with equal keys whose rests are exactly one edit apart.

    The lists are sorted by key, then by rest.
    """
    count = len(rests)
    lengths = np.fromiter(map(len, rests), np.int64, count)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    # Three zeros behind the last letter, as a searched word is read past its end.
    letters = np.frombuffer("".join(chain(rests, ("\0\0\0",))).encode("utf-32-le"), np.uint32)

    def letter(word: np.ndarray, place: int) -> np.ndarray:
        """Letters at ``place`` of the numbered words, 0 beyond their end."""
        return np.where(lengths[word] > place, letters[np.minimum(starts[word] + place, len(letters) - 1)], 0)

    # common[i]: letters that words i - 1 and i begin with; -1 between two keys.
    common = np.full(count, -1, np.int64)
    alike = np.flatnonzero(np.fromiter((a == b for a, b in zip(keys, keys[1:])), bool, count - 1)) + 1
    depth = 0
    while len(alike):
        common[alike] = depth
        a, b = letter(alike - 1, depth), letter(alike, depth)
        alike = alike[(a == b) & (a > 0)]
        depth += 1

    found = []
    group_starts = np.flatnonzero(common < 0)
    group_of = np.cumsum(common < 0) - 1
    for block in range(0, count, BLOCK):
        # Each row is a searched word and a range of words with a common prefix; the cells are the
        # edits between that prefix and the word's first depth - 1, depth and depth + 1 letters.
        word = np.arange(block, min(count, block + BLOCK))
        begin = group_starts[group_of[word]]
        left, middle, right = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
        depth = 0
        while len(word):
            ends = np.flatnonzero(common < depth)
            after = np.searchsorted(ends, begin, side="right")
            end = np.append(ends, count)[after]
            # The range's first word may be the prefix itself.
            spare = lengths[word] - depth
            edits = np.select([spare == -1, spare == 0, spare == 1], [left, middle, right], 2)
            hit = (lengths[begin] == depth) & (edits == 1)
            found.append((word[hit], begin[hit]))
            # One row for each next letter that occurs in the range.
            openings = np.flatnonzero((common <= depth) & (lengths > depth))
            low, high = np.searchsorted(openings, begin), np.searchsorted(openings, end)
            times = high - low
            parent = np.repeat(np.arange(len(word)), times)
            if not len(parent):
                break
            step = np.arange(len(parent)) - np.repeat(np.cumsum(times) - times, times)
            begin = openings[low[parent] + step]
            word, left, middle, right = word[parent], left[parent], middle[parent], right[parent]
            new = letter(begin, depth)
            before = letter(word, depth - 1) if depth else np.zeros(len(word), np.uint32)
            new_left = np.minimum(left + (new != before), middle + 1)
            new_middle = np.minimum(np.minimum(middle + (new != letter(word, depth)), right + 1), new_left + 1)
            new_right = np.minimum(right + (new != letter(word, depth + 1)), new_middle + 1)
            near = np.minimum(np.minimum(new_left, new_middle), new_right) <= 1
            word, begin = word[near], begin[near]
            left, middle, right = new_left[near], new_middle[near], new_right[near]
            depth += 1
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2


def near_words(rows: DataFrame) -> DataFrame:
    """``word, near, near_n`` of every two words in ``files`` that are one inserted, deleted or replaced letter apart, both ways."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            a, b = one_edit_apart(table["file"].to_pylist(), table["rest"].to_pylist())
            names, uses = table["word"].combine_chunks(), table["n"].combine_chunks()
            for at in range(0, len(a), BLOCK):
                mine, near = pa.array(a[at : at + BLOCK]), pa.array(b[at : at + BLOCK])
                yield pa.RecordBatch.from_arrays([names.take(mine), names.take(near), uses.take(near)], schema=schema)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * BLOCK:
                table = pa.Table.from_batches(held)
                # The last file may go on in the next batch.
                last = table["file"][-1].as_py()
                whole = int(np.searchsorted(np.array(table["file"].to_pylist(), object) == last, True))
                if whole:
                    yield from pairs(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))

    ordered = rows.select("file", "rest", "word", "n").repartition("file").sortWithinPartitions("file", "rest")
    return ordered.mapInArrow(search, "word string, near string, near_n bigint").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the form at the end of each word's chain.

    Chains are followed in steps that double in length.  They have no loops, since a form is
    used more often than its variant.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        further = saved(
            roots.join(onward, F.col("root") == F.col("via"), "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")),
            "roots",
        )
        discard(roots)
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_spellings(
    documents: DataFrame, *, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_USES, largest_file: int = LARGEST_FILE
) -> DataFrame:
    """Every word of the vocabulary of ``documents`` (``doc_id, text``) with the usual spelling it stands for.

    Returns ``word, form, root, n, n_near, form_n``.  ``n_near`` counts the words exactly one
    edit away.  ``form`` is the most used of them (ties: the first by code point) if it has at
    least twice the word's uses, else null; ``root`` follows forms to the last.

    Null and empty texts have no words, and a repeated row counts again.  Without any words the
    result is empty.
    """
    words = saved(vocabulary(documents, shortest, fewest), "vocabulary")
    rows = files(words, largest_file)
    near = near_words(rows).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")
    )
    usual = -F.col("best.minus_n") >= DOMINANCE * F.col("n")
    forms = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    discard(rows)
    discard(words)
    roots = with_roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(read_table(spark, data_dir, "documents"))
