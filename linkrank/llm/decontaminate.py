"""Benchmark decontamination: find test items inside documents, typing errors and all.

An item counts as leaked when a passage of a document is within the item's error
budget, a share of its length in insertions, deletions and replacements.  By the
pigeonhole principle, an item cut into one piece more than its budget has at least
one piece that such a passage contains unchanged.  One Aho-Corasick automaton finds
all pieces of all items in one pass over a text; around each hit, Myers' bit-parallel
edit distance decides.

Texts and items are compared in lower case with every run of white space as one
blank, so line breaks and capitals do not hide a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

# Errors allowed per character of an item.
ERROR_RATE = 0.05
# Items matched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
SPACE = re.compile(r"\s+")

Item = tuple[int, str]


def normalise(text: str) -> str:
    return SPACE.sub(" ", text.lower()).strip()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of near-equal length that make up ``item``, with their positions."""
    bounds = [len(item) * n // (errors + 1) for n in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def within_distance(item: str, masks: dict[str, int], passage: str, errors: int) -> bool:
    """Whether some part of ``passage`` is at most ``errors`` edits from ``item``.

    Myers' algorithm: a column of the edit table is kept as two bit vectors, of the
    cells one above and one below their upper neighbour, and each character of the
    passage costs a fixed number of operations on them.  ``masks`` has the positions
    of each character in the item as bits.
    """
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    for character in passage:
        match = masks.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        if distance <= errors:
            return True
        # A match may begin anywhere in the passage: the row above the item is all zeros.
        plus, minus = plus << 1 & full, minus << 1 & full
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
    return False


class ItemIndex:
    """Automaton over the pieces of all items, and what it takes to verify a hit."""

    def __init__(self, items: list[Item], error_rate: float):
        import ahocorasick

        self.items, places = [], {}
        for item_id, text in items:
            errors = int(error_rate * len(text))
            masks: dict[str, int] = {}
            for n, character in enumerate(text):
                masks[character] = masks.get(character, 0) | 1 << n
            for at, piece in pieces(text, errors):
                places.setdefault(piece, []).append((len(self.items), at))
            self.items.append((item_id, text, errors, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> list[int]:
        """Ids of the items found in ``text``, ascending."""
        if not text or not self.items:
            return []
        text = normalise(text)
        found, tried = set(), set()
        for end, (size, where) in self.automaton.iter(text):
            for n, at in where:
                item_id, item, errors, masks = self.items[n]
                begin = end - size + 1 - at
                if n in found or (n, begin) in tried:
                    continue
                tried.add((n, begin))
                passage = text[max(0, begin - errors) : begin + len(item) + errors]
                if item in passage or errors and within_distance(item, masks, passage, errors):
                    found.add(n)
        return sorted({self.items[n][0] for n in found})


def leaked_items(text: str | Column, items: list[Item], error_rate: float = ERROR_RATE) -> Column:
    """Column of the ids of the ``items`` (id, normalised text) that a text contains."""

    @F.arrow_udf("array<bigint>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, error_rate)
        for batch in batches:
            yield pa.array([index.leaks(t.as_py() or "") for t in batch], pa.list_(pa.int64()))

    return leaks(text)


def item_blocks(benchmark: DataFrame, rows: int = ITEMS_PER_PASS) -> Iterator[list[Item]]:
    """The items of ``benchmark`` (``item_id, text``) in blocks of at most ``rows``, normalised.

    Null and blank items are left out, repeated ones kept once.
    """
    items = benchmark.where("item_id is not null and trim(text) <> ''").select("item_id", "text").distinct()
    block: list[Item] = []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        text = normalise(row["text"])
        if text:
            block.append((row["item_id"], text))
        if len(block) == rows:
            yield block
            block = []
    if block:
        yield block


def remove_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``documents`` that contain no item of ``benchmark``, unchanged.

    Null and empty texts contain nothing and stay.
    """
    for items in item_blocks(benchmark):
        documents = documents.where(F.size(leaked_items("text", items, error_rate)) == 0)
    return documents


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains benchmark items: ``doc_id, item_ids`` (ascending)."""
    found = F.array().cast("array<bigint>")
    for items in item_blocks(read_table(spark, data_dir, "benchmark")):
        found = F.concat(found, leaked_items("text", items))
    documents = read_table(spark, data_dir, "documents").select("doc_id", found.alias("item_ids"))
    return documents.where(F.size("item_ids") > 0).withColumn("item_ids", F.array_sort("item_ids"))
