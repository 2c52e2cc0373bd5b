"""Sums over the links into every page, for jobs that take them many times.

What a round of such a job costs is what it shuffles.  As rows, every sum would travel with the id
of its page.  Here that is sent once: pages are dealt over partitions by their id, each partition
holds the links from its pages, and it tells every other one, before the first round, to which
pages there it will send sums, in ascending order.  From then on a round sends bare numbers in
that order, one for every page that a partition's links lead to.

Pages with very many links, such as link farms, would make one partition large.  They are *spread*:
their links are dealt by target, and every partition holds such a page and receives its sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import FROM
from linkrank.operators.graph import MIN_HOT_DEGREE, normalize_edges, out_degrees

# Links in a partition, on average at most.
PARTITION_LINKS = 8_000_000
# Rows dealt or returned at once, which bounds the memory of a task.
BLOCK = 1_000_000
BATCH = 65_536


def packed(numbers: np.ndarray) -> bytes:
    """8-byte ``numbers``, all first bytes first: like bytes lie together and compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), 8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, len(data) // 8).T).view(kind).reshape(-1)


def home(pages: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each page."""
    mixed = pages.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64) % partitions


def same_partition(number: int) -> int:
    return number


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of ``batches``, about ``BLOCK`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK:
            yield [column.to_numpy() for column in pa.Table.from_batches(held).columns]
            held, rows = [], 0
    if rows:
        yield [column.to_numpy() for column in pa.Table.from_batches(held).columns]


def dealt(columns: list[np.ndarray], place: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each partition in ``place`` with the rows dealt to it, column by column."""
    order = np.argsort(place, kind="stable")
    numbers, starts = np.unique(place[order], return_index=True)
    for number, rows in zip(numbers.tolist(), np.split(order, starts[1:])):
        yield number, b"".join(packed(column[rows]) for column in columns)


def halves(data: bytes, second: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    middle = len(data) // 2
    return unpacked(data[:middle]), unpacked(data[middle:], second)


@dataclass
class Links:
    """The links from the pages of a partition, sorted by the partition and id of their target."""

    sources: np.ndarray  # pages with links, ascending
    counts: np.ndarray  # number of links from each, wherever they are held
    source: np.ndarray  # per link, its source's place in ``sources``
    starts: np.ndarray  # first link to each target
    bounds: np.ndarray  # first target in each partition; spread targets come last

    def sums(self, values: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Partition, list and sums over the links to each target, from the ``values`` of ``sources``."""
        if not len(self.starts):
            return
        sums = np.add.reduceat(values[self.source], self.starts)
        yield from sections(sums, self.bounds)


def sections(numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Partition, 0 or 1 and the part of ``numbers`` for it; every partition gets those of spread pages (1)."""
    partitions = len(bounds) - 2
    spread = packed(numbers[bounds[-2] :]) if bounds[-1] > bounds[-2] else None
    for number in range(partitions):
        if bounds[number + 1] > bounds[number]:
            yield number, 0, packed(numbers[bounds[number] : bounds[number + 1]])
        if spread is not None:
            yield number, 1, spread


@dataclass
class Pages:
    """The pages of a partition, and which of them each list of sums is for."""

    pages: np.ndarray  # ascending, spread pages included
    lists: dict[tuple[int, int], np.ndarray]  # by sending partition and list, places in ``pages``


@dataclass
class Scores:
    """A number for every page: ``base + factor *`` the sums sent to it, or a given number."""

    sent: RDD | None
    given: bool = False
    base: float = 0.0
    factor: float = 1.0


class LinkSums:
    """The links of a graph, laid out to sum up over them what their sources pass on.

    ``edges`` are raw link rows; rows with a null end are dropped, repeats and self-links count.
    ``spread`` names the spread pages with their numbers of links (see ``spread_pages``).
    """

    def __init__(self, edges: DataFrame, spread: dict[int, int], partitions: int) -> None:
        self.spark, self.partitions = edges.sparkSession, partitions
        self.spread = np.array(sorted(spread), np.int64)
        spread_ids, spread_counts = self.spread, np.array([spread[page] for page in sorted(spread)], np.float64)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for sources, targets in blocks(batches):
                key = np.where(np.isin(sources, spread_ids), targets, sources)
                parts = list(dealt([sources, targets], home(key, partitions)))
                yield pa.record_batch([pa.array([n for n, _ in parts], pa.int32()), pa.array([d for _, d in parts], pa.binary())], ["part", "links"])

        def sorted_links(items: Iterable[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            ends = [halves(data) for _, data in items]
            none = np.empty(0, np.int64)
            sources, targets = (np.concatenate([none, *(pair[end] for pair in ends)]) for end in (0, 1))
            place = np.where(np.isin(targets, spread_ids), partitions, home(targets, partitions))
            order = np.lexsort((targets, place))
            sources, targets = sources[order], targets[order]
            starts = np.flatnonzero(np.diff(targets, prepend=targets[:1] - 1))
            return sources, targets[starts], starts, np.searchsorted(place[order][starts], np.arange(partitions + 2))

        def held_links(number: int, items: Iterable) -> Iterator[tuple[int, Links]]:
            sources, _, starts, bounds = sorted_links(items)
            pages, source, counts = np.unique(sources, return_inverse=True, return_counts=True)
            counts = counts.astype(np.float64)
            known = np.isin(pages, spread_ids)
            counts[known] = spread_counts[np.searchsorted(spread_ids, pages[known])]
            yield number, Links(pages, counts, source.astype(np.int32), starts.astype(np.int32), bounds)

        def announced(number: int, items: Iterable) -> Iterator[tuple[int, tuple]]:
            sources, targets, _, bounds = sorted_links(items)
            yield number, (number, None, packed(np.unique(sources)))
            for receiver, kind, pages in sections(targets, bounds):
                yield receiver, (number, kind, pages)

        def held_pages(number: int, items: Iterable) -> Iterator[tuple[int, Pages]]:
            lists = {(sender, kind): unpacked(pages) for _, (sender, kind, pages) in items}
            pages = np.unique(np.concatenate([spread_ids, *lists.values()]))
            yield number, Pages(pages, {k: np.searchsorted(pages, v).astype(np.int32) for k, v in lists.items() if k[1] is not None})

        rows = normalize_edges(edges).mapInArrow(deal, "part INT, links BINARY").rdd.partitionBy(partitions, same_partition)
        told = rows.mapPartitionsWithIndex(announced).partitionBy(partitions, same_partition)
        self.links = rows.mapPartitionsWithIndex(held_links, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        self.pages = told.mapPartitionsWithIndex(held_pages, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop the cached layout once everything made from it is stored."""
        self.links.unpersist()
        self.pages.unpersist()

    def scores(self, given: DataFrame | None = None) -> Scores:
        """The numbers ``given`` (``page_id`` and a double), and 1.0 for other pages."""
        if given is None:
            return Scores(None, True)
        partitions, spread = self.partitions, self.spread

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pages, numbers in blocks(batches):
                parts = list(dealt([pages, numbers], home(pages, partitions)))
                everywhere = np.isin(pages, spread)
                if everywhere.any():
                    copy = packed(pages[everywhere]) + packed(numbers[everywhere])
                    parts += [(number, copy) for number in range(partitions)]
                yield pa.record_batch([pa.array([n for n, _ in parts], pa.int32()), pa.array([d for _, d in parts], pa.binary())], ["part", "numbers"])

        return Scores(given.mapInArrow(deal, "part INT, numbers BINARY").rdd.partitionBy(partitions, same_partition), True)

    def next_scores(self, scores: Scores, base: float = 0.0, factor: float = 1.0, *, shared: bool = False) -> Scores:
        """For every page ``base + factor *`` the sum of what the links into it carry.

        A link carries its source's number; if ``shared``, that is divided by the source's number of links.
        """
        rule = rule_of(scores)

        def send(number: int, items: Iterable) -> Iterator[tuple[int, tuple]]:
            held = dict(kinds(items))
            links, pages = held["links"], held["pages"]
            passed_on = settled(pages, held["sent"], rule)[np.searchsorted(pages.pages, links.sources)]
            for receiver, kind, sums in links.sums(passed_on / links.counts if shared else passed_on):
                yield receiver, (number, kind, sums)

        held = with_sent(self.pages.union(self.links), scores)
        return Scores(held.mapPartitionsWithIndex(send).partitionBy(self.partitions, same_partition), False, base, factor)

    def measured(self, measure: Callable[..., tuple], *scores: Scores) -> list[tuple]:
        """``measure`` of the numbers of each partition's pages, an array for each of ``scores``."""
        partitions, rules = self.partitions, [rule_of(each) for each in scores]

        def own(number: int, items: Iterable) -> Iterator[tuple]:
            pages, sent = None, [[] for _ in rules]
            for _, item in items:
                if isinstance(item, Pages):
                    pages = item
                else:
                    sent[item[0]].append(item[1])
            mine = home(pages.pages, partitions) == number
            if mine.any():
                yield measure(*(settled(pages, each, rule)[mine] for each, rule in zip(sent, rules)))

        held = self.pages
        for place, each in enumerate(scores):
            if each.sent is not None:
                held = held.union(marked(each.sent, place))
        return held.mapPartitionsWithIndex(own).collect()

    def table(self, scores: Scores, name: str) -> DataFrame:
        """``page_id`` and, as ``name``, the number of every page."""
        partitions, rule = self.partitions, rule_of(scores)

        def own(number: int, items: Iterable) -> Iterator[tuple[bytes, bytes]]:
            held = dict(kinds(items))
            pages = held["pages"]
            mine = home(pages.pages, partitions) == number
            yield pages.pages[mine].tobytes(), settled(pages, held["sent"], rule)[mine].tobytes()

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pages, numbers in zip(*(column.to_pylist() for column in batch.columns)):
                    pages, numbers = np.frombuffer(pages, np.int64), np.frombuffer(numbers, np.float64)
                    for at in range(0, len(pages), BATCH):
                        yield pa.record_batch([pa.array(pages[at : at + BATCH]), pa.array(numbers[at : at + BATCH])], ["page_id", name])

        whole = self.spark.createDataFrame(with_sent(self.pages, scores).mapPartitionsWithIndex(own), "pages BINARY, numbers BINARY")
        return whole.mapInArrow(rows, f"page_id BIGINT, {name} DOUBLE")


def rule_of(scores: Scores) -> tuple[bool, float, float]:
    """How ``scores`` follow from what was sent, without the data."""
    return scores.given, scores.base, scores.factor


def with_sent(held: RDD, scores: Scores) -> RDD:
    return held if scores.sent is None else held.union(scores.sent)


def marked(sent: RDD, place: int) -> RDD:
    return sent.mapValues(lambda item: (place, item))


def kinds(items: Iterable) -> Iterator[tuple[str, object]]:
    """What a partition holds: its ``pages``, its ``links`` if asked for, and the list of all ``sent`` to it."""
    sent = []
    for _, item in items:
        if isinstance(item, Pages):
            yield "pages", item
        elif isinstance(item, Links):
            yield "links", item
        else:
            sent.append(item)
    yield "sent", sent


def settled(pages: Pages, sent: list, rule: tuple[bool, float, float]) -> np.ndarray:
    """The numbers of a partition's pages, by what was sent to it."""
    given, base, factor = rule
    if given:
        numbers = np.ones(len(pages.pages))
        for ids, values in (halves(data, np.float64) for data in sent if len(pages.pages)):
            at = np.minimum(np.searchsorted(pages.pages, ids), len(pages.pages) - 1)
            known = pages.pages[at] == ids
            numbers[at[known]] = values[known]
        return numbers
    sums = np.zeros(len(pages.pages))
    # In a fixed order, so that all partitions find the same number for a spread page.
    for sender, kind, data in sorted(sent, key=lambda item: item[:2]):
        sums[pages.lists[sender, kind]] += unpacked(data, np.float64)
    return base + factor * sums


def spread_pages(degrees: DataFrame, limit: int) -> dict[int, int]:
    """The pages of ``degrees`` (``from_page, num_links``) with more links than ``limit``, with their number."""
    return {row[FROM]: row["num_links"] for row in degrees.where(F.col("num_links") > limit).collect()}


def lay_out(edges: DataFrame, *, num_partitions: int | None = None, hot_degree: int | None = None) -> LinkSums:
    """``edges`` laid out for sums over the links into every page.

    Pages with more than ``hot_degree`` links are spread: by default those with more than a quarter
    of what a partition holds, so there are at most four a partition.
    """
    spark = edges.sparkSession
    degrees = out_degrees(edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = degrees.agg(F.sum("num_links")).first()[0] or 0
        least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        partitions = num_partitions or max(least, math.ceil(rows / PARTITION_LINKS))
        return LinkSums(edges, spread_pages(degrees, hot_degree or max(MIN_HOT_DEGREE, rows // (4 * partitions))), partitions)
    finally:
        degrees.unpersist()
