"""End-to-end jobs: load a generated graph, rank a link table, write the results.

Each job reads its inputs, does all heavy work on the executors, replaces its
output tables wholly and checks them by reading their row counts back.  Only
scalars (counts, a round number) and bounded reports (a top 20, a ten-row
preview, a five-row trace) reach the driver.

The ``(spark, data_dir)`` functions at the bottom run each job against the
tables of ``data_dir`` and write to fresh folders under the session's shared
checkpoint folder, returning the written table as read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkrank import operators as ops
from linkrank import sources as src
from linkrank.functions import DAMPING, ITERATIONS, floor_rank
from linkrank.session import free_shuffles, hadoop_path, scratch_path

log = logging.getLogger(__name__)

WRITE_BATCH_ROWS = 1000
TRACE_EVERY = 2
REPORT_TOP = 20
PREVIEW_ROWS = 10
# Noted in place of a round once the ranks are in their table.
PUBLISHED = -1


@dataclass
class RankingReport:
    written: src.WriteResult
    num_pages: int
    top: list[Row]
    trace: list[tuple[int, float, int]] = field(default_factory=list)


def _check_page_count(written: src.WriteResult, num_pages: int) -> None:
    if written.rows_read_back != num_pages:
        raise src.WriteCheckError(
            f"{written.path}: {written.rows_read_back} rows read back, graph has {num_pages} pages"
        )


def ranking_job(
    spark: SparkSession,
    source: str,
    target: str,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> RankingReport:
    """Read the link table, rank every page, replace the ranks table, report the top 20.

    Fails on an empty link table; drops rows with a null end; checks that the
    ranks table read back has one row per page.
    """
    edges = src.scan_edges(spark, source)
    ranks = ops.pagerank(edges, num_iterations, damping)
    written = src.write_ranks(ranks, target, sources=(source,))
    num_pages = ranks.count()
    _check_page_count(written, num_pages)
    top = ops.top_pages(src.read_back(spark, written), REPORT_TOP).collect()
    return RankingReport(written, num_pages, top)


def distributed_ranking_job(
    spark: SparkSession,
    source: str,
    target: str,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    num_slices: int = 10,
    batch_size: int = WRITE_BATCH_ROWS,
) -> RankingReport:
    """Ranking job with a key-range read, a rank-mass trace and a batched write.

    The read takes each row with a source exactly once, in parallel (rows without
    a source are lost, then rows without a target are dropped).  Total rank and page count are recorded after every
    second round and the last.  The ranks are written in batches of at most
    ``batch_size`` rows, the final partial one included, and the read-back
    count must equal the rows written and the page count.
    """
    edges = src.read_edges_ranged(spark, source, num_slices)
    ranks, trace = ops.rank_mass_trace(edges, num_iterations, damping, every=TRACE_EVERY)
    written = src.write_ranks(ranks, target, batch_size=batch_size, sources=(source,))
    num_pages = ranks.count()
    _check_page_count(written, num_pages)
    top = ops.top_pages(src.read_back(spark, written), REPORT_TOP).collect()
    return RankingReport(written, num_pages, top, trace)


PROGRESS_SCHEMA = "run STRING, attempt INT, round INT"


def _run_key(spark: SparkSession, source: str, num_iterations: int, damping: float) -> str:
    """Names a ranking run by its input files, as they are now, and its parameters."""
    files = spark.read.parquet(source).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = files.distinct().agg(F.expr("bit_xor(xxhash64(*))")).first()[0]
    return f"{(state or 0) & (1 << 64) - 1:016x}-{num_iterations}-{damping!r}"


def _progress(spark: SparkSession, state_dir: str, key: str) -> tuple[int, int]:
    """Attempt and last completed round of run ``key``; a published run gives a fresh attempt."""
    files, path = hadoop_path(spark, f"{state_dir}/progress")
    if not files.exists(path):
        return 1, 0
    log_rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path.toString()).where(F.col("run") == key)
    newest = log_rows.agg(F.max(F.struct("attempt", "round")).alias("last")).first()["last"]
    if newest is None:
        return 1, 0
    published = log_rows.where((F.col("attempt") == newest["attempt"]) & (F.col("round") == PUBLISHED))
    return (newest["attempt"] + 1, 0) if not published.isEmpty() else (newest["attempt"], newest["round"])


def ranking_job_restart(
    spark: SparkSession,
    source: str,
    target: str,
    state_dir: str,
    num_iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    stop_after_round: int | None = None,
) -> RankingReport | None:
    """Ranking job that can stop after any round and resume where it stopped.

    Each completed round's ranks are written under ``state_dir``; only after that write
    commits is the round noted in ``<state_dir>/progress``.  A restart resumes from the
    last noted round, so no round is applied twice or skipped, and a crash in the middle
    of a round just redoes that round.  State belongs to a run: other input files, other
    parameters or a run that has published its ranks start at round one.  The ranks table
    is replaced only after the final round.  ``stop_after_round`` ends the run early
    (returning None), e.g. to bound the work done in one scheduled slot.
    """
    ops.validate_parameters(num_iterations, damping)
    edges = src.scan_edges(spark, source)
    key = _run_key(spark, source, num_iterations, damping)
    attempt, done = _progress(spark, state_dir, key)
    rounds = f"{state_dir}/run={key}/attempt={attempt}"

    def note(round_no: int) -> None:
        row = spark.createDataFrame([(key, attempt, round_no)], PROGRESS_SCHEMA)
        row.write.mode("append").parquet(f"{state_dir}/progress")

    graph = ops.lay_out(edges)
    try:
        scores = graph.scores(src.read_ranks(spark, f"{rounds}/round={done}") if done > 0 else None)
        ranks = graph.table(scores, "rank")
        for t in range(done + 1, num_iterations + 1):
            scores = graph.next_scores(scores, floor_rank(damping), damping, shared=True)
            graph.table(scores, "rank").write.mode("overwrite").parquet(f"{rounds}/round={t}")
            note(t)
            ranks = src.read_ranks(spark, f"{rounds}/round={t}")
            if t % ops.CHECKPOINT_EVERY == 0:
                # Go on from the written ranks, so that Spark can delete the shuffle files of these rounds.
                scores = graph.scores(ranks)
                free_shuffles(spark)
            if stop_after_round is not None and t >= stop_after_round and t < num_iterations:
                return None
        written = src.write_ranks(ranks, target, sources=(source,))
        num_pages = sum(pages for (pages,) in graph.measured(lambda numbers: (len(numbers),), graph.scores()))
    finally:
        graph.release()
    _check_page_count(written, num_pages)
    note(PUBLISHED)
    top = ops.top_pages(src.read_back(spark, written), REPORT_TOP).collect()
    return RankingReport(written, num_pages, top)


@dataclass
class LoadReport:
    written: src.WriteResult
    rejected_specs: DataFrame
    num_rejected: int
    preview: list[Row]


def load_links_job(spark: SparkSession, specs_path: str, target: str) -> LoadReport:
    """Generate the link graph of every parameter set and replace the link table.

    Specs with ``min_links`` above ``max_links`` are rejected (counted,
    logged, and returned as a DataFrame).  The written table is read back
    and its count compared with the rows generated; ten rows are previewed.
    """
    specs = src.read_specs(spark, specs_path)
    rejected = ops.rejected_specs(specs)
    num_rejected = rejected.count()
    if num_rejected:
        log.warning("%d generator specs rejected: min_links above max_links", num_rejected)
    links = ops.generate_links(specs)
    written = src.replace_table(links, target, sources=(specs_path,))
    preview = src.read_back(spark, written).limit(PREVIEW_ROWS).collect()
    return LoadReport(written, rejected, num_rejected, preview)


# ---- jobs over a folder of tables -------------------------------------------


def _edges_path(data_dir: str) -> str:
    return src.table_path(data_dir, src.EDGE_TABLE)


def ranking_job_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks table written by ``ranking_job``, read back."""
    report = ranking_job(spark, _edges_path(data_dir), scratch_path(spark, "ranks"))
    return src.read_back(spark, report.written)


def distributed_ranking_job_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks table written by ``distributed_ranking_job``, read back."""
    report = distributed_ranking_job(spark, _edges_path(data_dir), scratch_path(spark, "ranks"))
    return src.read_back(spark, report.written)


def ranking_job_restart_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the restartable job, stopping after round 4, then resumes it to the end."""
    source = _edges_path(data_dir)
    target = scratch_path(spark, "ranks")
    state = scratch_path(spark, "ranking-state")
    ranking_job_restart(spark, source, target, state, stop_after_round=4)
    report = ranking_job_restart(spark, source, target, state)
    return src.read_back(spark, report.written)


def load_links_job_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table that the load job writes, read back."""
    specs = src.table_path(data_dir, src.SPEC_TABLE)
    target = scratch_path(spark, "page_links")
    report = load_links_job(spark, specs, target)
    return src.read_back(spark, report.written)


def generate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated links of every valid parameter set in ``gen_specs``."""
    return ops.generate_links(src.read_specs(spark, src.table_path(data_dir, src.SPEC_TABLE)))


def write_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the normalised link rows to a table; returns it read back."""
    source = _edges_path(data_dir)
    target = scratch_path(spark, "edges")
    edges = src.read_edges(spark, source)
    result = src.write_edges(edges, target, sources=(source,))
    return src.read_back(spark, result)


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the saved ranks under the fixed schema; returns the table read back."""
    source = src.table_path(data_dir, src.RANK_TABLE)
    result = src.write_ranks(
        src.read_ranks(spark, source), scratch_path(spark, "ranks"), sources=(source,)
    )
    return src.read_back(spark, result)


def write_ranks_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the saved ranks in batches of at most 1,000 rows; one row: ``rows_written``."""
    source = src.table_path(data_dir, src.RANK_TABLE)
    result = src.write_ranks(
        src.read_ranks(spark, source),
        scratch_path(spark, "ranks"),
        batch_size=WRITE_BATCH_ROWS,
        sources=(source,),
    )
    return src.read_back(spark, result).agg(F.count(F.lit(1)).alias("rows_written"))
