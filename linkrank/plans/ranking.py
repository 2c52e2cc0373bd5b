"""PageRank jobs over a folder of tables, and their reference SQL.

The SQL unrolls the rounds into a chain of materialised CTEs, one per round,
which states the recurrence literally; ``pagerank_sql`` builds it for any
round count, damping and start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank import operators as ops
from linkrank import sources as src
from linkrank.functions import DAMPING, ITERATIONS
from linkrank.plans.edges import edges_of

VIEW_ROUNDS = 20
VIEW_DAMPING = 0.9
EDGE_VIEW = "page_links_view"

_EDGES = (
    "SELECT from_page, to_page FROM page_links "
    "WHERE from_page IS NOT NULL AND to_page IS NOT NULL"
)


def pagerank_sql(
    rounds: int, damping: float, warm_start: bool = False, edges_sql: str = _EDGES
) -> str:
    """SQL for ``page_id, rank`` after ``rounds`` rounds over the rows of ``edges_sql``.

    With ``warm_start`` the start is the ``saved_ranks`` rank where present.
    """
    d = f"{float(damping)!r}::DOUBLE"
    start = (
        "SELECT v.page_id, coalesce(s.rank, 1.0::DOUBLE) AS rank FROM v "
        "LEFT JOIN saved_ranks s USING (page_id)"
        if warm_start
        else "SELECT page_id, 1.0::DOUBLE AS rank FROM v"
    )
    ctes = [
        f"e AS ({edges_sql})",
        "deg AS (SELECT from_page, count(*) AS n FROM e GROUP BY from_page)",
        "ew AS (SELECT e.from_page, e.to_page, deg.n FROM e JOIN deg USING (from_page))",
        "v AS (SELECT from_page AS page_id FROM e UNION SELECT to_page FROM e)",
        f"r0 AS MATERIALIZED ({start})",
    ]
    for t in range(1, rounds + 1):
        ctes.append(
            f"r{t} AS MATERIALIZED (SELECT v.page_id, (1 - {d}) + {d} * coalesce(s.total, 0.0) AS rank "
            f"FROM v LEFT JOIN (SELECT ew.to_page AS page_id, sum(r.rank / ew.n) AS total "
            f"FROM ew JOIN r{t - 1} r ON ew.from_page = r.page_id GROUP BY ew.to_page) s USING (page_id))"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT page_id, rank FROM r{rounds}"


def ranks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_ranks(spark, src.table_path(data_dir, src.RANK_TABLE))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after ten rounds with damping 0.85 over the link table."""
    return ops.pagerank(edges_of(spark, data_dir), ITERATIONS, DAMPING)


PAGERANK_SQL = pagerank_sql(ITERATIONS, DAMPING)


def pagerank_link_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of a crawl in which one link farm holds a third of all links."""
    return ops.pagerank(src.read_edges(spark, src.table_path(data_dir, "farm_links")), ITERATIONS, DAMPING)


PAGERANK_LINK_FARM_SQL = pagerank_sql(ITERATIONS, DAMPING, edges_sql=_EDGES.replace("page_links", "farm_links"))


def register_edges(spark: SparkSession, path: str, name: str) -> None:
    """Register the edge table at ``path`` as session view ``name``."""
    src.read_edges(spark, path).createOrReplaceTempView(name)


def pagerank_from_view(
    spark: SparkSession,
    data_dir: str,
    view: str = EDGE_VIEW,
    num_iterations: int = VIEW_ROUNDS,
    damping: float = VIEW_DAMPING,
) -> DataFrame:
    """PageRank (20 rounds, damping 0.9) over the edge table looked up by view name."""
    ops.validate_parameters(num_iterations, damping)
    register_edges(spark, src.table_path(data_dir, src.EDGE_TABLE), view)
    return ops.pagerank(spark.table(view), num_iterations, damping)


PAGERANK_FROM_VIEW_SQL = pagerank_sql(VIEW_ROUNDS, VIEW_DAMPING)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the saved ranks over the current graph."""
    return ops.pagerank_step(edges_of(spark, data_dir), ranks_of(spark, data_dir))


PAGERANK_STEP_SQL = f"""
WITH e AS ({_EDGES}),
deg AS (SELECT from_page, count(*) AS n FROM e GROUP BY from_page),
v AS (SELECT from_page AS page_id FROM e UNION SELECT to_page FROM e),
s AS (SELECT e.to_page AS page_id, sum(r.rank / deg.n) AS total
      FROM e JOIN deg USING (from_page) JOIN saved_ranks r ON r.page_id = e.from_page
      GROUP BY e.to_page)
SELECT v.page_id, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(s.total, 0.0) AS rank
FROM v LEFT JOIN s USING (page_id)
"""


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1.0 for every page of the graph."""
    return ops.initial_ranks(ops.vertices(edges_of(spark, data_dir)))


INITIAL_RANKS_SQL = (
    f"SELECT page_id, 1.0::DOUBLE AS rank FROM "
    f"(SELECT from_page AS page_id FROM ({_EDGES}) UNION SELECT to_page FROM ({_EDGES}))"
)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each link row carries, from the saved rank of its source."""
    return ops.contributions(edges_of(spark, data_dir), ranks_of(spark, data_dir))


CONTRIBUTIONS_SQL = f"""
WITH e AS ({_EDGES}),
deg AS (SELECT from_page, count(*) AS n FROM e GROUP BY from_page)
SELECT e.to_page AS page_id, r.rank / deg.n AS contribution
FROM e JOIN deg USING (from_page) JOIN saved_ranks r ON r.page_id = e.from_page
"""


def inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each page receives in one round from the saved ranks."""
    return ops.inflow(edges_of(spark, data_dir), ranks_of(spark, data_dir))


INFLOW_SQL = (
    "SELECT page_id, sum(contribution) AS total_contribution "
    f"FROM ({CONTRIBUTIONS_SQL}) GROUP BY page_id"
)


def rank_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank and page count after rounds 2, 4, 6, 8 and 10."""
    _, trace = ops.rank_mass_trace(edges_of(spark, data_dir), ITERATIONS, DAMPING)
    return spark.createDataFrame(trace, "iteration INT, total_rank DOUBLE, num_pages BIGINT")


def rank_mass_trace_sql(rounds: int = ITERATIONS, damping: float = DAMPING, every: int = 2) -> str:
    base = pagerank_sql(rounds, damping)
    head, _ = base.rsplit("\nSELECT", 1)
    picks = [t for t in range(1, rounds + 1) if t % every == 0 or t == rounds]
    parts = [
        f"SELECT CAST({t} AS INTEGER) AS iteration, sum(rank) AS total_rank, count(*) AS num_pages FROM r{t}"
        for t in picks
    ]
    return head + "\n" + " UNION ALL ".join(parts)


RANK_MASS_TRACE_SQL = rank_mass_trace_sql()


def rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds started from the saved ranks (1.0 for pages without one)."""
    return ops.pagerank(
        edges_of(spark, data_dir), ITERATIONS, DAMPING, start=ranks_of(spark, data_dir)
    )


RANK_WARM_START_SQL = pagerank_sql(ITERATIONS, DAMPING, warm_start=True)


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ranks of the current graph beside the saved ranks, with the change."""
    fresh = ops.pagerank(edges_of(spark, data_dir), ITERATIONS, DAMPING)
    return ops.rank_delta(fresh, ranks_of(spark, data_dir))


RANK_DELTA_SQL = (
    PAGERANK_SQL.rsplit("\nSELECT", 1)[0]
    + """
SELECT coalesce(n.page_id, o.page_id) AS page_id, o.rank AS old_rank, n.rank AS new_rank,
       n.rank - o.rank AS change
FROM r10 n FULL OUTER JOIN saved_ranks o ON n.page_id = o.page_id
"""
)


def rank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the ranks still move in each of the ten rounds (L1 and largest change)."""
    changes = ops.rank_convergence(edges_of(spark, data_dir), ITERATIONS, DAMPING)
    return spark.createDataFrame(changes, "iteration INT, l1_change DOUBLE, max_change DOUBLE")


def rank_convergence_sql(rounds: int = ITERATIONS, damping: float = DAMPING) -> str:
    head = pagerank_sql(rounds, damping).rsplit("\nSELECT", 1)[0]
    parts = [
        f"SELECT CAST({t} AS INTEGER) AS iteration, sum(abs(b.rank - a.rank)) AS l1_change, "
        f"max(abs(b.rank - a.rank)) AS max_change FROM r{t - 1} a JOIN r{t} b USING (page_id)"
        for t in range(1, rounds + 1)
    ]
    return head + "\n" + " UNION ALL ".join(parts)


RANK_CONVERGENCE_SQL = rank_convergence_sql()


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 pages whose fresh rank moved most from their saved rank, either way."""
    fresh = ops.pagerank(edges_of(spark, data_dir), ITERATIONS, DAMPING)
    return ops.rank_movers(ops.rank_delta(fresh, ranks_of(spark, data_dir)))


RANK_MOVERS_SQL = (
    PAGERANK_SQL.rsplit("\nSELECT", 1)[0]
    + """
SELECT n.page_id, o.rank AS old_rank, n.rank AS new_rank, n.rank - o.rank AS change
FROM r10 n JOIN saved_ranks o ON n.page_id = o.page_id
ORDER BY abs(n.rank - o.rank) DESC, n.page_id LIMIT 20
"""
)
