"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the edge table.
FROM = "from_page"
TO = "to_page"

# Defaults of the ranking jobs: ten synchronous rounds with damping 0.85.
ITERATIONS = 10
DAMPING = 0.85

_TWO_POW_32 = 4294967296.0


def both_ends() -> Column:
    """True for a link row that names a page at both ends."""
    return F.col(FROM).isNotNull() & F.col(TO).isNotNull()


def floor_rank(damping: float = DAMPING) -> float:
    """Rank of a page nobody links to: ``1 - d`` in double, e.g. 0.15000000000000002."""
    return 1.0 - damping


def damped_rank(inflow: Column, damping: float = DAMPING) -> Column:
    """``(1 - d) + d * inflow``; a missing inflow counts as zero."""
    return F.lit(floor_rank(damping)) + F.lit(float(damping)) * F.coalesce(inflow, F.lit(0.0))


def hash_uniform_pair(*parts: Column) -> tuple[Column, Column]:
    """Two independent uniforms in [0, 1) from one 64-bit hash of ``parts``.

    The value depends only on the inputs, never on partitioning or task order,
    so generated data is the same on any cluster layout.
    """
    h = F.xxhash64(*parts)
    high = F.shiftrightunsigned(h, 32)
    low = F.pmod(h, F.lit(4294967296))
    return high / F.lit(_TWO_POW_32), low / F.lit(_TWO_POW_32)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))
