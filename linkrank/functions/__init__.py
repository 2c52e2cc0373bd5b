"""Column expressions shared by the operators; all are Spark built-ins."""

from linkrank.functions.columns import (
    DAMPING,
    FROM,
    ITERATIONS,
    TO,
    both_ends,
    damped_rank,
    floor_rank,
    hash_uniform_pair,
    utc_day,
)

__all__ = [
    "DAMPING",
    "FROM",
    "ITERATIONS",
    "TO",
    "both_ends",
    "damped_rank",
    "floor_rank",
    "hash_uniform_pair",
    "utc_day",
]
