"""Edge, rank, feed and generator-spec tables: readers, ranged reads and sinks."""

from linkrank.sources.catalog import named_links, replace_named_table, store_links, store_ranks
from linkrank.sources.ranged import (
    read_edges_ranged,
    slice_bounds,
    source_bounds,
    source_slices,
)
from linkrank.sources.tables import (
    EDGE_TABLE,
    FEED_TABLE,
    RANK_TABLE,
    SPEC_TABLE,
    EmptySourceError,
    edge_stats,
    read_edges,
    read_feed,
    read_ranks,
    read_specs,
    read_table,
    require_rows,
    row_counts,
    scan_edges,
    table_path,
)

__all__ = [
    "EDGE_TABLE",
    "FEED_TABLE",
    "RANK_TABLE",
    "SPEC_TABLE",
    "EmptySourceError",
    "edge_stats",
    "named_links",
    "read_edges",
    "read_edges_ranged",
    "read_feed",
    "read_ranks",
    "read_specs",
    "read_table",
    "replace_named_table",
    "require_rows",
    "row_counts",
    "scan_edges",
    "slice_bounds",
    "source_bounds",
    "source_slices",
    "store_links",
    "store_ranks",
    "table_path",
]
