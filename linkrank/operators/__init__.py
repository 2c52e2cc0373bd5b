"""Graph operators: DataFrame in, DataFrame out, all built from Spark built-ins."""

from linkrank.operators.adjacency import link_lists, links_of_page, rank_link_lists
from linkrank.operators.generate import generate_links, rejected_specs, valid_specs
from linkrank.operators.graph import (
    distinct_referrers,
    edges_with_degree,
    endpoint_ids,
    filter_source_range,
    in_degrees,
    link_multiplicity,
    normalize_edges,
    out_degrees,
    page_degrees,
    union_edges,
    vertex_count,
    vertices,
)
from linkrank.operators.link_sums import LinkSums, lay_out
from linkrank.operators.positions import average_positions, with_positions
from linkrank.operators.quality import (
    clean_edges,
    dangling_pages,
    duplicate_links,
    edge_quality_profile,
    in_degree_histogram,
    out_degree_histogram,
    pages_without_inlinks,
    self_links,
    split_bad_edges,
    top_in_degree,
    top_out_degree,
)
from linkrank.operators.ranking import (
    CHECKPOINT_EVERY,
    RankGraph,
    contributions,
    initial_ranks,
    inflow,
    pagerank,
    pagerank_step,
    prepare_graph,
    propagate,
    rank_convergence,
    rank_graph,
    rank_mass_trace,
    run_rounds,
    validate_parameters,
)
from linkrank.operators.reports import (
    avg_rank_by_inlinks,
    leaderboard,
    rank_coverage_gaps,
    rank_deciles,
    rank_delta,
    rank_movers,
    rank_share_top,
    rank_summary,
    rank_vs_inlinks,
    sorted_ranks,
    top_page_referrers,
    top_pages,
)
from linkrank.operators.stats import (
    fit_rank_model,
    predict_missing_ranks,
    rank_inlink_correlation,
)

__all__ = [name for name in dir() if not name.startswith("_")]
