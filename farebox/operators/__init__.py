"""Generic DataFrame operators: counting, shares, statistics and joins.

They know nothing about taxis; the trip study in ``farebox.plans`` composes them.
"""

from farebox.operators.counting import (
    check_counts,
    count_by,
    count_rows,
    duplicate_groups,
    null_counts,
    out_of_list_values,
    value_counts,
    violations,
)
from farebox.operators.joins import join_small
from farebox.operators.shares import group_shares
from farebox.operators.stats import (
    approx_quantiles,
    binned_quantiles,
    correlation,
    discrete_quantiles,
    grouped_means,
    linear_fit_2,
    mean_vs_quartiles,
    uplift,
)
from farebox.operators.timeline import chains, hourly_overlap

__all__ = [
    "approx_quantiles",
    "binned_quantiles",
    "chains",
    "check_counts",
    "correlation",
    "discrete_quantiles",
    "count_by",
    "count_rows",
    "duplicate_groups",
    "group_shares",
    "grouped_means",
    "hourly_overlap",
    "join_small",
    "linear_fit_2",
    "mean_vs_quartiles",
    "null_counts",
    "out_of_list_values",
    "uplift",
    "value_counts",
    "violations",
]
