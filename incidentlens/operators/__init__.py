"""Reusable DataFrame operators: projection, filters, counts, rankings, components."""

from incidentlens.operators.aggregate import count_by, mode_per_group, sum_by
from incidentlens.operators.components import component_sizes, connected_components
from incidentlens.operators.projection import MissingColumnError, filter_equals, project_typed
from incidentlens.operators.ranking import bottom_k, sort_by, top_k, top_k_per_group

__all__ = [
    "MissingColumnError",
    "bottom_k",
    "component_sizes",
    "connected_components",
    "count_by",
    "filter_equals",
    "mode_per_group",
    "project_typed",
    "sort_by",
    "sum_by",
    "top_k",
    "top_k_per_group",
]
