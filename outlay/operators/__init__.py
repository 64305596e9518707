"""Reusable DataFrame steps shared by the analyses."""

from outlay.operators.tables import (
    clean_name,
    clean_names,
    equal_width_histogram,
    map_columns,
    rank_nulls_last,
    repeated_rows,
    title_names,
    top_n_per_group,
)

__all__ = [
    "clean_name",
    "clean_names",
    "equal_width_histogram",
    "map_columns",
    "rank_nulls_last",
    "repeated_rows",
    "title_names",
    "top_n_per_group",
]
