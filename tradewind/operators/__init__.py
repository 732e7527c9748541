"""DataFrame-to-DataFrame operators the reports are built from."""

from tradewind.operators.aggregates import count_by, weight_by, weight_total
from tradewind.operators.columns import cast_weight, label_winners
from tradewind.operators.filters import for_country, for_country_year, for_year
from tradewind.operators.lines import (
    distinct_lines,
    drop_header_lines,
    duplicate_deliveries,
    field_count_profile,
    keep_well_formed,
    parse_lines,
    project_fields,
    split_lines,
)
from tradewind.operators.ranking import sort_by_key, top_one, top_one_per_group

__all__ = [
    "cast_weight",
    "label_winners",
    "count_by",
    "distinct_lines",
    "for_country",
    "for_country_year",
    "for_year",
    "keep_well_formed",
    "parse_lines",
    "project_fields",
    "sort_by_key",
    "split_lines",
    "top_one",
    "top_one_per_group",
    "weight_by",
    "weight_total",
]
