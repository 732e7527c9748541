"""Column expressions: splitting lines, the weight rule and report labels."""

from tradewind.functions.fields import field_count, line_fields, split_fields
from tradewind.functions.labels import report_line, winner_label
from tradewind.functions.weight import (
    is_bad_weight,
    lenient_weight,
    strict_weight,
    weight_kind,
)

__all__ = [
    "field_count",
    "is_bad_weight",
    "lenient_weight",
    "line_fields",
    "report_line",
    "split_fields",
    "strict_weight",
    "weight_kind",
    "winner_label",
]
