"""Where trade data comes from and where reports go."""

from tradewind.sources.landed import (
    read_delimited,
    read_landed_lines,
    read_trades,
    write_landed_lines,
)
from tradewind.sources.report_text import write_report, write_reports
from tradewind.sources.tables import read_table

__all__ = [
    "read_delimited",
    "read_landed_lines",
    "read_trades",
    "read_table",
    "write_landed_lines",
    "write_report",
    "write_reports",
]
