"""Continuous loading of landed lines, and totals that follow corrected records."""

from tradewind.streaming.corrected_totals import read_corrected_totals, start_corrected_totals

__all__ = [
    "read_corrected_totals",
    "start_corrected_totals",
]
