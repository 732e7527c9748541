"""Exact-match filters on country and year.

Matches are byte-exact: no trimming, case folding or Unicode normalisation,
and the year is compared as text, so ``'02016'`` never matches ``'2016'`` and a
non-numeric year never raises.  A NULL value never matches.  Catalyst pushes
these equalities into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def for_country(df: DataFrame, country: str) -> DataFrame:
    """Rows whose ``country`` equals ``country`` exactly."""
    return df.where(F.col("country") == F.lit(str(country)))


def for_year(df: DataFrame, year: str) -> DataFrame:
    """Rows whose ``year`` equals ``year`` as text."""
    return df.where(F.col("year") == F.lit(str(year)))


def for_country_year(df: DataFrame, country: str, year: str) -> DataFrame:
    """Rows matching both; Catalyst merges the two filters into one."""
    return for_year(for_country(df, country), year)
