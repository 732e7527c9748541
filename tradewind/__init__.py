"""tradewind: commodity trade reports on Apache Spark.

The package turns landed semicolon-delimited trade lines (or an already staged
trade table) into the classic trade reports: which country trades most, how many
transactions each year has, which commodity is traded most often overall, in a
country, in a year or both, and which commodity is heaviest overall and per year.

Every report is a lazy DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation before every shuffle.
"""

from tradewind import schema

__all__ = ["schema"]
