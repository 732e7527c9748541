"""Landed text files.

A landing folder holds text files, plain or compressed, possibly in nested
folders.  Lines end at ``\\n`` only: a carriage return before it is part of the
line's text (and so of its last field), exactly as delivered.  Hadoop's line
reader drops a UTF-8 byte-order mark at the very start of a file (it marks the
file's encoding, not data); one anywhere else stays in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.fields import split_fields
from tradewind.operators.lines import drop_header_lines, lines_as_trades

#: Lines of one source that a task writes together.
PART_LINES = 1 << 18


def read_landed_lines(
    spark: SparkSession,
    path: str,
    header_line: str | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Every line of every file below ``path``, as ``value`` (and ``source_file``).

    ``header_line`` drops lines equal to that text in any file, before any
    other check.  Compressed files are read through their codec.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    if with_source:
        lines = lines.select(
            F.col("_metadata.file_path").alias("source_file"), F.col("value")
        )
    if header_line is not None:
        lines = drop_header_lines(lines, header_line)
    return lines


def read_delimited(
    spark: SparkSession, path: str, sep: str = ";", header_line: str | None = None
) -> DataFrame:
    """``fields``: every line below ``path`` split into its ``sep``-separated fields
    (trailing empty fields dropped, quotes ordinary text)."""
    lines = read_landed_lines(spark, path, header_line)
    return lines.select(split_fields("value", sep).alias("fields"))


def lines_by_file(lines: DataFrame) -> DataFrame:
    """``(source_file, value)`` of every distinct line, in line order within a source.

    Lines are dealt by source and by range of line numbers, so a large source is
    spread over many tasks.  Copies of a line meet there too, so that every line
    is shuffled once.
    """
    return (
        lines.select("source_file", "line_no", "value", F.floor(F.col("line_no") / PART_LINES).alias("part"))
        .repartition("source_file", "part")
        .distinct()
        .sortWithinPartitions("source_file", "line_no")
        .select("source_file", "value")
    )


def write_landed_lines(
    lines: DataFrame, path: str, compression: str | None = None
) -> None:
    """Writes ``(source_file, line_no, value)`` rows as text files, a folder per source.

    One line per distinct ``(source_file, line_no)``, in line order.  A very
    large source has several part files.
    """
    writer = lines_by_file(lines).write.partitionBy("source_file").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_trades(
    spark: SparkSession,
    path: str,
    on_bad: str = "error",
    header_line: str | None = None,
    sep: str = ";",
) -> DataFrame:
    """``(country, year, commodity, weight)`` of the well-formed lines below ``path``.

    Reads the landed files, drops ``header_line`` lines if given, keeps lines
    with exactly ten ``sep``-separated fields and converts the weight by the
    weight rule (``on_bad`` says what a bad weight does).
    """
    return lines_as_trades(read_landed_lines(spark, path, header_line), on_bad=on_bad, sep=sep)
