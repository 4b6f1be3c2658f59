"""Headed UTF-8 CSV files, one folder per contest.

NULL is written and read as ``NA``; fields holding the separator, quotes or
line breaks are quoted with quotes doubled, and white space is kept, so names
such as ``Größe, Alex`` round-trip exactly.  The contest is taken from the
folder name on read, with a fixed schema (no inference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise.sources.store import VOTE_TABLE_COLUMNS, VOTE_TABLE_SCHEMA

CSV_OPTIONS = {"header": "true", "nullValue": "NA", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, by: str = "contest_id") -> None:
    """Write ``df`` as headed CSV, one folder per value of ``by``; a folder has few files."""
    df.hint("rebalance", by).write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, by: str = "contest_id") -> DataFrame:
    """Read what ``write_csv`` wrote; ``schema`` is that of the written rows, in their column order."""
    stored = StructType([f for f in schema if f.name != by] + [schema[by]])
    return (spark.read.schema(stored).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
            .select(*schema.names))


def write_results_csv(df: DataFrame, path: str, by: str = "contest_id") -> None:
    """Write the vote table as headed CSV, one folder per value of ``by``."""
    write_csv(df.select(*VOTE_TABLE_COLUMNS), path, by)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed result CSV files below ``path`` into the vote table."""
    return read_csv(spark, path, VOTE_TABLE_SCHEMA).select(*VOTE_TABLE_COLUMNS)
