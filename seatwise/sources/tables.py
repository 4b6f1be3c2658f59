"""Read the raw input tables of an election workload from a folder of parquet files.

Each table is one parquet dataset named ``<table>.parquet`` below ``base``.
Only the columns a job selects are read: Catalyst prunes the scan and pushes
filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("contests", "parties", "candidates", "result_pages", "precinct_reports", "ballots")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored below ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def contests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "contests")


def parties(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "parties")


def candidates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "candidates")


def result_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "result_pages")


def precinct_reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "precinct_reports")


def ballots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ballots")
