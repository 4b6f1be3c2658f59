"""Partitions whose size does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000  # rows in a partition, on average


def partitions_for(spark: SparkSession, rows: int, task_rows: int = TASK_ROWS) -> int:
    """Partitions for a table of ``rows`` rows, one for each core at least."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // task_rows))


def spread(df: DataFrame, *key: str, rows: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` with each key's rows in one partition; more rows give more partitions, not larger ones.

    ``rows`` is the number of rows to plan for. By default ``df`` is counted, which is cheap for a stored table.
    """
    return df.repartition(partitions_for(df.sparkSession, df.count() if rows is None else rows, task_rows), *key)
