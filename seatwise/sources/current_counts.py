"""A keyed table of current precinct counts, dealt into buckets by contest and precinct.

Each upsert reads the buckets a delivery touches, merges the delivery into them
(newest revision wins) and writes them as new files. The last step stores
which run holds each bucket's current files; until then readers see the
table as it was, so a stop at any time loses nothing and the delivery can be
merged again. Replaced files are left for the owner of the table to archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwise.operators.results import CURRENT_COLUMNS, merge_reports
from seatwise.sources.store import _exists

BUCKETS = 8      # of a new table; give a large one about a bucket for every ten million counts
PUBLIC_COLUMNS = ("contest_id", "precinct_id", "party", "list_position", "revision", "votes",
                  "reported_at")
VERSION_SCHEMA = "bucket int, run string, buckets int"


def _latest_version(spark: SparkSession, table: str) -> str | None:
    """Name of the newest version that was stored completely."""
    if not _exists(spark, f"{table}/versions"):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/versions")
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted((entry.getPath().getName() for entry in listed), reverse=True)
    return next((name for name in names if _exists(spark, f"{table}/versions/{name}/_SUCCESS")), None)


def _current_runs(spark: SparkSession, table: str) -> tuple[dict[int, str], int | None]:
    """The run holding each bucket's current files (one entry per bucket), and the table's number of buckets."""
    version = _latest_version(spark, table)
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{table}/versions/{version}").collect() if version else []
    return {r.bucket: r.run for r in rows}, rows[0].buckets if rows else None


def _stored(spark: SparkSession, table: str, runs: dict[int, str], schema: StructType) -> DataFrame:
    rows = StructType([f for c in CURRENT_COLUMNS for f in schema.fields if f.name == c])
    if not runs:
        return spark.createDataFrame([], rows)
    return spark.read.schema(rows).parquet(*(f"{table}/data/run={run}/bucket={b}" for b, run in sorted(runs.items())))


def read_current(spark: SparkSession, table: str, reports_schema: StructType) -> DataFrame:
    """The current-counts table (empty if nothing was merged yet).

    ``reported_at`` is a TIMESTAMP instant: report times are UTC wall-clock
    values, which the session's UTC time zone maps one to one.
    """
    runs, _ = _current_runs(spark, table)
    return (_stored(spark, table, runs, reports_schema).withColumn("reported_at", F.col("reported_at").cast("timestamp"))
            .select(*PUBLIC_COLUMNS))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("contest_id", "precinct_id"), F.lit(buckets)).cast("int")


def upsert(incoming: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Merge one delivery of precinct reports into the table at ``table``.

    ``buckets`` counts for the first delivery only; later ones keep the table's
    number. One upsert may run at a time.
    """
    spark, run = incoming.sparkSession, uuid.uuid4().hex
    runs, known = _current_runs(spark, table)
    buckets = known or buckets
    delivery = incoming.select(*CURRENT_COLUMNS)
    touched = {r.bucket for r in delivery.select(_bucket(buckets).alias("bucket")).distinct().collect()}
    if not touched:
        return
    current = _stored(spark, table, {b: r for b, r in runs.items() if b in touched}, delivery.schema)
    (merge_reports(current, delivery).select(*CURRENT_COLUMNS, _bucket(buckets).alias("bucket"))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table}/data/run={run}"))
    rows = [(bucket, held, buckets) for bucket, held in (runs | dict.fromkeys(touched, run)).items()]
    number = int((_latest_version(spark, table) or "0-").partition("-")[0]) + 1
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{table}/versions/{number:09d}-{run}")


def reports_as_delivered(reports: DataFrame) -> DataFrame:
    """Columns of a delivery, from the precinct report table."""
    return reports.select(*CURRENT_COLUMNS).withColumn("revision", F.col("revision").cast("int"))
