"""A stored vote table, partitioned by contest, with a manifest of committed contests.

Layout below ``store``:

* ``votes/contest_id=<id>/`` parquet files of the vote table;
* ``manifest/`` one row per committed contest (contest_id, run_id, rows);
* ``examined/`` the page_id of every page parsed so far.

A contest counts as stored only once its manifest row exists.  Data files are
written with dynamic partition overwrite, so a contest whose write was
interrupted before its manifest row was appended is simply written again by
the next run, replacing (never duplicating) what the stopped run left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from seatwise.session import cut_lineage

VOTE_TABLE_SCHEMA = StructType([
    StructField("party", StringType()),
    StructField("list_position", IntegerType()),
    StructField("candidate", StringType()),
    StructField("votes", LongType()),
    StructField("contest_id", StringType()),
])
VOTE_TABLE_COLUMNS = ("contest_id", "party", "list_position", "candidate", "votes")
MANIFEST_SCHEMA = "contest_id string, run_id string, rows long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_by_contest(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as parquet partitioned by contest_id and return the stored rows, columns as given.

    Rows are gathered by contest first, so a contest has one file. Folders and files take
    longer to make than their few rows to write, so all cores share them, however small the table is.
    """
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    df.repartition(tasks, "contest_id").write.mode("errorifexists").partitionBy("contest_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_votes(spark: SparkSession, store: str) -> DataFrame:
    """The stored vote table of committed contests."""
    votes_path, manifest = f"{store}/votes", committed_contests(spark, store)
    if not _exists(spark, votes_path):
        return spark.createDataFrame([], VOTE_TABLE_SCHEMA).select(*VOTE_TABLE_COLUMNS)
    votes = spark.read.schema(VOTE_TABLE_SCHEMA).parquet(votes_path)
    return votes.join(manifest, "contest_id", "left_semi").select(*VOTE_TABLE_COLUMNS)


def committed_contests(spark: SparkSession, store: str) -> DataFrame:
    """Contests whose vote rows are committed to the store."""
    path = f"{store}/manifest"
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("contest_id")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path).select("contest_id").distinct()


def examined_pages(spark: SparkSession, store: str) -> DataFrame:
    """Pages that earlier runs have parsed, whether or not they gave any votes."""
    path = f"{store}/examined"
    if not _exists(spark, path):
        return spark.createDataFrame([], "page_id long")
    return spark.read.schema("page_id long").parquet(path)


def write_votes(votes: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Write vote rows (all of one or more contests) and then commit their contests.

    Returns the manifest rows appended.  The data write replaces the written
    contests' partitions; the manifest append happens only after it succeeded.
    """
    spark = votes.sparkSession
    run_id = run_id or uuid.uuid4().hex
    # Materialise once: the same rows feed the data write and the manifest.
    rows = cut_lineage(votes.select(*VOTE_TABLE_COLUMNS))
    (rows.hint("rebalance", "contest_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("contest_id").parquet(f"{store}/votes"))
    manifest = (rows.groupBy("contest_id").agg(F.count(F.lit(1)).alias("rows"))
                .select("contest_id", F.lit(run_id).alias("run_id"), F.col("rows").cast("long")))
    manifest.write.mode("append").parquet(f"{store}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/manifest").filter(
        F.col("run_id") == run_id)
