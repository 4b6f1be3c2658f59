"""Running vote totals while precinct reports stream in.

Reports arrive in any order, some twice, some days late, and a higher
revision replaces the count of a lower one.  A streaming aggregation keeps,
per precinct key, the report in force as ``max(struct(revision, arrival,
report id, votes))``: order independent, unchanged by repeats and stale
revisions, and held in Spark's state store with no Python per key.  In update
mode each micro-batch yields only the keys it changed; these go to a
versioned log, and the totals sum each key's latest count.  There is no
watermark, so late reports count however late they are; the state is one row
per precinct key (in RocksDB with the settings of
:func:`seatwise.session.build_session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.streaming import ledger
from seatwise.streaming.source import arriving_files

REPORT_KEY = ("contest_id", "precinct_id", "party", "list_position")
TOTAL_KEY = ("contest_id", "party", "list_position")
LOG_SCHEMA = ("contest_id string, precinct_id string, party string, list_position int, "
              "revision int, votes long")


def start_precinct_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                          schema=None, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream from parquet files arriving in ``source``.

    Changed precinct counts go to the log ``out/log``; progress and state to
    ``checkpoint``.  Restarting with the same checkpoint resumes after the
    last committed batch.  With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running.
    """
    schema = schema or spark.read.parquet(source).schema
    arrival = F.unix_micros(F.col("received_at").cast("timestamp"))
    reports = arriving_files(spark, source, schema, files_per_batch)
    current = (reports.groupBy(*REPORT_KEY)
               .agg(F.max(F.struct(F.col("revision").cast("int").alias("revision"), arrival.alias("arrival"),
                                   "report_id", "votes")).alias("best"))
               .select(*REPORT_KEY, "best.revision", "best.votes"))
    writer = (current.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(ledger.batch_writer(f"{out}/log")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def precinct_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per (contest_id, party, list_position): latest counts, NULL as 0."""
    counts = ledger.latest(spark, f"{out}/log", REPORT_KEY, LOG_SCHEMA)
    return (counts.groupBy(*TOTAL_KEY)
            .agg(F.sum(F.coalesce(F.col("votes"), F.lit(0))).cast("long").alias("votes")))


def write_totals(spark: SparkSession, out: str) -> DataFrame:
    """Store the current totals as the table ``out/totals`` and return it."""
    return ledger.compact(precinct_totals(spark, out), f"{out}/totals")
