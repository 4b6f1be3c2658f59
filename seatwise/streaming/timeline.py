"""Votes and seats hour by hour while precinct reports stream in.

A streaming aggregation keeps the newest revision that arrived of every count
in every hour. The hour is that of arrival, so a late revision starts a new
entry and leaves earlier hours as they were. A count's value at the end of an
hour is its newest revision up to then; the timeline adds up how much each
hour changed it.

Every micro-batch goes to a versioned log, and a restart replays at most the
unfinished one. State is kept only for hours that can still receive
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.operators.allocation import reaches_threshold
from seatwise.operators.apportionment import apportion
from seatwise.streaming import ledger
from seatwise.streaming.precincts import REPORT_KEY
from seatwise.streaming.source import arriving_files

HOUR_KEY = (*REPORT_KEY, "hour")
LOG_SCHEMA = ("contest_id string, precinct_id string, party string, list_position int, hour timestamp, "
              "best struct<revision: int, arrival: long, report_id: long, votes: long>")


def start_timeline(spark: SparkSession, source: str, out: str, checkpoint: str, schema=None,
                   files_per_batch: int | None = None, available_now: bool = True,
                   longest_delivery: str | None = None) -> StreamingQuery:
    """Start the stream over report files arriving in ``source``; changes go to the log ``out/log``.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch. With ``longest_delivery`` (such as "2 days"), the longest time between the
    receipt of a report and its file, older hours are dropped from the state;
    reports delivered later than that would be lost. Without it they stay.
    """
    schema = schema or spark.read.parquet(source).schema
    received = F.col("received_at").cast("timestamp")
    reports = arriving_files(spark, source, schema, files_per_batch).withColumn("received", received)
    if longest_delivery:
        reports = reports.withWatermark("received", longest_delivery)
    best = F.max(F.struct(F.col("revision").cast("int").alias("revision"), F.unix_micros("received").alias("arrival"),
                          "report_id", "votes"))
    hours = (reports.groupBy(*REPORT_KEY, F.window("received", "1 hour").alias("window")).agg(best.alias("best"))
             .select(*REPORT_KEY, F.col("window.start").alias("hour"), "best"))
    writer = (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(ledger.batch_writer(f"{out}/log")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_votes(changes: DataFrame) -> DataFrame:
    """Each party's votes at the end of every hour in which its contest received a report.

    ``changes`` has the newest revision received in an hour, per count and hour.
    """
    count = Window.partitionBy(*REPORT_KEY).orderBy("hour")
    value = F.coalesce(F.max("best").over(count)["votes"], F.lit(0))
    deltas = (changes.withColumn("value", value)
              .withColumn("delta", F.col("value") - F.lag("value", 1, 0).over(count))
              .groupBy("contest_id", "party", "hour").agg(F.sum("delta").alias("delta")))
    hours = deltas.select("contest_id", "hour").distinct()
    first = deltas.groupBy("contest_id", "party").agg(F.min("hour").alias("first"))
    grid = hours.join(first, "contest_id").where("hour >= first").drop("first")
    so_far = Window.partitionBy("contest_id", "party").orderBy("hour")
    return (grid.join(deltas, ["contest_id", "party", "hour"], "left")
            .select("contest_id", "hour", "party", F.coalesce(F.sum("delta").over(so_far), F.lit(0)).alias("votes")))


def hourly_seats(votes: DataFrame, contests: DataFrame) -> DataFrame:
    """The timeline: votes, share, seats and change of seats of each party at the end of each hour.

    Seats follow the contest's own threshold and method, as if counting had ended then.
    """
    now = ["contest_id", "hour"]
    share = F.try_divide(F.col("votes").cast("double"), F.sum("votes").over(Window.partitionBy(*now)))
    rows = votes.withColumn("vote_share", share).join(
        contests.select("contest_id", "threshold", "total_seats", "seat_method", "first_divisor"), "contest_id")
    seated = apportion(rows.where(reaches_threshold()), by=now, unit="party", votes="votes", seats="total_seats",
                       method="seat_method", first_divisor="first_divisor")
    before = F.lag("seats", 1, 0).over(Window.partitionBy("contest_id", "party").orderBy("hour"))
    return (rows.select(*now, "party", "votes", "vote_share").join(seated.select(*now, "party", "seats"), [*now, "party"], "left")
            .withColumn("seats", F.coalesce("seats", F.lit(0)).cast("long"))
            .withColumn("seat_change", F.col("seats") - before))


def write_timeline(spark: SparkSession, out: str, contests: DataFrame) -> DataFrame:
    """Store the timeline of everything received so far as ``out/timeline`` and return it."""
    changes = ledger.latest(spark, f"{out}/log", HOUR_KEY, LOG_SCHEMA)
    return ledger.compact(hourly_seats(hourly_votes(changes), contests), f"{out}/timeline")
