"""From delivered precinct reports to the contest vote table.

Precinct reports arrive several times per counting unit: revisions replace
earlier counts, some reports are delivered twice, and some arrive late.  The
current count of a (contest, precinct, party, list position) is the report
with the highest revision; the vote table sums current counts over precincts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_KEY = ("contest_id", "precinct_id", "party", "list_position")
RESULT_KEY = ("contest_id", "party", "list_position")


def current_counts(reports: DataFrame) -> DataFrame:
    """One row per report key holding the report of highest revision.

    Built as one aggregation of ``max(struct(revision, received_at, report_id,
    ...))``: it is order independent (a late, lower revision never wins), a
    repeated delivery changes nothing, and Spark combines partial maxima before
    the shuffle, so only one row per key and map task crosses the network.
    Equal revisions fall back to the later arrival, then the larger report id.
    """
    best = F.max(F.struct("revision", "received_at", "report_id", "votes", "reported_at")).alias("best")
    return (reports.groupBy(*REPORT_KEY).agg(best)
            .select(*REPORT_KEY, "best.revision", "best.votes", "best.reported_at"))


def results(reports: DataFrame) -> DataFrame:
    """The vote table: current counts summed per (contest_id, party, list_position).

    A NULL count contributes 0.  Columns: contest_id, party, list_position, votes.
    """
    return (current_counts(reports)
            .groupBy(*RESULT_KEY)
            .agg(F.sum(F.coalesce(F.col("votes"), F.lit(0))).cast("long").alias("votes")))


CURRENT_COLUMNS = (*REPORT_KEY, "revision", "received_at", "report_id", "votes", "reported_at")


def merge_reports(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge delivered reports into a current-counts table with the same columns.

    The newest revision wins whatever the arrival order; a repeated delivery
    or a stale revision changes nothing, so merging the same reports twice,
    or in any split into batches, gives the same table.
    """
    both = current.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
    best = F.max(F.struct("revision", "received_at", "report_id", "votes", "reported_at")).alias("best")
    return both.groupBy(*REPORT_KEY).agg(best).select(*REPORT_KEY, "best.*")


def precinct_results(reports: DataFrame) -> DataFrame:
    """Per (contest_id, precinct_id, party): final votes, share of the precinct's votes, place.

    Votes add the list and personal current counts (NULL as 0).  place ranks
    the precinct's parties by votes, equal votes sharing a place; vote_share
    is NULL in a precinct without votes.  The window per precinct holds one
    row per party, however many reports were delivered.
    """
    per_party = (current_counts(reports)
                 .groupBy("contest_id", "precinct_id", "party")
                 .agg(F.sum(F.coalesce(F.col("votes"), F.lit(0))).cast("long").alias("votes")))
    precinct = Window.partitionBy("contest_id", "precinct_id")
    share = F.try_divide(F.col("votes").cast("double"), F.sum("votes").over(precinct).cast("double"))
    place = F.rank().over(precinct.orderBy(F.col("votes").desc())).cast("int")
    return per_party.select("contest_id", "precinct_id", "party", "votes", share.alias("vote_share"),
                            place.alias("place"))


DELIVERY_AUDIT_COLUMNS = ("contest_id", "reports", "repeated_rows", "counting_units", "superseded",
                          "out_of_order", "late", "null_votes", "null_votes_current",
                          "max_delay_hours")


def delivery_audit(reports: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per contest: how its precinct reports were delivered.

    * reports: distinct reports (rows equal in report_id are one report);
    * repeated_rows: copies beyond the first of a delivered report;
    * counting_units: distinct (precinct, party, list position);
    * superseded: reports that are not their unit's current one (see
      :func:`current_counts`);
    * out_of_order: reports that arrived after a higher revision of their unit;
    * late: reports received ``late_after_hours`` or more after they were reported;
    * null_votes / null_votes_current: reports without a count, all and current;
    * max_delay_hours: the longest time from report to arrival.

    Reports are shuffled once, by counting unit: copies are merged and the
    per-unit windows (a handful of revisions each) reuse that partitioning;
    the per-contest counts are combined map-side.
    """
    key = list(REPORT_KEY)
    merged = (reports.repartition(*key)
              .groupBy(*key, "report_id")
              .agg(F.count(F.lit(1)).alias("_copies"), F.first("revision").alias("revision"),
                   F.first("received_at").alias("received_at"),
                   F.first("reported_at").alias("reported_at"), F.first("votes").alias("votes")))
    unit = Window.partitionBy(*key)
    earlier = unit.orderBy("received_at", "report_id").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct("revision", "received_at", "report_id")).over(unit)
    current = best["report_id"] == F.col("report_id")
    out_of_order = F.coalesce(F.max("revision").over(earlier) > F.col("revision"), F.lit(False))
    delay = F.timestamp_diff("MICROSECOND", F.col("reported_at"), F.col("received_at"))
    audited = merged.select("contest_id", "_copies", "votes", current.alias("_current"),
                            out_of_order.alias("_ooo"), delay.alias("_delay"))
    late_us = F.lit(int(late_after_hours * 3_600_000_000))
    cur = F.col("_current")
    return (audited.groupBy("contest_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum(F.col("_copies") - 1).cast("long").alias("repeated_rows"),
                 F.count_if(cur).alias("counting_units"),
                 F.count_if(~cur).alias("superseded"),
                 F.count_if(F.col("_ooo")).alias("out_of_order"),
                 F.count_if(F.col("_delay") >= late_us).alias("late"),
                 F.count_if(F.col("votes").isNull()).alias("null_votes"),
                 F.count_if(F.col("votes").isNull() & cur).alias("null_votes_current"),
                 (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
            .select(*DELIVERY_AUDIT_COLUMNS))
