"""The hourly timeline equals the batch result over the reports received by the end of each hour."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators.results import results
from seatwise.sources import tables
from seatwise.streaming import timeline as tl
from tests.test_streaming import DELIVERIES, REPORT_SCHEMA


def run(spark, deliveries, stops, **settings):
    """The timeline of deliveries landed file by file, with a stop after each of ``stops``."""
    root = tempfile.mkdtemp(prefix="timeline-")
    schema = deliveries[0].schema
    for number, delivery in enumerate(deliveries):
        delivery.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if number in stops:
            tl.start_timeline(spark, f"{root}/landing", root, f"{root}/ckpt", schema=schema, **settings).awaitTermination()
    return root


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def contests(spark):
    return spark.createDataFrame([("C", 0.05, 3, "sainte_lague", None), ("D", 0.0, 0, "dhondt", None)],
                                 "contest_id string, threshold double, total_seats int, seat_method string, first_divisor double")


def test_late_revisions_change_later_hours_only(spark, contests):
    """Invented deliveries: A's list vote is revised days after the first hour, which keeps its count."""
    root = run(spark, [spark.createDataFrame(d, REPORT_SCHEMA) for d in DELIVERIES], {0, 1, 2})
    found = rows(tl.write_timeline(spark, root, contests))
    hour = lambda minute: (dt.datetime(2023, 5, 14, 18) + dt.timedelta(minutes=minute)).replace(minute=0)
    assert found == [("C", hour(0), "A", 13, 13 / 20, 2, 2), ("C", hour(0), "B", 7, 7 / 20, 1, 1),
                     ("C", hour(4000), "A", 15, 15 / 22, 2, 0), ("C", hour(4000), "B", 7, 7 / 22, 1, 0),
                     ("D", hour(5000), "A", 0, None, 0, 0)]


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    reports = tables.precinct_reports(spark, small_dir)
    part = F.ntile(4).over(tl.Window.orderBy("received_at"))
    parts = reports.withColumn("part", part)
    return reports, [parts.where(F.col("part") == n).drop("part") for n in range(1, 5)]


def test_restarts_change_nothing_and_hours_equal_the_batch(spark, small_dir, sample):
    reports, parts = sample
    contests = tables.contests(spark, small_dir)
    stopped = tl.write_timeline(spark, run(spark, parts, {0, 1, 2, 3}, longest_delivery="1 hour"), contests)
    through = tl.write_timeline(spark, run(spark, parts, {3}, files_per_batch=2), contests)
    found = rows(stopped)
    assert found == rows(through) and len(found) > 100
    hours = sorted({r[1] for r in found})
    for hour in (hours[0], hours[len(hours) // 2], hours[-1]):
        until = reports.where(F.col("received_at").cast("timestamp") < F.lit(hour + dt.timedelta(hours=1)))
        votes = results(until)
        want = {(r.contest_id, r.party): r.votes for r in al.party_totals(votes).collect()}
        seats = {(r.contest_id, r.party): r.seats for r in al.party_seats(votes, contests).collect()}
        latest = {}
        for r in found:
            if r[1] <= hour:
                latest.setdefault(r[0], {}).setdefault(r[1], {})[r[2]] = r[3], r[5]
        got = {(c, p): v for c, by_hour in latest.items() for p, v in by_hour[max(by_hour)].items()}
        assert got == {k: (v, seats.get(k, 0)) for k, v in want.items()}, hour
