"""Precinct reports as delivered: streams, upserts, the delivery audit and per-precinct
results.  Order, repeats, late rows and restarts do not change the result."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from seatwise.operators import covoting as cv
from seatwise.operators.reports import strongholds
from seatwise.operators.results import current_counts, delivery_audit, precinct_results, results
from seatwise.sources import current_counts as cc
from seatwise.sources import tables
from seatwise.streaming import precincts as ps

REPORT_SCHEMA = ("report_id long, contest_id string, precinct_id string, party string, "
                 "list_position int, votes long, revision int, reported_at timestamp, "
                 "received_at timestamp")


def _t(minute):
    return dt.datetime(2023, 5, 14, 18, 0) + dt.timedelta(minutes=minute)


# Invented deliveries: a repeated report, a revision arriving before its predecessor,
# a NULL count in a superseded report, and a report that arrives days late.
DELIVERIES = [
    [(1, "C", "p1", "A", 0, 10, 1, _t(0), _t(1)), (2, "C", "p1", "A", 1, None, 1, _t(0), _t(1)),
     (3, "C", "p2", "B", 0, 7, 2, _t(5), _t(6))],
    [(1, "C", "p1", "A", 0, 10, 1, _t(0), _t(1)), (4, "C", "p2", "B", 0, 5, 1, _t(2), _t(9)),
     (5, "C", "p1", "A", 1, 3, 2, _t(8), _t(10))],
    [(6, "C", "p1", "A", 0, 12, 2, _t(20), _t(4000)), (7, "D", "p9", "A", 0, 0, 1, _t(1), _t(5000))],
]


def _landing(spark, base, rows_list, schema):
    for rows in rows_list:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(base)


def test_precinct_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    for phase in (DELIVERIES[:1], DELIVERIES[1:]):
        _landing(spark, f"{root}/landing", phase, REPORT_SCHEMA)
        ps.start_precinct_totals(spark, f"{root}/landing", root, f"{root}/ckpt",
                                 schema=schema, files_per_batch=1).awaitTermination()
    got = {tuple(r[:3]): r.votes for r in ps.write_totals(spark, root).collect()}
    assert got == {("C", "A", 0): 12, ("C", "A", 1): 3, ("C", "B", 0): 7, ("D", "A", 0): 0}
    every = spark.createDataFrame([r for d in DELIVERIES for r in d], REPORT_SCHEMA)
    batch = {tuple(r[:3]): r.votes for r in results(every).collect()}
    assert got == batch



def test_precinct_stream_without_file_cap(spark):
    """All deliveries already landed: one uncapped micro-batch gives the same totals."""
    root = tempfile.mkdtemp(prefix="stream-")
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    _landing(spark, f"{root}/landing", DELIVERIES, REPORT_SCHEMA)
    query = ps.start_precinct_totals(spark, f"{root}/landing", root, f"{root}/ckpt", schema=schema)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == sum(len(d) for d in DELIVERIES)
    got = {tuple(r[:3]): r.votes for r in ps.write_totals(spark, root).collect()}
    assert got == {("C", "A", 0): 12, ("C", "A", 1): 3, ("C", "B", 0): 7, ("D", "A", 0): 0}

def test_upsert_is_order_and_repeat_independent(spark):
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    frames = [cc.reports_as_delivered(spark.createDataFrame(d, REPORT_SCHEMA)) for d in DELIVERIES]
    one, two = tempfile.mkdtemp(prefix="up-"), tempfile.mkdtemp(prefix="up-")
    for f in frames:
        cc.upsert(f, one)
    for f in [frames[2], frames[0], frames[1], frames[0], frames[2]]:
        cc.upsert(f, two)
    a = sorted(map(tuple, cc.read_current(spark, one, schema).collect()), key=str)
    b = sorted(map(tuple, cc.read_current(spark, two, schema).collect()), key=str)
    assert a == b
    every = spark.createDataFrame([r for d in DELIVERIES for r in d], REPORT_SCHEMA)
    want = current_counts(every).select(*cc.PUBLIC_COLUMNS)
    assert a == sorted(map(tuple, want.collect()), key=str)


def test_a_stopped_upsert_loses_nothing(spark, tmp_path, monkeypatch):
    """The second delivery stops after its data are written, before its version is; merging it again completes it."""
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    frames = [cc.reports_as_delivered(spark.createDataFrame(d, REPORT_SCHEMA)) for d in DELIVERIES]
    rows = lambda: sorted(map(tuple, cc.read_current(spark, str(tmp_path), schema).collect()), key=str)
    cc.upsert(frames[0], str(tmp_path))
    before = rows()
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cc.upsert(frames[1], str(tmp_path))
    (tmp_path / "versions" / "000000009-part").mkdir()    # a version whose write never ended
    assert rows() == before
    cc.upsert(frames[1], str(tmp_path))
    both = spark.createDataFrame(DELIVERIES[0] + DELIVERIES[1], REPORT_SCHEMA)
    assert rows() == sorted(map(tuple, current_counts(both).select(*cc.PUBLIC_COLUMNS).collect()), key=str)


def test_upsert_leaves_untouched_buckets_and_writes_few_files(spark, tmp_path):
    rows = [(i, f"C{i % 3}", f"p{i}", "A", 0, i, 1, _t(0), _t(1)) for i in range(300)]
    first = cc.reports_as_delivered(spark.createDataFrame(rows, REPORT_SCHEMA).repartition(8))
    cc.upsert(first, str(tmp_path))
    files = lambda: {str(p) for p in (tmp_path / "data").rglob("*.parquet")}
    before = files()
    assert len(before) <= cc.BUCKETS
    cc.upsert(first.where("precinct_id = 'p5'").withColumn("revision", F.lit(2)), str(tmp_path))
    assert before < files() and len(files() - before) == 1


def test_delivery_audit_of_example_deliveries(spark):
    every = spark.createDataFrame([r for d in DELIVERIES for r in d], REPORT_SCHEMA)
    got = {r.contest_id: r for r in delivery_audit(every).collect()}
    c, d = got["C"], got["D"]
    # C: reports 1-6, report 1 delivered twice, three counting units; reports 1, 2 and 4
    # are superseded; 4 (revision 1) arrived after revision 2; 6 arrived 3980 minutes
    # after it was reported; 2 has no count but is superseded.
    assert (c.reports, c.repeated_rows, c.counting_units, c.superseded) == (6, 1, 3, 3)
    assert (c.out_of_order, c.late, c.null_votes, c.null_votes_current) == (1, 1, 1, 0)
    assert c.max_delay_hours == pytest.approx(3980 / 60)
    # D: one report, 4999 minutes late.
    assert (d.reports, d.repeated_rows, d.counting_units, d.superseded, d.out_of_order) == (1, 0, 1, 0, 0)
    assert (d.late, d.max_delay_hours) == (1, pytest.approx(4999 / 60))


def test_precinct_results_and_strongholds_example(spark):
    # Made-up final reports: q1 splits 40/40 between A (list and personal) and B,
    # q2 gives B three quarters, q3 has no votes at all.
    rows = [(1, "X", "q1", "A", 0, 30, 1, _t(0), _t(1)), (2, "X", "q1", "A", 1, 10, 1, _t(0), _t(1)),
            (3, "X", "q1", "B", 0, 40, 1, _t(0), _t(1)), (4, "X", "q2", "A", 0, 10, 1, _t(0), _t(1)),
            (5, "X", "q2", "B", 0, 30, 1, _t(0), _t(1)), (6, "X", "q3", "A", 0, 0, 1, _t(0), _t(1)),
            (7, "X", "q3", "B", 0, 0, 1, _t(0), _t(1)), (8, "X", "q2", "B", 0, 99, 0, _t(0), _t(2))]
    results_df = precinct_results(spark.createDataFrame(rows, REPORT_SCHEMA))
    got = {(r.precinct_id, r.party): (r.votes, r.vote_share, r.place) for r in results_df.collect()}
    assert got == {("q1", "A"): (40, 0.5, 1), ("q1", "B"): (40, 0.5, 1), ("q2", "A"): (10, 0.25, 2),
                   ("q2", "B"): (30, 0.75, 1), ("q3", "A"): (0, None, 1), ("q3", "B"): (0, None, 1)}
    best = {(r.party, r.rank): r.precinct_id for r in strongholds(results_df, 2).collect()}
    assert best == {("A", 1): "q1", ("A", 2): "q2", ("B", 1): "q2", ("B", 2): "q1"}
