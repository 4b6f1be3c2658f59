"""The tables of the election report agree with each other and with the single jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from seatwise.plans import comparisons, ingest
from seatwise.plans.election_report import REPORT_TABLES, election_report
from seatwise.sources import tables
from tests.oracle import normalized

KEY = ["contest_id", "party"]


@pytest.fixture(scope="module")
def report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="report-") + "/tables"
    summary = election_report(spark, small_dir, out).cache()
    return summary, {name: spark.read.parquet(f"{out}/{name}") for name in (*REPORT_TABLES, "votes")}


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_tables_agree(report):
    summary, written = report
    assert summary.count() > 10 and not rows(summary.where(" OR ".join(f"{c} IS NULL" for c in summary.columns)))
    seats = written["seat_quotas"].groupBy(*KEY).pivot("bank", ["list", "person"]).agg(F.sum("seats")).na.fill(0)
    assert rows(seats) == rows(summary.select(*KEY, "list_seats", "person_seats"))
    votes = written["votes_by_position"].groupBy(*KEY).agg(F.sum("votes"))
    assert rows(votes) == rows(summary.select(*KEY, "votes"))
    women = {r.model: r.n for r in written["gender"].where("gender = 'w'").collect()}
    assert women["person_first"] == summary.agg(F.sum("women")).first()[0]
    migration = {r.model: r.n for r in written["migration"].where("migration = 'ja'").collect()}
    assert migration["person_first"] == summary.agg(F.sum("migration")).first()[0]
    assert written["votes_per_seat"].count() == written["votes"].select("contest_id").distinct().count()


def test_tables_equal_the_single_jobs(spark, small_dir, report):
    _, written = report
    outcomes = ingest.page_to_mandates(spark, small_dir)
    assert rows(written["outcomes"].select(*outcomes.columns)) == rows(outcomes)
    assert rows(written["top_candidates"]) == rows(comparisons.top_candidates_named(spark, small_dir))


def test_summary_equals_counting_candidates(spark, small_dir, report):
    summary, written = report
    roster = {}
    for r in tables.candidates(spark, small_dir).collect():
        marks = roster.setdefault((r.contest_id, r.party, r.list_position), set())
        marks |= {"w"} if r.weiblich == "ja" else set()
        marks |= {"ja"} if r.migration == "ja" else set()
    want = {}
    for r in written["outcomes"].where("person_first in ('person', 'list')").collect():
        marks = roster.get((r.contest_id, r.party, r.list_position), set())
        counts = want.setdefault((r.contest_id, r.party), [0] * 6)
        for i, one in enumerate((True, "w" in marks, "ja" in marks, r.list_first == "none", r.list_only == "none",
                                 r.rank_only == "none")):
            counts[i] += one
    for r in summary.collect():
        assert [r.elected, r.women, r.migration, r.lost_list_first, r.lost_list_only, r.lost_rank_only] == want.get(
            (r.contest_id, r.party), [0] * 6)
