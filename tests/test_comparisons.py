"""Comparison jobs against reference SQL, plain searches and round trips."""

from __future__ import annotations

import pytest

from seatwise.operators.comparisons import find_candidates, numbered, roster_audit
from seatwise.plans import comparisons, comparisons_sql as sql, ingest
from tests.oracle import assert_matches_sql, normalized


@pytest.mark.parametrize("job,statement", [
    (comparisons.disproportionality, sql.DISPROPORTIONALITY_SQL),
    (comparisons.precinct_outliers, sql.PRECINCT_OUTLIERS_SQL),
    (comparisons.election_swing, sql.ELECTION_SWING_SQL),
    (comparisons.recount_reconciliation, sql.RECOUNT_RECONCILIATION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale, job, statement):
    assert_matches_sql(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", statement)


def test_candidates_are_found_like_in_a_plain_search(spark, small_dir):
    mandates = ingest.page_to_mandates(spark, small_dir).cache()
    want = sorted((r for r in mandates.collect() if r.list_seats is not None and "an" in r.candidate.lower()
                   and str(r.votes).startswith("1") and "list" in r.list_first),
                  key=lambda r: (-r.votes, r.contest_id, r.party.encode(), r.list_position))
    got = comparisons.candidate_finder(spark, small_dir).orderBy("row_no").collect()
    assert want and [(r.row_no, r.contest_id, r.party, r.list_position) for r in got] == [
        (i + 1, r.contest_id, r.party, r.list_position) for i, r in enumerate(want)]
    by_name = find_candidates(mandates, order=[("candidate", False)]).orderBy("row_no").collect()
    assert [r.candidate for r in by_name] == sorted((r.candidate for r in by_name), key=str.encode)


def test_rows_are_numbered_across_partitions(spark):
    rows = numbered(spark.range(5000).selectExpr("id", "(id * 7919) % 5000 AS place").repartition(13), ["place"])
    assert all(r.row_no == r.place + 1 for r in rows.collect())


def test_top_candidates_by_name(spark, small_dir):
    votes = [r for r in ingest.ingest_result_pages(spark, small_dir).collect() if r.list_position >= 1]
    got = comparisons.top_candidates_named(spark, small_dir).collect()
    for contest in {r.contest_id for r in votes}:
        own = sorted((r for r in votes if r.contest_id == contest),
                     key=lambda r: (r.votes is None, -(r.votes or 0), r.party.encode(), r.list_position))[:20]
        assert sorted((r.rank, r.party, r.list_position, r.candidate) for r in got if r.contest_id == contest) == [
            (i + 1, r.party, r.list_position, r.candidate) for i, r in enumerate(own)]


def test_outcomes_survive_csv(spark, small_dir):
    same = [ingest.write_mandates_csv(spark, small_dir), ingest.page_to_mandates(spark, small_dir)]
    first, second = (normalized(tuple(r) for r in df.collect()) for df in same)
    assert first == second and same[0].dtypes == same[1].dtypes


def test_roster_audit_of_example_rosters(spark):
    """Made-up names on a page and in a roster."""
    page = spark.createDataFrame([("x", "P", i, n, 1) for i, n in enumerate(["", "Ö, A", "B, C", "D, E", None, "F, G"])],
                                 "contest_id string, party string, list_position int, candidate string, votes long")
    roster = spark.createDataFrame(
        [("x", "P", 1, "Ö,\u00a0A", "ja", None), ("x", "P", 1, "Ö, A ", "ja", ""), ("x", "P", 2, "b, c", None, None),
         ("x", "P", 3, "D, E", None, "ja"), ("x", "P", 3, "D, X", None, "ja"), ("x", "P", 9, "N, N", "", ""),
         ("y", "P", 1, "no page", None, None)],
        "contest_id string, party string, list_position int, candidate string, weiblich string, migration string")
    got = {r.list_position: (r.roster_names, r.status, r.annotations_differ) for r in roster_audit(page, roster).collect()}
    assert got == {1: (1, "match", True), 2: (1, "name_differs", False), 3: (2, "ambiguous", False),
                   4: (0, "not_in_roster", False), 5: (0, "not_in_roster", False), 9: (1, "not_on_page", False)}


def test_a_recount_changes_an_outcome(spark, tmp_path):
    """Made-up contest with one seat: the recount of precinct p moves it from A to B."""
    reports = [(1, "x", "p", "A", 0, 9), (2, "x", "p", "B", 1, 2), (3, "x", "q", "A", 1, 1), (4, "x", "q", "B", 0, 1),
               (5, "y", "p", "A", 1, 4)]
    spark.createDataFrame([(*r, 1, None, None) for r in reports],
                          "report_id long, contest_id string, precinct_id string, party string, list_position int, "
                          "votes long, revision int, reported_at timestamp, received_at timestamp"
                          ).write.parquet(f"{tmp_path}/precinct_reports.parquet")
    spark.createDataFrame([(c, "e", 1, 0.0, "dhondt", None) for c in "xy"],
                          "contest_id string, election_id string, total_seats int, threshold double, seat_method string, "
                          "first_divisor double").write.parquet(f"{tmp_path}/contests.parquet")
    ballots = [("x", "p", [("B", 1)] * 5), ("x", "p", [("B", 1), ("C", 1), ("A", None)]), ("x", "p", []),
               ("x", "p", [("A", 0)] * 6), ("x", "p", None)]
    spark.createDataFrame([(i, *b) for i, b in enumerate(ballots)],
                          "ballot_id long, contest_id string, precinct_id string, "
                          "votes array<struct<party: string, list_position: int>>"
                          ).write.parquet(f"{tmp_path}/recount_ballots.parquet")
    got = comparisons.recount_to_mandates(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {(r.party, r.list_position): tuple(r)[3:] for r in got} == {
        ("A", 1): (1, 1, "list", "none", True), ("B", 1): (2, 6, "none", "person", True)}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 3
