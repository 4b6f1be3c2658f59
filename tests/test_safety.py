"""Exports, reruns and unusual contests; all rows are made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyarrow import fs

from seatwise.operators import reports
from seatwise.plans import ingest, seats
from seatwise.sources import results_csv, tables, workbooks
from seatwise.sources.workbook_sink import workbook_format, write_workbooks

CONTEST = "contest_id string, election_id string, total_seats int, threshold double, seat_method string, first_divisor double"


def test_contests_without_votes_have_no_qualified_parties(spark, tmp_path):
    reports_schema = ("report_id long, contest_id string, precinct_id string, party string, list_position int, "
                      "votes long, revision int, reported_at timestamp, received_at timestamp")
    rows = [(i, c, "p", party, 0, votes, 1, None, None) for i, (c, party, votes) in enumerate(
        [("none", "A", 0), ("none", "B", None), ("some", "A", 9), ("some", "B", 1)])]
    spark.createDataFrame(rows, reports_schema).write.parquet(f"{tmp_path}/precinct_reports.parquet")
    spark.createDataFrame([(c, "e", 2, 0.05, "dhondt", None) for c in ("none", "some")], CONTEST).write.parquet(
        f"{tmp_path}/contests.parquet")
    assert {(r.contest_id, r.party) for r in seats.apply_threshold(spark, str(tmp_path)).collect()} == {
        ("some", "A"), ("some", "B")}


def test_outcomes_are_stored_by_contest(spark, small_dir, tmp_path):
    mandates = seats.candidate_mandates(spark, small_dir, str(tmp_path))
    contests = {r.contest_id for r in mandates.select("contest_id").distinct().collect()}
    assert len(list((tmp_path / "mandates").glob("contest_id=*"))) == len(contests)


def test_house_sizes_with_a_large_first_divisor(spark):
    votes = {"A": 100, "B": 34, "C": 25}
    units = spark.createDataFrame([("x", p, v, 6, "dhondt", 2.5) for p, v in votes.items()],
                                  "contest_id string, party string, votes long, total_seats int, seat_method string, first_divisor double")
    got = {(r.house_size, r.party): r.seats for r in reports.seat_count_sensitivity(units).collect()}
    for n in range(1, 7):
        quotients = sorted(((v / (2.5 if k == 1 else k), p) for p, v in votes.items() for k in range(1, n + 1)), reverse=True)
        assert {p: got[n, p] for p in votes} == {p: sum(q[1] == p for q in quotients[:n]) for p in votes}


def test_csv_keeps_text_exactly(spark, tmp_path):
    rows = [("a/1", "P", 1, text, 5) for text in (" lead", "trail ", 'Quote "x", y', "line\nbreak", None, "ä")]
    df = spark.createDataFrame(rows, "contest_id string, party string, list_position int, candidate string, votes long")
    results_csv.write_results_csv(df, f"{tmp_path}/csv")
    back = results_csv.read_results_csv(spark, f"{tmp_path}/csv").collect()
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, rows))


def test_workbooks_hold_valid_names_and_any_text(spark, tmp_path):
    texts = ["bell \x07", "_x0041_", "ret\rurn", "plain"]
    df = spark.createDataFrame([("lt2023/x", t) for t in texts], "contest_id string, note string")
    write_workbooks(df, f"file:{tmp_path}").collect()
    [path] = tmp_path.glob("*.xlsx")
    with zipfile.ZipFile(io.BytesIO(path.read_bytes())) as book:
        assert b'name="lt2023-x"' in book.read("xl/workbook.xml")
    assert [r[1] for r in workbooks.decode_workbook(path.read_bytes())[1:]] == texts


def vault(root):
    """Opens addresses like vault://exports, which no local path can reach, in a folder below ``root``."""
    def opened(path):
        assert path.startswith("vault://")
        return fs.SubTreeFileSystem(str(root), fs.LocalFileSystem()), path.removeprefix("vault://")
    return opened


def test_workbooks_on_another_file_system(spark, tmp_path):
    df = spark.range(600).selectExpr("concat('c/', id % 7) AS contest_id", "'P' AS party", "int(id) AS list_position")
    for _ in range(2):    # a second export replaces the first
        report = write_workbooks(df, "vault://exports", opened=vault(tmp_path)).collect()
    assert {(r.rows_written, r.status) for r in report} == {(85, "written"), (86, "written")} and len(report) == 7
    assert sorted(p.name for p in (tmp_path / "exports").iterdir()) == [f"c%2F{i}.xlsx" for i in range(7)]
    rows = workbooks.decode_workbook((tmp_path / "exports" / "c%2F3.xlsx").read_bytes())
    assert rows == [["contest_id", "party", "list_position"], *(["c/3", "P", str(i)] for i in range(3, 600, 7))]


def test_a_failed_export_leaves_no_workbook(spark, tmp_path):
    df = spark.range(600).selectExpr("concat('c/', id % 7) AS contest_id",
                                     "if(id = 599, raise_error('made to fail'), int(id)) AS list_position")
    broken = df.repartition(4).sortWithinPartitions("contest_id")
    spark.dataSource.register(workbook_format(vault(tmp_path)))
    with pytest.raises(Exception, match="made to fail|abort"):
        broken.write.format("workbooks").option("key", "contest_id").mode("append").save("vault://exports")
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]


def test_a_rerun_of_the_ingest_writes_nothing(spark, small_dir, tmp_path):
    pages = tables.result_pages(spark, small_dir)
    contest = pages.where("http_status = 200").orderBy("contest_id").first().contest_id
    broken = pages.selectExpr("page_id", "contest_id", "url", "fetched_at",
                              f"if(contest_id = '{contest}', 500, http_status) AS http_status",
                              f"if(contest_id = '{contest}', NULL, html) AS html")
    files = lambda: {p for p in tmp_path.rglob("*") if p.is_file()}
    first = ingest.ingest_missing(broken, str(tmp_path)).count()
    written = files()
    assert ingest.ingest_missing(broken, str(tmp_path)).count() == first and files() == written
    later = pages.where(f"contest_id = '{contest}'").selectExpr("page_id + 1000000 AS page_id", "contest_id", "url",
                                                                "fetched_at", "http_status", "html")
    stored = ingest.ingest_missing(broken.union(later), str(tmp_path))
    assert stored.where(f"contest_id = '{contest}'").count() > 0
