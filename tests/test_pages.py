"""Result pages: extraction, cleaning, ingest, incremental ingest and file round trips."""

from __future__ import annotations

import datetime as dt
import html as htmlmod
import re
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from seatwise.operators import pages as pg
from seatwise.plans import ingest, pages
from seatwise.sources import html, tables
from seatwise.sources import results_csv as csv
from seatwise.sources import store as st
from seatwise.sources import workbooks as wb


def _page(party_rows, cand_rows):
    def table(rows, head):
        cells = "".join(f"<th>{h}</th>" for h in head)
        body = "".join("<tr>" + "".join(f"<td>{htmlmod.escape(c)}</td>" for c in r) + "</tr>"
                       for r in rows)
        return f"<table><tr>{cells}</tr>{body}</table>"
    return ('<html><body><div class="row">'
            '<div class="col-xl-3-of-6"><table><tr><th>Stand</th><td>final</td></tr></table></div>'
            f'<div class="col-xl-3-of-6">{table(party_rows, ["Partei", "Stimmen"])}</div>'
            f'<div class="col-xl-3-of-6 extra">{table(cand_rows, ["Nr.", "Name, Vorname", "Stimmen"])}</div>'
            '</div></body></html>')


# An invented result page with two parties; names contain commas and non-ASCII letters.
PARTY_ROWS = [["ALPHA", "1"], ["DIE GRÜNE LISTE", "2"], ["", ""], ["Wahlberechtigte", "9"],
              ["Wähler:innen", "8"], ["Ungültige Stimmzettel", "1"], ["Gültige Stimmen", "7"]]
CAND_ROWS = [["", "Partei + Personenstimmen", "1.236.797"], ["", "Parteistimmen", "1.234.567"],
             ["", "Personenstimmen", "2.230"], ["1", "Muster, Kim", "1.230"],
             ["2", "Beispiel, Jo", "1.000"], ["Nr.", "Name, Vorname", "Stimmen"],
             ["", "Parteistimmen", "800"], ["1", "Größe, Alex", "75"]]
EXPECTED = {("ALPHA", 0, "Parteistimmen", 1234567), ("ALPHA", 1, "Muster, Kim", 1230),
            ("ALPHA", 2, "Beispiel, Jo", 1000), ("DIE GRÜNE LISTE", 0, "Parteistimmen", 800),
            ("DIE GRÜNE LISTE", 1, "Größe, Alex", 75)}


def _pages_df(spark, docs):
    rows = [(i, f"c{i}", f"https://example.invalid/{i}", dt.datetime(2023, 5, 14, 20, i), status, doc)
            for i, (status, doc) in enumerate(docs, start=1)]
    return spark.createDataFrame(rows, "page_id long, contest_id string, url string, "
                                       "fetched_at timestamp, http_status int, html string")


def test_example_page_normalizes(spark):
    df = _pages_df(spark, [(200, _page(PARTY_ROWS, CAND_ROWS))])
    got = pg.page_vote_table(html.parse_pages(df)).collect()
    assert {(r.party, r.list_position, r.candidate, r.votes) for r in got} == EXPECTED
    assert all(r.contest_id == "c1" for r in got)


def test_cut_page_keeps_only_closed_tables(spark):
    doc = _page(PARTY_ROWS, CAND_ROWS)
    cut = doc[: doc.index("Beispiel")]
    assert len(html.extract_tables(doc)) == 3
    assert len(html.extract_tables(cut)) == 2
    df = _pages_df(spark, [(200, cut), (404, None), (200, "<html><p>no tables</p></html>")])
    parsed = html.parse_pages(df)
    assert pg.page_vote_table(parsed).count() == 0
    reasons = {r.page_id: r.reason for r in pg.quarantined_fetches(parsed).collect()}
    assert reasons == {1: "incomplete_tables", 2: "http_status", 3: "incomplete_tables"}


def test_entities_and_whitespace(spark):
    doc = ('<div class="col-xl-3-of-6"><table><tr><td>  A &amp; B  </td><td></td>'
           '<td>&#x42;&lt;</td></tr></table></div>')
    assert html.extract_tables(doc) == [[["A & B", "", "B<"]]]


def _regex_tables(doc):
    """An independent reading of well-formed pages, for comparison only."""
    out = []
    for block in re.findall(r'<div class="col-xl-3-of-6">(.*?)</div>', doc, flags=re.S):
        for table in re.findall(r"<table.*?</table>", block, flags=re.S):
            rows = []
            for tr in re.findall(r"<tr>(.*?)</tr>", table, flags=re.S):
                cells = re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", tr, flags=re.S)
                rows.append([htmlmod.unescape(re.sub(r"<[^>]+>", "", c)).strip() for c in cells])
            out.append(rows)
    return out


def test_html_tables_matches_independent_reading(spark, sf_dir):
    got = {}
    for r in pages.html_tables(spark, sf_dir).collect():
        got[(r.page_id, r.table_no, r.row_no)] = list(r.cells)
    docs = tables.result_pages(spark, sf_dir).filter("html is not null").collect()
    checked = 0
    for d in docs:
        if "</html>" not in d.html:
            continue
        for t, rows in enumerate(_regex_tables(d.html), start=1):
            for n, cells in enumerate(rows, start=1):
                assert got[(d.page_id, t, n)] == cells
                checked += 1
    assert checked > 1000


def test_reconciliation_matches_final_precinct_counts(spark, sf_dir):
    rec = ingest.page_precinct_reconciliation(spark, sf_dir)
    fetches = tables.result_pages(spark, sf_dir)
    last = fetches.groupBy("contest_id").agg(F.max("fetched_at").alias("last"))
    parsed = html.parse_pages(fetches)
    used = (pg.latest_complete_pages(parsed).join(fetches.select("page_id", "fetched_at"), "page_id")
            .join(last, "contest_id").filter(F.col("fetched_at") == F.col("last")).select("contest_id"))
    on_last = rec.join(used, "contest_id", "left_semi")
    assert on_last.count() > 0
    assert on_last.filter(~F.col("match")).count() == 0


def test_csv_round_trip(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    written = ingest.write_results_csv(spark, sf_dir, out=out)
    original = spark.read.parquet(f"{out}/parsed")
    expected = pg.page_vote_table(original)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_csv_round_trip_odd_values(spark):
    # Invented rows: quotes, commas, non-ASCII letters and NULLs.
    rows = [("a/b", 'Quote "Q" Party', 0, "Parteistimmen", 10), ("a/b", "Größe, Partei", 1, None, None),
            ("c", "P", 2, "Name, with \"quote\"", 3)]
    df = spark.createDataFrame(rows, "contest_id string, party string, list_position int, "
                                     "candidate string, votes long")
    out = tempfile.mkdtemp(prefix="csv-") + "/files"
    csv.write_results_csv(df, out)
    assert sorted(map(tuple, csv.read_results_csv(spark, out).collect()), key=str) == sorted(rows, key=str)


def test_workbook_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="xlsx-")
    report = ingest.write_mandates_workbooks(spark, small_dir, out=out)
    mandates = spark.read.parquet(f"{out}/report")
    assert mandates.filter("status != 'written'").count() == 0
    from seatwise.plans import seats
    expected = seats.candidate_mandates(spark, small_dir)
    counts = {r.contest_id: r.rows_written for r in report.collect()}
    assert counts == {r.contest_id: r["count"] for r in expected.groupBy("contest_id").count().collect()}
    cols = list(expected.columns)
    back = wb.read_workbooks(spark, f"{out}/workbooks", cols)
    as_text = expected.select(*[F.col(c).cast("string").alias(c) for c in cols])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, as_text.collect()), key=str)


def test_workbook_codec_edges():
    data = wb.encode_workbook(["a", "b", "c"], [[" x ", None, 3], ["", "ä & <b>", 2.5]])
    assert wb.decode_workbook(data) == [["a", "b", "c"], [" x ", None, "3"], [None, "ä & <b>", "2.5"]]
    assert wb.column_letter(0) == "A" and wb.column_letter(27) == "AB"
    assert wb.column_index("AB") == 27


def test_ingest_missing_is_incremental(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="store-")
    fetches = tables.result_pages(spark, sf_dir)
    full = ingest.ingest_pages(fetches, tempfile.mkdtemp(prefix="full-"))
    first = fetches.filter(F.col("fetched_at") < F.lit("2019-01-01").cast("timestamp"))
    ingest.ingest_missing(first, store)
    committed = {r.contest_id for r in st.committed_contests(spark, store).collect()}
    assert 0 < len(committed) < full.select("contest_id").distinct().count()
    result = ingest.ingest_missing(fetches, store)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    runs = spark.read.parquet(f"{store}/manifest").select("run_id").distinct().count()
    again = ingest.ingest_missing(fetches, store)
    assert spark.read.parquet(f"{store}/manifest").select("run_id").distinct().count() == runs
    assert again.count() == full.count()


def test_example_turnout(spark):
    # The second invented page lacks its invalid-ballot row and prints a non-number.
    partial = [r for r in PARTY_ROWS if r[0] != "Ungültige Stimmzettel"]
    partial = [["Wahlberechtigte", "n/a"] if r[0] == "Wahlberechtigte" else r for r in partial]
    df = _pages_df(spark, [(200, _page(PARTY_ROWS, CAND_ROWS)), (200, _page(partial, CAND_ROWS))])
    got = {r.page_id: tuple(r)[2:] for r in pg.turnout(pg.complete_rows(html.parse_pages(df))).collect()}
    assert got == {1: (9, 8, 1, 7), 2: (None, 8, None, 7)}


TURNOUT_LABELS = ("Wahlberechtigte", "Wähler:innen", "Ungültige Stimmzettel", "Gültige Stimmen")


def test_turnout_report_matches_pages(spark, sf_dir):
    report = {r.contest_id: r for r in ingest.turnout_report(spark, sf_dir).collect()}
    latest = pg.latest_complete_pages(html.parse_pages(tables.result_pages(spark, sf_dir))).collect()
    assert set(report) == {r.contest_id for r in latest}
    docs = {r.page_id: r.html for r in tables.result_pages(spark, sf_dir)
            .join(spark.createDataFrame([(r.page_id,) for r in latest], "page_id long"), "page_id")
            .collect()}
    for page in latest:
        party_table = _regex_tables(docs[page.page_id])[1]
        found = {row[0]: int(row[1].replace(".", "")) for row in party_table if row and row[0] in TURNOUT_LABELS}
        r = report[page.contest_id]
        assert r.page_id == page.page_id
        assert (r.eligible_voters, r.voters, r.invalid_ballots, r.valid_votes) == tuple(
            found[label] for label in TURNOUT_LABELS)
        assert r.turnout == r.voters / r.eligible_voters
        assert r.diff == r.valid_votes - r.precinct_votes


def test_turnout_on_last_fetch_matches_precincts(spark, sf_dir):
    report = ingest.turnout_report(spark, sf_dir)
    fetches = tables.result_pages(spark, sf_dir)
    last = fetches.groupBy("contest_id").agg(F.max("fetched_at").alias("fetched_at"))
    on_last = report.join(fetches.select("page_id", "fetched_at"), "page_id").join(
        last, ["contest_id", "fetched_at"], "left_semi")
    assert on_last.count() > 0
    assert on_last.filter(~F.col("match")).count() == 0


def test_parser_output_is_chunked(monkeypatch):
    docs = [_page(PARTY_ROWS, CAND_ROWS), None, _page(PARTY_ROWS[:2], CAND_ROWS[:3])]
    batch = pd.DataFrame({"page_id": [1, 2, 3], "contest_id": ["a", "b", "c"],
                          "fetched_at": [dt.datetime(2023, 5, 14, 20)] * 3,
                          "http_status": [200, 404, 200], "html": docs})
    whole = pd.concat(list(html._parse_batches(iter([batch]), html.RESULT_CLASS)), ignore_index=True)
    monkeypatch.setattr(html, "OUTPUT_ROWS", 4)
    parts = list(html._parse_batches(iter([batch, batch.iloc[:0]]), html.RESULT_CLASS))
    assert len(parts) > 1
    assert all(len(p) > 0 for p in parts)
    pd.testing.assert_frame_equal(pd.concat(parts, ignore_index=True), whole)


def test_count_progress_matches_pages(spark, sf_dir):
    got = {r.page_id: r for r in ingest.count_progress(spark, sf_dir).collect()}
    fetches = tables.result_pages(spark, sf_dir).collect()
    assert set(got) == {f.page_id for f in fetches}
    by_contest = {}
    for f in fetches:
        by_contest.setdefault(f.contest_id, []).append(f)
    checked = 0
    for contest, pages in by_contest.items():
        pages.sort(key=lambda f: (f.fetched_at, f.page_id))
        last = None
        for no, f in enumerate(pages, start=1):
            r = got[f.page_id]
            assert (r.contest_id, r.fetch_no) == (contest, no)
            tables_found = _regex_tables(f.html) if f.html else []
            valid = None
            if f.http_status == 200 and len(tables_found) >= 2:
                rows = {row[0]: row[1] for row in tables_found[1] if len(row) >= 2}
                if "Gültige Stimmen" in rows:
                    valid = int(rows["Gültige Stimmen"].replace(".", ""))
            assert r.valid_votes == valid
            assert r.votes_added == (None if valid is None or last is None else valid - last)
            last = valid if valid is not None else last
            checked += 1
        used = [got[f.page_id] for f in pages if got[f.page_id].used]
        complete = [got[f.page_id] for f in pages if got[f.page_id].complete]
        assert used == complete[-1:]
    assert checked == len(fetches)
