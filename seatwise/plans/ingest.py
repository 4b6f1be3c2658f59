"""Ingest and export jobs: result pages into a stored vote table (in full or
incrementally), the election-night job from pages to stored candidate
outcomes, reconciliation of pages against precinct reports, and CSV and
workbook exports.

Jobs that write take an output folder; by default a fresh folder below the
shared folder named by ``spark.checkpoint.dir``.  Parsed pages are written
once and read back, so the Python parse never runs twice and later stages
restart from stored rows if an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators import pages as pg
from seatwise.operators.results import results
from seatwise.session import cut_lineage, run_dir
from seatwise.sources import html, tables
from seatwise.sources import results_csv as csv
from seatwise.sources import store as st
from seatwise.sources.workbook_sink import write_workbooks

MANDATE_EXPORT_COLUMNS = ("contest_id", "party", "list_position", "candidate", "votes", "vote_rank",
                          "list_seats", "person_seats", "person_first", "list_first", "list_only",
                          "rank_only")


def parse_and_stage(pages: DataFrame, out: str) -> DataFrame:
    """Parse pages once into ``out/parsed`` and return the stored rows."""
    html.parse_pages(pages).write.mode("errorifexists").parquet(f"{out}/parsed")
    return pages.sparkSession.read.parquet(f"{out}/parsed")


def ingest_pages(pages: DataFrame, out: str) -> DataFrame:
    """Parse fetched pages, quarantine unusable fetches and store the vote table.

    Writes ``out/quarantine`` (page_id, contest_id, fetched_at, http_status,
    n_tables, reason) and ``out/votes`` partitioned by contest_id, from the
    latest complete fetch of every contest.  Returns the stored vote table.
    """
    parsed = parse_and_stage(pages, out)
    pg.quarantined_fetches(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return st.write_by_contest(pg.page_vote_table(parsed).select(*st.VOTE_TABLE_COLUMNS), f"{out}/votes")


def ingest_result_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return ingest_pages(tables.result_pages(spark, base), out or run_dir(spark, "ingest_result_pages"))


def ingest_missing(pages: DataFrame, store: str) -> DataFrame:
    """Add to ``store`` only the contests it does not hold yet, then return the whole table.

    Stored contests are recognised per contest from the store's manifest and
    their pages are never parsed again.  Contests left half-written by a
    stopped run are not in the manifest and are written again, replacing their
    partial files.  Pages that gave no votes are remembered and looked at only
    once.  When nothing is missing, nothing is parsed or written.
    """
    spark = pages.sparkSession
    missing = (pages.join(st.committed_contests(spark, store), "contest_id", "left_anti")
               .join(st.examined_pages(spark, store), "page_id", "left_anti"))
    if missing.limit(1).count() > 0:
        run_id = uuid.uuid4().hex
        looked_at = cut_lineage(missing.select("page_id"))
        parsed = parse_and_stage(missing, f"{store}/runs/{run_id}")
        fresh = pg.page_vote_table(parsed)
        if fresh.limit(1).count() > 0:
            st.write_votes(fresh, store, run_id)
        looked_at.write.mode("append").parquet(f"{store}/examined")
    return st.read_votes(spark, store)


def page_to_mandates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Election-night job: pages -> vote table -> candidate outcomes, stored by contest.

    Writes ``out/mandates`` partitioned by contest_id and returns it.
    """
    out = out or run_dir(spark, "page_to_mandates")
    votes = ingest_pages(tables.result_pages(spark, base), out)
    contests = tables.contests(spark, base)
    quotas = al.bank_quotas(votes, contests)
    mandates = al.candidate_mandates_from(votes, quotas, extra=("candidate",))
    return st.write_by_contest(mandates.select(*MANDATE_EXPORT_COLUMNS), f"{out}/mandates")


def write_mandates_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the pages' candidate outcomes as CSV folders per contest and return the rows read back."""
    out = out or run_dir(spark, "write_mandates_csv")
    mandates = page_to_mandates(spark, base, out)
    csv.write_csv(mandates, f"{out}/csv")
    return csv.read_csv(spark, f"{out}/csv", mandates.schema)


def page_precinct_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Published page votes against summed final precinct reports, per result key.

    Only contests with a usable page; a key missing on one side has NULL votes
    there, a NULL diff and match false.
    """
    parsed = cut_lineage(html.parse_pages(tables.result_pages(spark, base)))
    page = (pg.page_vote_table(parsed)
            .select("contest_id", "party", "list_position", F.col("votes").alias("page_votes")))
    precinct = (results(tables.precinct_reports(spark, base))
                .select("contest_id", "party", "list_position", F.col("votes").alias("precinct_votes")))
    with_page = pg.latest_complete_pages(parsed).select("contest_id")
    precinct = precinct.join(with_page, "contest_id", "left_semi")
    diff = F.col("page_votes") - F.col("precinct_votes")
    return (page.join(precinct, ["contest_id", "party", "list_position"], "full")
            .select("contest_id", "party", "list_position", "page_votes", "precinct_votes",
                    diff.alias("diff"), F.coalesce(diff == 0, F.lit(False)).alias("match")))


def write_results_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the page vote table as CSV folders per contest and return the rows read back."""
    out = out or run_dir(spark, "write_results_csv")
    parsed = parse_and_stage(tables.result_pages(spark, base), out)
    csv.write_results_csv(pg.page_vote_table(parsed), f"{out}/csv")
    return csv.read_results_csv(spark, f"{out}/csv")


def write_mandates_workbooks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export each contest's candidate outcomes as one workbook; report rows written.

    Contests above the worksheet row limit are listed in ``out/rejected``.
    """
    out = out or run_dir(spark, "write_mandates_workbooks")
    mandates = cut_lineage(al.candidate_mandates(results(tables.precinct_reports(spark, base)),
                                                 tables.contests(spark, base)))
    report = write_workbooks(mandates, f"{out}/workbooks")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    stored = spark.read.parquet(f"{out}/report")
    stored.filter(F.col("status") != "written").write.mode("errorifexists").parquet(f"{out}/rejected")
    return stored.filter(F.col("status") == "written").select("contest_id", "rows_written")


TURNOUT_COLUMNS = ("contest_id", "page_id", "eligible_voters", "voters", "invalid_ballots",
                   "valid_votes", "turnout", "invalid_share", "precinct_votes", "diff", "match")


def _ratio(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def turnout_report(spark: SparkSession, base: str) -> DataFrame:
    """Turnout of each contest from its latest complete page, against the precinct reports.

    turnout is voters over eligible voters, invalid_share invalid ballots over
    voters; precinct_votes sums the final precinct reports of the contest, and
    diff is the page's valid votes minus that sum.  One row per contest with a
    usable page; a zero or missing denominator gives NULL.
    """
    parsed = cut_lineage(html.parse_pages(tables.result_pages(spark, base)))
    latest = pg.latest_complete_pages(parsed).select("page_id")
    rows = pg.complete_rows(parsed).join(latest, "page_id", "left_semi")
    counts = pg.turnout(rows)
    precinct = (results(tables.precinct_reports(spark, base)).groupBy("contest_id")
                .agg(F.sum("votes").cast("long").alias("precinct_votes")))
    pages_with_turnout = latest.join(pg.page_summary(parsed), "page_id").select("page_id", "contest_id")
    diff = F.col("valid_votes") - F.col("precinct_votes")
    return (pages_with_turnout.join(counts, ["page_id", "contest_id"], "left")
            .join(precinct, "contest_id", "left")
            .select("contest_id", "page_id", "eligible_voters", "voters", "invalid_ballots",
                    "valid_votes", _ratio("voters", "eligible_voters").alias("turnout"),
                    _ratio("invalid_ballots", "voters").alias("invalid_share"), "precinct_votes",
                    diff.alias("diff"), F.coalesce(diff == 0, F.lit(False)).alias("match")))


def count_progress(spark: SparkSession, base: str) -> DataFrame:
    """Each contest's page fetches in order, with the valid votes each showed."""
    return pg.count_progress(cut_lineage(html.parse_pages(tables.result_pages(spark, base)))).select(
        *pg.PROGRESS_COLUMNS)
