"""Jobs that compare results between methods, precincts, elections and candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators import biproportional as bp
from seatwise.operators import careers
from seatwise.operators import comparisons as cp
from seatwise.operators import recount_sample as rs
from seatwise.operators import reports as rp
from seatwise.operators import seat_uncertainty as su
from seatwise.operators import voter_flow as flow
from seatwise.operators.results import current_counts, precinct_results
from seatwise.plans.ingest import ingest_result_pages, page_to_mandates
from seatwise.plans.seats import vote_table
from seatwise.session import cut_lineage, run_dir
from seatwise.sources import tables


def disproportionality(spark: SparkSession, base: str) -> DataFrame:
    """How far seats stray from votes in each contest under each of the four methods."""
    votes = vote_table(spark, base)
    qualified = al.qualified_parties(votes, tables.contests(spark, base))
    return cp.disproportionality(al.party_totals(votes), rp.method_comparison(qualified))


def precinct_outliers(spark: SparkSession, base: str) -> DataFrame:
    """How far each party's result in a precinct departs from its contest."""
    return cp.precinct_outliers(precinct_results(tables.precinct_reports(spark, base))
                                .select("contest_id", "precinct_id", "party", "votes"))


def election_swing(spark: SparkSession, base: str) -> DataFrame:
    """Every district's party shares and seats next to those of the election before."""
    votes, contests = vote_table(spark, base), tables.contests(spark, base)
    seats = al.party_seats(votes, contests).select("contest_id", "party", "seats")
    parties = al.party_totals(votes).join(seats, ["contest_id", "party"], "left").select(
        "contest_id", "party", "votes", F.coalesce("seats", F.lit(0)).alias("seats"))
    return cp.election_swing(parties, contests, tables.read_table(spark, base, "contest_districts"))


def voter_flow(spark: SparkSession, base: str) -> DataFrame:
    """How each party's voters moved between the parties from one election to the next."""
    return flow.voter_flow(al.party_totals(vote_table(spark, base)), tables.contests(spark, base),
                           tables.read_table(spark, base, "contest_districts"))


def candidate_careers(spark: SparkSession, base: str) -> DataFrame:
    """Candidates who stand again in their district, and whether they kept, won or lost a seat."""
    contests = tables.contests(spark, base)
    return careers.candidate_careers(tables.candidates(spark, base), al.candidate_mandates(vote_table(spark, base), contests),
                                     contests, tables.read_table(spark, base, "contest_districts"))


def candidate_finder(spark: SparkSession, base: str) -> DataFrame:
    """Candidates named like 'an' with votes from 1... who win a list seat under the list-first rule."""
    return cp.find_candidates(page_to_mandates(spark, base),
                              {"candidate": "AN", "votes": "1", "list_first": "list"}, [("votes", True)])


def top_candidates_named(spark: SparkSession, base: str) -> DataFrame:
    """The twenty candidates with most personal votes on each contest's result page."""
    return cp.top_candidates_named(ingest_result_pages(spark, base))


def recount_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Recounted ballots against the final precinct reports, to find miscounted precincts."""
    return cp.recount_reconciliation(tables.read_table(spark, base, "recount_ballots"),
                                     current_counts(tables.precinct_reports(spark, base)))


def roster_audit(spark: SparkSession, base: str) -> DataFrame:
    """Hand-annotated rosters against the candidates on the published pages."""
    return cp.roster_audit(ingest_result_pages(spark, base), tables.candidates(spark, base))


def recount_to_mandates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which candidates win or lose their seat when recounted ballots replace the precinct reports.

    Stores the invalid ballots with a reason in ``out/quarantine`` and the
    comparison of every recounted precinct in ``out/precincts``.
    """
    out = out or run_dir(spark, "recount_to_mandates")
    ballots, contests = tables.read_table(spark, base, "recount_ballots"), tables.contests(spark, base)
    held = F.coalesce(F.size("votes"), F.lit(0))
    reason = F.when(held < 1, "blank").when(held > 5, "more than five votes")
    ballots.withColumn("reason", reason).where("reason is not null").write.parquet(f"{out}/quarantine")
    current = cut_lineage(current_counts(tables.precinct_reports(spark, base)))
    cp.recount_reconciliation(ballots, current).write.parquet(f"{out}/precincts")
    votes = cut_lineage(cp.recounted_votes(ballots, current).join(contests, "contest_id", "left_semi"))
    line = ["contest_id", "party", "list_position"]
    before, after = (al.candidate_mandates(votes.select(*line, F.col(c).alias("votes")), contests)
                     for c in ("votes_before", "votes_after"))
    return cp.recount_changes(before, after)


def recount_sample(spark: SparkSession, base: str) -> DataFrame:
    """How many randomly drawn recount ballots confirm each margin behind a contest's party seats."""
    return rs.recount_sample(tables.read_table(spark, base, "recount_ballots"), vote_table(spark, base),
                             tables.contests(spark, base))


def seat_uncertainty(spark: SparkSession, base: str) -> DataFrame:
    """How firmly each party holds its seats if the contest's precincts are drawn anew."""
    current = cut_lineage(current_counts(tables.precinct_reports(spark, base)))
    votes = F.sum(F.coalesce("votes", F.lit(0))).cast("long").alias("votes")
    return su.seat_uncertainty(current.groupBy("contest_id", "precinct_id", "party").agg(votes),
                               current.groupBy("contest_id", "party", "list_position").agg(votes),
                               tables.contests(spark, base))


def biproportional_seats(spark: SparkSession, base: str) -> DataFrame:
    """An election's seats, such that every contest fills its own and every party gets its total."""
    return bp.biproportional_seats(vote_table(spark, base), tables.contests(spark, base))
