"""Seat jobs over the precinct report stream: party seats, bank seats and
per-candidate outcomes, plus the apportionment variants and marginal seats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators.apportionment import apportion, marginal_seats, quotient_table, seat_margins
from seatwise.operators.results import current_counts, results
from seatwise.session import cut_lineage, run_dir
from seatwise.sources import store, tables


def vote_table(spark: SparkSession, base: str) -> DataFrame:
    """The contest vote table built from the final precinct reports.

    The seat jobs read it in several branches (candidates, banks, parties);
    it is materialised once, so the precinct reports are scanned and
    aggregated once per job.
    """
    return cut_lineage(results(tables.precinct_reports(spark, base)))


def precinct_current_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current count per precinct key: the report of highest revision."""
    return current_counts(tables.precinct_reports(spark, base)).select(
        "contest_id", "precinct_id", "party", "list_position", "revision", "votes", "reported_at")


def party_totals(spark: SparkSession, base: str) -> DataFrame:
    return al.party_totals(vote_table(spark, base)).select("contest_id", "party", "votes", "vote_share")


def apply_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Parties whose share reaches the threshold; contests without votes have no shares and no rows."""
    totals = al.party_totals(vote_table(spark, base)).where(F.col("vote_share").isNotNull())
    return al.apply_threshold(totals, tables.contests(spark, base)).select(
        "contest_id", "party", "votes", "vote_share")


def ideal_seats(spark: SparkSession, base: str) -> DataFrame:
    return al.ideal_seats(vote_table(spark, base), tables.contests(spark, base))


def party_seats(spark: SparkSession, base: str) -> DataFrame:
    return al.party_seats(vote_table(spark, base), tables.contests(spark, base))


def qualified_rows(spark: SparkSession, base: str) -> DataFrame:
    """Vote-table rows of parties that passed their contest's threshold."""
    res = vote_table(spark, base)
    qualified = al.qualified_parties(res, tables.contests(spark, base)).select("contest_id", "party")
    return res.join(qualified, ["contest_id", "party"], "left_semi").select(
        "contest_id", "party", "list_position", "votes")


def bank_votes(spark: SparkSession, base: str) -> DataFrame:
    return al.bank_votes(vote_table(spark, base)).select("contest_id", "party", "bank", "votes")


def bank_seats(spark: SparkSession, base: str) -> DataFrame:
    return al.bank_seats(vote_table(spark, base), tables.contests(spark, base))


def bank_quotas(spark: SparkSession, base: str) -> DataFrame:
    return al.bank_quotas(vote_table(spark, base), tables.contests(spark, base)).select(
        "contest_id", "party", "list_seats", "person_seats")


def vote_rank(spark: SparkSession, base: str) -> DataFrame:
    return al.vote_rank(vote_table(spark, base)).select(
        "contest_id", "party", "list_position", "votes", "vote_rank")


def nth_lowest(spark: SparkSession, base: str) -> DataFrame:
    """Per qualified party, the vote-rank cutoff of its person seats."""
    res = vote_table(spark, base)
    quotas = al.bank_quotas(res, tables.contests(spark, base))
    return al.nth_lowest(al.vote_rank(res), quotas)


def candidate_mandates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every candidate's outcome under the four rule sets, stored by contest below ``out`` and read back."""
    mandates = al.candidate_mandates(vote_table(spark, base), tables.contests(spark, base))
    return store.write_by_contest(mandates, f"{out or run_dir(spark, 'candidate_mandates')}/mandates")


def elect_person_first(spark: SparkSession, base: str) -> DataFrame:
    return al.elect(vote_table(spark, base), tables.contests(spark, base), "person_first")


def elect_list_first(spark: SparkSession, base: str) -> DataFrame:
    return al.elect(vote_table(spark, base), tables.contests(spark, base), "list_first")


def elect_list_only(spark: SparkSession, base: str) -> DataFrame:
    return al.elect(vote_table(spark, base), tables.contests(spark, base), "list_only")


def elect_rank_only(spark: SparkSession, base: str) -> DataFrame:
    return al.elect(vote_table(spark, base), tables.contests(spark, base), "rank_only")


def _qualified_units(spark: SparkSession, base: str) -> DataFrame:
    return al.qualified_parties(vote_table(spark, base), tables.contests(spark, base))


def quotient_table_by_contest_method(spark: SparkSession, base: str) -> DataFrame:
    """Every qualified party's quotients under its contest's method, ranked per contest."""
    return quotient_table(_qualified_units(spark, base), method="seat_method",
                          first_divisor="first_divisor")


def _apportion_fixed(spark: SparkSession, base: str, method: str,
                     first_divisor: float | None = None) -> DataFrame:
    units = _qualified_units(spark, base)
    return apportion(units, method=method, first_divisor=first_divisor).select(
        "contest_id", "party", "votes", "seats")


def apportion_sainte_lague(spark: SparkSession, base: str) -> DataFrame:
    return _apportion_fixed(spark, base, "sainte_lague")


def apportion_dhondt(spark: SparkSession, base: str) -> DataFrame:
    return _apportion_fixed(spark, base, "dhondt")


def apportion_huntington_hill(spark: SparkSession, base: str) -> DataFrame:
    return _apportion_fixed(spark, base, "huntington_hill")


def apportion_adams(spark: SparkSession, base: str) -> DataFrame:
    return _apportion_fixed(spark, base, "adams")


def apportion_first_divisor(spark: SparkSession, base: str) -> DataFrame:
    """Sainte-Lague with its first divisor replaced by 0.7."""
    return _apportion_fixed(spark, base, "sainte_lague", 0.7)


def _marginal(spark: SparkSession, base: str) -> DataFrame:
    return marginal_seats(_qualified_units(spark, base), method="seat_method",
                          first_divisor="first_divisor")


def last_seat(spark: SparkSession, base: str) -> DataFrame:
    return _marginal(spark, base).select("contest_id", "party", "last_seat")


def second_last_seat(spark: SparkSession, base: str) -> DataFrame:
    return _marginal(spark, base).select("contest_id", "party", "second_last_seat")


def last_quotient(spark: SparkSession, base: str) -> DataFrame:
    return (_marginal(spark, base).groupBy("contest_id")
            .agg(F.max("last_quotient").alias("last_quotient")))


def second_last_quotient(spark: SparkSession, base: str) -> DataFrame:
    return (_marginal(spark, base).groupBy("contest_id")
            .agg(F.max("second_last_quotient").alias("second_last_quotient")))


def seat_change_margins(spark: SparkSession, base: str) -> DataFrame:
    """Per qualified party: extra votes for one more seat and votes it can spare.

    Under the contest's own method, holding the other parties' votes and the
    set of qualified parties fixed.
    """
    return seat_margins(_qualified_units(spark, base), method="seat_method",
                        first_divisor="first_divisor")
