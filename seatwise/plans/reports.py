"""Report jobs: labelled quota tables, vote buckets, per-seat figures, outcome
comparisons, representation of women and of candidates with migration
background, and seat sensitivities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators import allocation as al
from seatwise.operators import cleaning as cl
from seatwise.operators import reports as rp
from seatwise.operators.results import delivery_audit as audit_deliveries
from seatwise.operators.results import precinct_results as per_precinct
from seatwise.plans.seats import vote_table
from seatwise.sources import tables


def _labels(spark: SparkSession, base: str) -> DataFrame:
    pairs = tables.precinct_reports(spark, base).select("contest_id", "party").distinct()
    return cl.label_parties(pairs, tables.parties(spark, base))


def label_parties(spark: SparkSession, base: str) -> DataFrame:
    return _labels(spark, base)


def recode_attributes(spark: SparkSession, base: str) -> DataFrame:
    return cl.recode_attributes(tables.candidates(spark, base))


def seat_quota_report(spark: SparkSession, base: str) -> DataFrame:
    banks = al.bank_seats(vote_table(spark, base), tables.contests(spark, base))
    return rp.seat_quota_report(banks, _labels(spark, base))


def _qualified_rows(spark: SparkSession, base: str) -> DataFrame:
    res = vote_table(spark, base)
    qualified = al.qualified_parties(res, tables.contests(spark, base)).select("contest_id", "party")
    return res.join(qualified, ["contest_id", "party"], "left_semi")


def votes_by_position(spark: SparkSession, base: str) -> DataFrame:
    return rp.votes_by_position(_qualified_rows(spark, base), _labels(spark, base))


def seat_vote_scale(spark: SparkSession, base: str) -> DataFrame:
    contests = tables.contests(spark, base)
    qualified = al.qualified_parties(vote_table(spark, base), contests)
    return rp.seat_vote_scale(qualified, contests)


def votes_per_seat(spark: SparkSession, base: str) -> DataFrame:
    contests = tables.contests(spark, base)
    res = vote_table(spark, base)
    return rp.votes_per_seat(res, al.qualified_parties(res, contests), contests)


def top_candidates(spark: SparkSession, base: str) -> DataFrame:
    return rp.top_candidates(vote_table(spark, base), 20)


def _mandates(spark: SparkSession, base: str) -> DataFrame:
    return al.candidate_mandates(vote_table(spark, base), tables.contests(spark, base))


def mandates_long(spark: SparkSession, base: str) -> DataFrame:
    return rp.mandates_long(_mandates(spark, base))


def _attributes(spark: SparkSession, base: str) -> DataFrame:
    return cl.distinct_attributes(tables.candidates(spark, base))


def gender_representation(spark: SparkSession, base: str) -> DataFrame:
    return rp.gender_representation(rp.mandates_long(_mandates(spark, base)), _attributes(spark, base))


def migration_representation(spark: SparkSession, base: str) -> DataFrame:
    return rp.migration_representation(rp.mandates_long(_mandates(spark, base)),
                                       _attributes(spark, base))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Second page of 50 candidates of qualified parties whose name contains 'liste'."""
    return rp.model_comparison(_mandates(spark, base), party_filter="liste", position_prefix="",
                               page=2, page_size=50)


def model_disagreements(spark: SparkSession, base: str) -> DataFrame:
    return rp.model_disagreements(_mandates(spark, base))


def elected_counts(spark: SparkSession, base: str) -> DataFrame:
    res = vote_table(spark, base)
    contests = tables.contests(spark, base)
    party = al.party_seats(res, contests)
    quotas = al.bank_quotas_from(al.bank_seats_from(party, al.bank_votes(res)))
    long = rp.mandates_long(al.candidate_mandates_from(res, quotas))
    return rp.elected_counts(party, long)


def method_comparison(spark: SparkSession, base: str) -> DataFrame:
    qualified = al.qualified_parties(vote_table(spark, base), tables.contests(spark, base))
    return rp.method_comparison(qualified)


def seat_count_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    qualified = al.qualified_parties(vote_table(spark, base), tables.contests(spark, base))
    return rp.seat_count_sensitivity(qualified)


def threshold_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    totals = al.party_totals(vote_table(spark, base))
    return rp.threshold_sensitivity(totals, tables.contests(spark, base))


def precinct_results(spark: SparkSession, base: str) -> DataFrame:
    """Each party's final votes, share and place in every precinct."""
    return per_precinct(tables.precinct_reports(spark, base))


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per contest: repeated, superseded, out-of-order, late and uncounted precinct reports."""
    return audit_deliveries(tables.precinct_reports(spark, base))


def party_strongholds(spark: SparkSession, base: str) -> DataFrame:
    """Each party's five precincts of highest vote share."""
    return rp.strongholds(per_precinct(tables.precinct_reports(spark, base)), 5)
