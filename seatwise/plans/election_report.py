"""The whole election report in one job, from fetched result pages to its tables.

Pages are parsed once and their votes stored once; every table is computed from
those, so the tables agree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators import cleaning as cl
from seatwise.operators import comparisons as cp
from seatwise.operators import reports as rp
from seatwise.plans.ingest import MANDATE_EXPORT_COLUMNS, ingest_pages
from seatwise.session import cut_lineage, run_dir
from seatwise.sources import store, tables

PARTY = ["contest_id", "party"]
CANDIDATE = [*PARTY, "list_position"]
REPORT_TABLES = ("seat_quotas", "votes_by_position", "votes_per_seat", "top_candidates", "gender", "migration", "outcomes")


def candidate_attributes(roster: DataFrame) -> DataFrame:
    """One row per candidate place: gender 'w' and migration 'ja' if any of its roster rows says so."""
    marks = cl.recode_attributes(roster)
    best = lambda column, mark: F.coalesce(F.max(F.when(F.col(column) == mark, mark)), F.max(column)).alias(column)
    return marks.groupBy(*CANDIDATE).agg(best("gender", "w"), best("migration", "ja"))


def party_summary(votes: DataFrame, quotas: DataFrame, outcomes: DataFrame, attributes: DataFrame,
                  labels: DataFrame) -> DataFrame:
    """One row per qualified party: votes, seats, who was elected and who would not be under the other rules."""
    won = lambda model: F.col(model).isin("person", "list")
    elected = outcomes.where(won("person_first")).join(attributes, CANDIDATE, "left").groupBy(*PARTY).agg(
        F.count("*").alias("elected"), F.count_if(F.col("gender") == "w").alias("women"),
        F.count_if(F.col("migration") == "ja").alias("migration"),
        *(F.count_if(~won(model)).alias(f"lost_{model}") for model in ("list_first", "list_only", "rank_only")))
    sums = votes.groupBy(*PARTY).agg(
        F.sum("votes").alias("votes"), F.sum(F.when(F.col("list_position") == 0, F.col("votes"))).alias("list_votes"))
    number = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)
    return (quotas.join(sums, PARTY).join(elected, PARTY, "left").join(labels.select(*PARTY, "label"), PARTY, "left")
            .select(*PARTY, "label", *map(number, (
                "votes", "list_votes", "list_seats", "person_seats", "elected", "women", "migration",
                "lost_list_first", "lost_list_only", "lost_rank_only"))))


def election_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the report's tables below ``out`` and return its summary of every qualified party.

    Besides the vote table in ``out/votes`` and unusable fetches in ``out/quarantine``:

    * ``seat_quotas``: votes, ideal and whole seats of each party's banks, labelled;
    * ``votes_by_position``: list votes, places 1 and 2, and the rest;
    * ``votes_per_seat``: for all votes, qualified parties' votes and personal votes;
    * ``top_candidates``: the twenty candidates with most votes in each contest, by name;
    * ``gender`` and ``migration``: shares among the elected under each rule set;
    * ``outcomes``: every candidate by name with the outcome under all four rule sets, by contest.
    """
    out = out or run_dir(spark, "election_report")
    votes = ingest_pages(tables.result_pages(spark, base), out)
    contests = tables.contests(spark, base)
    labels = cl.label_parties(votes.select(*PARTY).distinct(), tables.parties(spark, base))
    attributes = candidate_attributes(tables.candidates(spark, base))
    qualified = cut_lineage(al.qualified_parties(votes, contests))
    banks = cut_lineage(al.bank_seats(votes, contests))
    quotas = al.bank_quotas_from(banks)
    mandates = al.candidate_mandates_from(votes, quotas, extra=("candidate",)).select(*MANDATE_EXPORT_COLUMNS)
    outcomes = store.write_by_contest(mandates, f"{out}/outcomes")
    elected = cut_lineage(rp.mandates_long(outcomes).where("elected").join(attributes, CANDIDATE, "left"))
    report = {
        "seat_quotas": rp.seat_quota_report(banks, labels),
        "votes_by_position": rp.votes_by_position(votes.join(qualified.select(*PARTY), PARTY, "left_semi"), labels),
        "votes_per_seat": rp.votes_per_seat(votes, qualified, contests),
        "top_candidates": cp.top_candidates_named(votes),
        "gender": rp.representation(elected, "gender", ("w", "m")),
        "migration": rp.representation(elected.fillna("nein", ["migration"]), "migration", ("ja", "nein")),
    }
    for name, table in report.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    return party_summary(votes, quotas, outcomes, attributes, labels)
