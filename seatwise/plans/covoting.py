"""Co-voting jobs over individual ballots and the candidate rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators import covoting as cv
from seatwise.operators import voter_types as vt
from seatwise.session import cut_lineage, run_dir
from seatwise.sources import tables
from seatwise.sources.results_csv import read_csv, write_csv


def validated_ballots(spark: SparkSession, base: str) -> DataFrame:
    return cv.ballots_validation(tables.ballots(spark, base), tables.candidates(spark, base))


def ballots_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate ballots, store valid and blank votes, quarantine the rest, and return all rows.

    Both go into one table below ``out`` (a fresh folder below the shared
    folder by default), partitioned by ``kind`` = 'valid', 'blank' or 'quarantine';
    the status column tells why a row is quarantined.  The returned rows are read
    back from the stored table.
    """
    out = out or run_dir(spark, "ballots_validation")
    validated = validated_ballots(spark, base)
    kind = F.when(F.col("status").isin("valid", "blank"), F.col("status")).otherwise("quarantine")
    validated.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(out)
    return spark.read.parquet(out).select(*cv.BALLOT_COLUMNS, "status")


def voter_party_matrix(spark: SparkSession, base: str) -> DataFrame:
    return cv.voter_party_matrix(validated_ballots(spark, base))


def party_pairs(spark: SparkSession, base: str) -> DataFrame:
    return cv.party_pairs(validated_ballots(spark, base), tables.candidates(spark, base))


def _measure(spark: SparkSession, base: str, name: str) -> DataFrame:
    return cv.measure(party_pairs(spark, base), name)


def num_covoters(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "num_covoters")


def frac_covoters_x(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "frac_covoters_x")


def frac_covoters_y(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "frac_covoters_y")


def frac_covoters_joint(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "frac_covoters_joint")


def frac_covoters_all(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "frac_covoters_all")


def dissim_voters_x(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "dissim_voters_x")


def dissim_voters_sym(spark: SparkSession, base: str) -> DataFrame:
    return _measure(spark, base, "dissim_voters_sym")


def party_overlap_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """From raw ballots to the stored table of all pair measures per contest."""
    out = out or run_dir(spark, "party_overlap_report")
    cv.measures(party_pairs(spark, base)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def party_map(spark: SparkSession, base: str) -> DataFrame:
    return cv.party_map(party_pairs(spark, base))


def approx_voter_counts(spark: SparkSession, base: str) -> DataFrame:
    return cv.approx_voter_counts(tables.ballots(spark, base), tables.candidates(spark, base))


def approx_covoter_counts(spark: SparkSession, base: str) -> DataFrame:
    return cv.approx_covoter_counts(validated_ballots(spark, base))


def ballot_pattern_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per contest: ballots by number of parties chosen and by list/personal mix."""
    return cv.ballot_patterns(validated_ballots(spark, base))


def party_loyalty(spark: SparkSession, base: str) -> DataFrame:
    """Per contest and party: voters, those giving it all their valid votes, mean votes given."""
    return cv.party_loyalty(validated_ballots(spark, base))


def voter_types(spark: SparkSession, base: str) -> DataFrame:
    """Each contest's voters in five types by how they spread their votes over the parties."""
    return vt.voter_types(voter_party_matrix(spark, base), cv.contest_parties(tables.candidates(spark, base)))


def shareable_ballots(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Vote patterns that at least ten voters of a contest share, written as headed CSV files and read back."""
    out = out or run_dir(spark, "shareable_ballots")
    patterns = cv.ballot_texts(validated_ballots(spark, base))
    write_csv(patterns, out)
    return read_csv(spark, out, patterns.schema)


def single_vote_model(spark: SparkSession, base: str) -> DataFrame:
    """The seats parties would win if every voter had one vote, next to those of their votes on the same ballots."""
    contests, key = tables.contests(spark, base), ["contest_id", "party"]
    votes = cut_lineage(cv.single_votes(voter_party_matrix(spark, base)).join(contests, "contest_id", "left_semi"))
    seats = al.party_seats(votes.select(*key, "votes"), contests).select(*key, "seats")
    single = al.party_seats(votes.select(*key, F.col("single").alias("votes")), contests).select(
        *key, F.col("seats").alias("single_seats"))
    return votes.join(seats, key, "left").join(single, key, "left").select(
        *key, "votes", (F.col("single") / cv.SHARED_VOTE).alias("single_votes"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("seats", "single_seats")))
