"""Seat allocation: party -> bank -> candidate.

A contest's seats go to the parties that pass its threshold (highest averages
under the contest's own method).  Each party's seats are split by
Sainte-Lague between its *list bank* (votes for the party list, list position
0) and its *person bank* (personal votes for its candidates).  Four rule sets
then decide which candidates take those L list and P person seats:

* ``person_first`` (current rule): the P best personal-vote ranks win person
  seats, then the L lowest list positions among the rest win list seats;
* ``list_first`` (rule before 2019): list positions 1..L win list seats, then
  the P best vote ranks among the rest win person seats;
* ``list_only`` (closed list): list positions 1..L+P;
* ``rank_only`` (pure vote order): vote ranks 1..L+P.

Candidates tied at a cutoff all win, so a party may elect more people than it
has seats; a gap in a list leaves a list seat empty.  Candidates of parties
below the threshold keep NULL quotas and NULL outcomes.

Everything after the first aggregation works on candidate-level rows, so the
windows partitioned by (contest, party) stay small however many reports or
precincts fed the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.apportionment import apportion

OUTCOMES = ("person", "list", "none")
MODELS = ("person_first", "list_only", "rank_only", "list_first")


def party_totals(results: DataFrame) -> DataFrame:
    """Per (contest_id, party): votes over all list positions and the share of all votes.

    vote_share is NULL for a contest without votes.
    """
    totals = results.groupBy("contest_id", "party").agg(F.sum("votes").cast("long").alias("votes"))
    all_votes = F.sum("votes").over(Window.partitionBy("contest_id"))
    return totals.withColumn("vote_share", F.try_divide(F.col("votes").cast("double"), all_votes))


def reaches_threshold(share: str = "vote_share", threshold: str = "threshold") -> F.Column:
    """A party qualifies when its share of all votes reaches the threshold (inclusive).

    In a contest without votes the share is undefined; every party then
    qualifies, as votes >= threshold x all votes reads 0 >= 0, and wins no seat.
    """
    return F.coalesce(F.col(share) >= F.col(threshold), F.col(share).isNull())


def apply_threshold(totals: DataFrame, contests: DataFrame) -> DataFrame:
    """Keep the parties whose vote share reaches their contest's threshold (inclusive)."""
    thresholds = contests.select("contest_id", "threshold")
    return (totals.join(thresholds, "contest_id")
            .filter(reaches_threshold())
            .drop("threshold"))


def with_ideal_seats(df: DataFrame, by: list[str] | tuple[str, ...], votes: str = "votes",
                     seats: str = "total_seats", out: str = "ideal_seats") -> DataFrame:
    """Fractional seat entitlement: votes over the group's votes, times the group's seats."""
    group_votes = F.sum(votes).over(Window.partitionBy(*by))
    return df.withColumn(out, F.try_divide(F.col(votes).cast("double"), group_votes) * F.col(seats))


def qualified_parties(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Qualified parties with votes, vote_share and the contest's seat parameters."""
    params = contests.select("contest_id", "total_seats", "seat_method", "first_divisor")
    return apply_threshold(party_totals(results), contests).join(params, "contest_id")


def ideal_seats(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Each qualified party's fractional entitlement from the qualified votes."""
    q = with_ideal_seats(qualified_parties(results, contests), ["contest_id"])
    return q.select("contest_id", "party", "votes", "ideal_seats")


def party_seats(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Threshold, then highest averages among the qualified parties of each contest.

    Columns: contest_id, party, votes, vote_share, ideal_seats, seats.
    """
    q = with_ideal_seats(qualified_parties(results, contests), ["contest_id"])
    seated = apportion(q, by=["contest_id"], unit="party", votes="votes", seats="total_seats",
                       method="seat_method", first_divisor="first_divisor")
    return seated.select("contest_id", "party", "votes", "vote_share", "ideal_seats", "seats")


def bank_votes(results: DataFrame) -> DataFrame:
    """Per party, the list bank (position 0) and the person bank (positions 1..)."""
    bank = F.when(F.col("list_position") == 0, F.lit("list")).otherwise(F.lit("person"))
    return (results.withColumn("bank", bank)
            .groupBy("contest_id", "party", "bank")
            .agg(F.sum("votes").cast("long").alias("votes")))


def bank_seats_from(party_seats_df: DataFrame, bank_votes_df: DataFrame) -> DataFrame:
    """Split each qualified party's seats between its banks by Sainte-Lague.

    Equal quotients favour the list bank.  Columns: contest_id, party, bank,
    votes, party_seats, ideal_seats, seats.
    """
    parties = party_seats_df.select("contest_id", "party", F.col("seats").alias("party_seats"))
    banks = bank_votes_df.join(parties, ["contest_id", "party"])
    banks = with_ideal_seats(banks, ["contest_id", "party"], seats="party_seats")
    seated = apportion(banks, by=["contest_id", "party"], unit="bank", votes="votes",
                       seats="party_seats", method="sainte_lague")
    return seated.select("contest_id", "party", "bank", "votes", "party_seats", "ideal_seats", "seats")


def bank_seats(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Bank seats of every qualified party, from the vote table."""
    return bank_seats_from(party_seats(results, contests), bank_votes(results))


def bank_quotas_from(bank_seats_df: DataFrame) -> DataFrame:
    """One row per qualified party with list_seats (L) and person_seats (P); a missing bank is 0."""
    def seats_of(bank: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("bank") == bank, F.col("seats"))), F.lit(0)).cast("long")

    return (bank_seats_df.groupBy("contest_id", "party")
            .agg(seats_of("list").alias("list_seats"), seats_of("person").alias("person_seats")))


def bank_quotas(results: DataFrame, contests: DataFrame) -> DataFrame:
    return bank_quotas_from(bank_seats(results, contests))


def vote_rank(results: DataFrame) -> DataFrame:
    """Candidates (list_position >= 1) ranked by personal votes within their party.

    Equal votes share the best rank and the next rank is skipped (SQL RANK).
    """
    w = Window.partitionBy("contest_id", "party").orderBy(F.col("votes").desc())
    return (results.filter(F.col("list_position") >= 1)
            .withColumn("vote_rank", F.rank().over(w).cast("int")))


def nth_lowest(ranked: DataFrame, quotas: DataFrame, n: str = "person_seats",
               value: str = "vote_rank") -> DataFrame:
    """Per qualified party, the n-th smallest ``value`` of its candidates, counting repeats.

    0 when n is 0; NULL when n exceeds the number of candidates.  Uses a
    window position rather than collecting a party's values into one array,
    and joins the quotas once (a party without candidates keeps one row with
    no value), so their plan runs once.
    """
    key = ["contest_id", "party"]
    joined = quotas.select(*key, n).join(ranked.select(*key, value, "list_position"), key, "left")
    w = Window.partitionBy(*key).orderBy(F.col(value).asc_nulls_last(), F.col("list_position").asc())
    picked = (joined.withColumn("_pos", F.row_number().over(w))
              .groupBy(*key)
              .agg(F.max(n).alias(n),
                   F.max(F.when(F.col("_pos") == F.col(n), F.col(value))).alias("_nth"),
                   F.count(value).alias("_count")))
    cutoff = (F.when(F.col(n) == 0, F.lit(0))
              .when(F.col(n) > F.col("_count"), F.lit(None))
              .otherwise(F.col("_nth")))
    return picked.select(*key, n, cutoff.cast("int").alias("cutoff"))


def with_outcomes(candidates: DataFrame) -> DataFrame:
    """Add the four outcome columns to ranked candidates carrying list_seats and person_seats."""
    key = ["contest_id", "party"]
    L, P = F.col("list_seats"), F.col("person_seats")
    pos, rank = F.col("list_position"), F.col("vote_rank")

    person_won = rank <= P
    after_person = F.rank().over(Window.partitionBy(*key, "_person_won").orderBy(pos.asc()))
    list_won = pos <= L
    after_list = F.rank().over(Window.partitionBy(*key, "_list_won").orderBy(F.col("votes").desc()))

    def outcome(first_won, first, second_won, second) -> F.Column:
        return (F.when(L.isNull(), F.lit(None).cast("string"))
                .when(first_won, F.lit(first))
                .when(second_won, F.lit(second))
                .otherwise(F.lit("none")))

    return (candidates
            .withColumn("_person_won", person_won)
            .withColumn("_list_won", list_won)
            .withColumn("person_first", outcome(F.col("_person_won"), "person",
                                                after_person <= L, "list"))
            .withColumn("list_first", outcome(F.col("_list_won"), "list", after_list <= P, "person"))
            .withColumn("list_only", outcome(pos <= L + P, "list", F.lit(False), "list"))
            .withColumn("rank_only", outcome(rank <= L + P, "person", F.lit(False), "person"))
            .drop("_person_won", "_list_won"))


MANDATE_COLUMNS = ("contest_id", "party", "list_position", "votes", "vote_rank", "list_seats",
                   "person_seats", "person_first", "list_first", "list_only", "rank_only")


def candidate_mandates_from(results: DataFrame, quotas: DataFrame,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    """Every candidate with vote rank, party quotas and the four outcomes.

    ``extra`` names further columns of ``results`` to carry (e.g. candidate).
    """
    ranked = vote_rank(results)
    joined = ranked.join(quotas.select("contest_id", "party", "list_seats", "person_seats"),
                         ["contest_id", "party"], "left")
    cols = list(MANDATE_COLUMNS[:3]) + list(extra) + list(MANDATE_COLUMNS[3:])
    return with_outcomes(joined).select(*cols)


def candidate_mandates(results: DataFrame, contests: DataFrame) -> DataFrame:
    """The whole allocation chain from the vote table to per-candidate outcomes."""
    return candidate_mandates_from(results, bank_quotas(results, contests))


def elect(results: DataFrame, contests: DataFrame, model: str) -> DataFrame:
    """Outcome of one rule set for every candidate: (contest_id, party, list_position, outcome)."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")
    return (candidate_mandates(results, contests)
            .select("contest_id", "party", "list_position", F.col(model).alias("outcome")))
