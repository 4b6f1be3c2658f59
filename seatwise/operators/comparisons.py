"""Comparisons of election results: between methods, precincts, elections and candidates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seatwise.functions.columns import METHODS
from seatwise.session import cut_lineage


def disproportionality(totals: DataFrame, by_method: DataFrame) -> DataFrame:
    """Per contest and method, how far seats stray from votes.

    ``totals`` has every party's votes and ``vote_share``, ``by_method`` the
    qualified parties' seats in one column per method.  Columns: the Gallagher
    index, the vote share of parties without a seat, and the effective number
    of parties by votes and by seats.  Contests in which no seat is handed out
    are left out.
    """
    seats = F.explode(F.array(*(F.struct(F.lit(m).alias("method"), F.coalesce(F.col(m), F.lit(0)).alias("seats"))
                                for m in METHODS))).alias("m")
    rows = (totals.select("contest_id", "party", "vote_share")
            .join(by_method.select("contest_id", "party", *METHODS), ["contest_id", "party"], "left")
            .select("contest_id", "vote_share", seats).select("contest_id", "vote_share", "m.*"))
    handed_out = F.sum("seats").over(Window.partitionBy("contest_id", "method"))
    v, s = F.col("vote_share"), F.col("seats") / F.col("handed_out")
    return (rows.withColumn("handed_out", handed_out).where("handed_out > 0").groupBy("contest_id", "method")
            .agg(F.sqrt(F.sum((v - s) * (v - s)) / 2).alias("gallagher"),
                 F.sum(F.when(F.col("seats") == 0, v).otherwise(0.0)).alias("unrepresented_share"),
                 (1 / F.sum(v * v)).alias("effective_parties_votes"),
                 (1 / F.sum(s * s)).alias("effective_parties_seats")))


def precinct_outliers(votes: DataFrame) -> DataFrame:
    """Adjusted residual of every party in every precinct of its contest.

    ``votes`` has one row per contest, precinct and party.  The expected votes
    are those a party would have if every precinct voted like the contest;
    pairs without reports have 0 votes.
    """
    precincts = votes.groupBy("contest_id", "precinct_id").agg(F.sum("votes").alias("p"))
    parties = votes.groupBy("contest_id", "party").agg(F.sum("votes").alias("q"))
    parties = parties.withColumn("v", F.sum("q").over(Window.partitionBy("contest_id")))
    p, q, v = (F.col(c).cast("double") for c in "pqv")
    spread = F.sqrt(F.col("expected") * (1 - q / v) * (1 - p / v))
    return (precincts.join(parties, "contest_id")
            .join(votes, ["contest_id", "precinct_id", "party"], "left")
            .withColumn("votes", F.coalesce("votes", F.lit(0)).cast("long"))
            .withColumn("expected", F.when(v > 0, p * q / v))
            .withColumn("residual", F.when(spread > 0, (F.col("votes") - F.col("expected")) / spread))
            .select("contest_id", "precinct_id", "party", "votes", "expected", "residual"))


def election_swing(parties: DataFrame, contests: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's party shares and seats next to those of the election before.

    ``parties`` has votes and seats per contest and party, ``districts`` the
    district_code of contests that can be compared.  Elections follow each
    other by their first election day.  A party without a report on one side
    counts as 0 there; shares are NULL where the district has no votes at all.
    """
    when = F.struct(F.min("election_day").over(Window.partitionBy("election_id")).alias("day"), "election_id")
    placed = contests.select("contest_id", "election_id", when.alias("when")).join(
        districts.where("district_code is not null"), "contest_id")
    key = ["district_code", "when"]
    sums = cut_lineage(placed.join(parties, "contest_id").groupBy(*key, "party").agg(
        F.sum("votes").alias("votes"), F.sum("seats").alias("seats"))
        .withColumn("all_votes", F.sum("votes").over(Window.partitionBy(*key))))
    before = F.lag("when").over(Window.partitionBy("district_code").orderBy("when"))
    held = sums.groupBy(*key).agg(F.first("all_votes").alias("all_votes")).withColumns(
        {"before": before, "votes_before": F.lag("all_votes").over(Window.partitionBy("district_code").orderBy("when"))})
    earlier = held.where("before is not null").select("district_code", "when", F.col("before")).join(
        sums.select("district_code", F.col("when").alias("before"), "party", F.col("votes").alias("old_votes"),
                    F.col("seats").alias("old_seats")), ["district_code", "before"]).drop("before")
    none = F.lit(None).cast("long")
    both = (sums.select(*key, "party", "votes", "seats", none.alias("old_votes"), none.alias("old_seats"))
            .union(earlier.select(*key, "party", none, none, "old_votes", "old_seats"))
            .groupBy(*key, "party").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c)
                                          for c in ("votes", "seats", "old_votes", "old_seats"))).join(held, key))
    had = F.col("before").isNotNull()
    share = F.try_divide(F.col("votes").cast("double"), F.col("all_votes"))
    old_share = F.when(had, F.try_divide(F.col("old_votes").cast("double"), F.col("votes_before")))
    return both.select("district_code", F.col("when.election_id").alias("election_id"), "party", "votes",
                       share.alias("vote_share"), "seats", F.col("before.election_id").alias("previous_election"),
                       old_share.alias("previous_share"), (share - old_share).alias("swing"),
                       F.when(had, F.col("seats") - F.col("old_seats")).alias("seat_change"))


def numbered(df: DataFrame, order: Sequence, column: str = "row_no") -> DataFrame:
    """``df`` with its rows counted from 1 in ``order``, without sending them through one task.

    Rows are sorted into ranges; only the ranges' sizes are added up in one place.
    """
    low = (1 << 33) - 1  # monotonically_increasing_id: range number above 33 bits of position
    rows = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    rows = rows.withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit(low)) + 1
    return rows.join(starts, "_range").withColumn(column, place.cast("int")).drop("_id", "_range", "_start")


def find_candidates(mandates: DataFrame, filters: Mapping[str, str] | None = None,
                    order: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """Candidates of qualified parties that match all filters, in any column's order.

    A text column matches if it contains the filter, case ignored; a number if
    its digits start with it.  ``order`` lists (column, descending); ties are
    broken by contest, party and list position.  ``row_no`` counts the matches.
    """
    rows = mandates.where(F.col("list_seats").isNotNull()).select(
        "contest_id", "party", "candidate", "list_position", "vote_rank", "votes", "person_first", "list_first",
        "list_only", "rank_only")
    for name, wanted in (filters or {}).items():
        text = isinstance(rows.schema[name].dataType, StringType)
        rows = rows.where(F.lower(name).contains(wanted.lower()) if text
                          else F.col(name).cast("string").startswith(wanted))
    keys = [F.desc(c) if down else F.asc(c) for c, down in order]
    found = numbered(rows, [*keys, "contest_id", "party", "list_position"])
    return found.select("row_no", *rows.columns)


def top_candidates_named(votes: DataFrame, k: int = 20) -> DataFrame:
    """Each contest's ``k`` candidates with most personal votes, by name, across parties."""
    best = Window.partitionBy("contest_id").orderBy(F.desc_nulls_last("votes"), "party", "list_position")
    return (votes.where("list_position >= 1").withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k)
            .select("contest_id", "rank", "candidate", "party", "list_position", "votes"))


def recount_reconciliation(ballots: DataFrame, reported: DataFrame) -> DataFrame:
    """Recounted ballots against the final precinct reports, line by line.

    ``ballots`` has each ballot's ``votes``, an array of (party,
    list_position); ballots of one to five votes count.  ``reported`` has the
    final ``votes`` per contest, precinct, party and list position.  Covers
    the precincts with a recounted ballot, valid or not.
    """
    precinct = ["contest_id", "precinct_id"]
    line = [*precinct, "party", "list_position"]
    counted = (ballots.where(F.size("votes").between(1, 5)).select(*precinct, F.explode("votes").alias("v"))
               .select(*precinct, "v.party", "v.list_position").dropna().groupBy(*line)
               .agg(F.count("*").alias("recounted")))
    reported = reported.select(*line, F.coalesce("votes", F.lit(0)).alias("reported")).join(
        ballots.select(*precinct).distinct(), precinct, "left_semi")
    rows = (reported.join(counted, line, "full")
            .withColumn("recounted", F.coalesce("recounted", F.lit(0)))
            .withColumn("difference", F.col("recounted") - F.coalesce("reported", F.lit(0))))
    agrees = F.min(F.col("difference") == 0).over(Window.partitionBy(*precinct))
    return rows.select(*line, "reported", "recounted", "difference", agrees.alias("precinct_agrees"))


def roster_audit(page_votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Annotated rosters against the candidates of the published pages.

    One row per candidate place on either side, for contests with a page.
    Names are compared without any white space.
    """
    key = ["contest_id", "party", "list_position"]
    bare = lambda name: F.regexp_replace(name, r"(?U)\s+", "")
    pages = page_votes.where("list_position >= 1").select(*key, F.col("candidate").alias("page_name"),
                                                          F.lit(True).alias("on_page"))
    marks = F.struct(F.coalesce(F.concat(F.lit("="), "weiblich"), F.lit("")).alias("w"),
                     F.coalesce(F.concat(F.lit("="), "migration"), F.lit("")).alias("m"))
    held = (roster.join(page_votes.select("contest_id").distinct(), "contest_id", "left_semi").groupBy(*key)
            .agg(F.collect_set(bare("candidate")).alias("names"), F.size(F.collect_set(marks)).alias("marks")))
    names = F.coalesce(F.size("names"), F.lit(0)).cast("long")
    status = (F.when(F.col("on_page").isNull(), "not_on_page").when(F.col("names").isNull(), "not_in_roster")
              .when(names > 1, "ambiguous").when(F.get("names", F.lit(0)).eqNullSafe(bare("page_name")), "match")
              .otherwise("name_differs"))
    return pages.join(held, key, "full").select(
        *key, "page_name", F.when(F.col("names").isNull(), 0).otherwise(names).cast("long").alias("roster_names"),
        status.alias("status"), F.coalesce(F.col("marks") > 1, F.lit(False)).alias("annotations_differ"))


def recounted_votes(ballots: DataFrame, current: DataFrame) -> DataFrame:
    """The vote table with recounted precincts taken from their ballots, next to the reported one.

    ``current`` has the final votes per contest, precinct, party and list
    position.  A precinct with any recounted ballot takes all its counts from
    its valid ballots.  Columns: contest_id, party, list_position,
    votes_before, votes_after, for contests with a recounted ballot.
    """
    line = ["contest_id", "party", "list_position"]
    current = current.join(ballots.select("contest_id").distinct(), "contest_id", "left_semi")
    places = ballots.select("contest_id", "precinct_id", F.lit(True).alias("again")).distinct()
    reported = current.join(places, ["contest_id", "precinct_id"], "left").select(
        *line, F.coalesce("votes", F.lit(0)).alias("before"),
        F.when(F.col("again").isNull(), F.coalesce("votes", F.lit(0))).otherwise(0).alias("after"))
    counted = (ballots.where(F.size("votes").between(1, 5)).select("contest_id", F.explode("votes").alias("v"))
               .groupBy("contest_id", "v.party", "v.list_position").agg(F.count("*").alias("after"))
               .join(current.select(*line).distinct(), line, "left_semi"))
    return (reported.union(counted.select(*line, F.lit(0), "after")).groupBy(*line)
            .agg(F.sum("before").cast("long").alias("votes_before"), F.sum("after").cast("long").alias("votes_after")))


def recount_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Candidates' outcomes under the current rule before and after a recount."""
    key = ["contest_id", "party", "list_position"]
    won = lambda c: F.coalesce(F.col(c).isin("person", "list"), F.lit(False))
    rows = before.select(*key, F.col("votes").alias("votes_before"), F.col("person_first").alias("outcome_before")).join(
        after.select(*key, F.col("votes").alias("votes_after"), F.col("person_first").alias("outcome_after")), key)
    return rows.select(*key, "votes_before", "votes_after", "outcome_before", "outcome_after",
                       (won("outcome_before") != won("outcome_after")).alias("changed"))
