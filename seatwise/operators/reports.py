"""Comparative reports over party seats and candidate outcomes.

Each report is a small DataFrame per contest (or pooled over contests) built
from the allocation chain; all work is aggregation, joins on (contest, party)
and windows partitioned by contest, never a loop over contests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import METHODS, divisor, format_thousands
from seatwise.operators.allocation import MODELS, reaches_threshold
from seatwise.operators.apportionment import _quotient_rows, apportion

BUCKETS = ("list", "position_1", "position_2", "rest")
THRESHOLDS = (0.0, 0.03, 0.05, 0.10)


def seat_quota_report(bank_seats: DataFrame, labels: DataFrame) -> DataFrame:
    """Bank votes (also printed as '1.234.567'), ideal and whole seats, with party
    label and order; parties by sort order (unknown last), list before person."""
    lab = labels.select("contest_id", "party", "label", "sort_order")
    return (bank_seats.join(lab, ["contest_id", "party"], "left")
            .select("contest_id", "party", "label", "sort_order", "bank", "votes",
                    format_thousands("votes").alias("votes_text"), "ideal_seats", "seats")
            .orderBy("contest_id", F.col("sort_order").asc_nulls_last(), "party", "bank"))


def votes_by_position(qualified_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Qualified parties' votes in four buckets: list, position 1, position 2, the rest."""
    pos = F.col("list_position")
    bucket = (F.when(pos == 0, "list").when(pos == 1, "position_1")
              .when(pos == 2, "position_2").otherwise("rest"))
    sums = (qualified_rows.withColumn("bucket", bucket)
            .groupBy("contest_id", "party", "bucket")
            .agg(F.sum("votes").cast("long").alias("votes")))
    return (sums.join(labels.select("contest_id", "party", "color"), ["contest_id", "party"], "left")
            .select("contest_id", "party", "bucket", "votes", "color"))


def seat_vote_scale(qualified: DataFrame, contests: DataFrame, steps: int = 24) -> DataFrame:
    """Approximate votes behind 1..steps seats: round(k x qualified votes / seats), halves to even."""
    q = qualified.groupBy("contest_id").agg(F.sum("votes").alias("_q"))
    base = (contests.filter(F.col("total_seats") > 0).select("contest_id", "total_seats")
            .join(q, "contest_id", "left")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(steps)))))
    value = F.bround((F.col("k") * F.coalesce(F.col("_q"), F.lit(0))).cast("double")
                     / F.col("total_seats"), 0)
    return base.select("contest_id", F.col("k").cast("int").alias("k"), value.cast("long").alias("votes"))


def votes_per_seat(results: DataFrame, qualified: DataFrame, contests: DataFrame) -> DataFrame:
    """Votes per seat on three bases: all votes, qualified parties' votes, personal votes."""
    q = qualified.groupBy("contest_id").agg(F.sum("votes").alias("_qualified"))
    per_contest = results.groupBy("contest_id").agg(
        F.sum("votes").alias("_all"),
        F.sum(F.when(F.col("list_position") >= 1, F.col("votes")).otherwise(0)).alias("_personal"))
    n = F.col("total_seats")

    def per_seat(c: str) -> F.Column:
        return F.when(n > 0, F.coalesce(F.col(c), F.lit(0)).cast("double") / n)

    return (per_contest.join(contests.select("contest_id", "total_seats"), "contest_id", "left")
            .join(q, "contest_id", "left")
            .select("contest_id", per_seat("_all").alias("all_per_seat"),
                    per_seat("_qualified").alias("qualified_per_seat"),
                    per_seat("_personal").alias("personal_per_seat")))


def top_candidates(results: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with most personal votes per contest, across parties.

    Ties are broken by party (byte order) and list position, so exactly
    min(k, candidates) rows per contest; Spark plans this as a per-partition
    group limit before the shuffle.
    """
    w = Window.partitionBy("contest_id").orderBy(F.col("votes").desc(), "party", "list_position")
    return (results.filter(F.col("list_position") >= 1)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("contest_id", F.col("rank").cast("int").alias("rank"), "party", "list_position",
                    "votes"))


def mandates_long(mandates: DataFrame) -> DataFrame:
    """One row per candidate and model, with elected true/false/NULL (NULL below threshold)."""
    long = mandates.unpivot(["contest_id", "party", "list_position"], list(MODELS), "model", "outcome")
    elected = F.when(F.col("outcome").isNotNull(), F.col("outcome").isin("list", "person"))
    return long.select("contest_id", "party", "list_position", "model", "outcome",
                       elected.alias("elected"))


def representation(elected: DataFrame, attribute: str, always: Sequence[str]) -> DataFrame:
    """Count and share of each attribute value among the elected, per model, contests pooled.

    ``elected`` has one row per elected candidate and model, with ``attribute``
    (rows with a NULL attribute are left out).  Every value seen under any
    model, and every value in ``always``, gets a row for each model (n = 0 when
    empty); share is NULL for a model electing nobody.  The elected rows feed a
    single aggregation with one count per model, so their plan runs once.
    """
    known = elected.filter(F.col(attribute).isNotNull())
    per_model = [F.count_if(F.col("model") == m).alias(m) for m in MODELS]
    counts = known.groupBy(attribute).agg(*per_model)
    spark = elected.sparkSession
    zeros = spark.createDataFrame([(v, *([0] * len(MODELS))) for v in always],
                                  f"{attribute} string, " + ", ".join(f"{m} long" for m in MODELS))
    wide = (counts.unionByName(zeros).groupBy(attribute)
            .agg(*[F.sum(m).cast("long").alias(m) for m in MODELS]))
    long = wide.unpivot([attribute], list(MODELS), "model", "n")
    total = F.sum("n").over(Window.partitionBy("model"))
    return (long.withColumn("share", F.when(total > 0, F.col("n") / total))
            .select("model", attribute, F.col("n").cast("long").alias("n"), "share"))


def gender_representation(long: DataFrame, attributes: DataFrame) -> DataFrame:
    """Women ('w') and men ('m') among the elected per model; unknown gender left out."""
    elected = (long.filter(F.col("elected"))
               .join(attributes.select("contest_id", "party", "list_position", "gender"),
                     ["contest_id", "party", "list_position"]))
    return representation(elected, "gender", ("w", "m"))


def migration_representation(long: DataFrame, attributes: DataFrame) -> DataFrame:
    """Elected with ('ja') and without ('nein') migration background per model.

    A candidate without an attribute row counts as 'nein'; other recorded
    values are reported as they are.
    """
    elected = (long.filter(F.col("elected"))
               .join(attributes.select("contest_id", "party", "list_position", "migration"),
                     ["contest_id", "party", "list_position"], "left")
               .withColumn("migration", F.coalesce(F.col("migration"), F.lit("nein"))))
    return representation(elected, "migration", ("ja", "nein"))


def model_comparison(mandates: DataFrame, party_filter: str = "", position_prefix: str = "",
                     page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of qualified parties' candidates with the four outcomes side by side.

    Party names match ``party_filter`` as a case-insensitive substring, list
    positions ``position_prefix`` as a text prefix; rows are ordered by
    contest, party and list position.  The page is a bounded top-k
    (offset + limit), so only ``page * page_size`` rows per task are kept.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    order = ["contest_id", "party", "list_position"]
    rows = (mandates.filter(F.col("list_seats").isNotNull())
            .filter(F.lower(F.col("party")).contains(party_filter.lower()))
            .filter(F.col("list_position").cast("string").startswith(position_prefix))
            .orderBy(*order)
            .offset((page - 1) * page_size)
            .limit(page_size))
    numbered = rows.withColumn("page_row", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("page_row", "contest_id", "party", "list_position", "votes",
                           "person_first", "list_first", "list_only", "rank_only")


def model_disagreements(mandates: DataFrame) -> DataFrame:
    """Candidates of qualified parties elected under some but not all four models."""
    elected = [F.col(m).isin("list", "person").cast("int") for m in MODELS]
    count = sum(elected[1:], elected[0])
    return (mandates.filter(F.col("list_seats").isNotNull())
            .withColumn("elected_models", count.cast("int"))
            .filter(F.col("elected_models").between(1, 3))
            .select("contest_id", "party", "list_position", "elected_models",
                    "person_first", "list_first", "list_only", "rank_only"))


def elected_counts(party_seats: DataFrame, long: DataFrame) -> DataFrame:
    """Per qualified party and model: seats, elected candidates and the surplus."""
    counts = (long.filter(F.col("elected"))
              .groupBy("contest_id", "party", "model").agg(F.count(F.lit(1)).alias("elected")))
    grid = party_seats.select("contest_id", "party", "seats",
                              F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    elected = F.coalesce(F.col("elected"), F.lit(0)).cast("long")
    return (grid.join(counts, ["contest_id", "party", "model"], "left")
            .select("contest_id", "party", "model", "seats", elected.alias("elected"),
                    (elected - F.col("seats")).alias("surplus")))


def method_comparison(qualified: DataFrame) -> DataFrame:
    """Seats of each qualified party under all four methods, side by side.

    The four apportionments run as one plan: units are exploded by method and
    ranked in one window per (contest, method).
    """
    units = qualified.withColumn("method", F.explode(F.array(*[F.lit(m) for m in METHODS])))
    seated = apportion(units, by=["contest_id", "method"], unit="party", method="method")
    cols = [F.sum(F.when(F.col("method") == m, F.col("seats"))).cast("long").alias(m) for m in METHODS]
    return seated.groupBy("contest_id", "party", "votes").agg(*cols).select(
        "contest_id", "party", "votes", *METHODS)


def seat_count_sensitivity(qualified: DataFrame) -> DataFrame:
    """Seats per qualified party for every house size 1..N of its contest.

    Quotients are ranked once for the full house: with divisors that grow in k
    a party's quotients are ranked in k order, so the n largest quotients of
    the full table are exactly those of the table for a house of n.  A party's
    seats at size n are then a running count of the seats it wins up to seat n.
    All four methods' divisors grow; in the rare contest whose own first
    divisor exceeds the second, every house size is apportioned by itself.
    """
    method, fd = F.col("seat_method"), F.col("first_divisor")
    growing = fd.isNull() | (fd <= divisor(method, F.lit(2)))
    units = qualified.where(growing)
    others = (qualified.where(~growing & (F.col("total_seats") >= 1))
              .withColumn("house_size", F.explode(F.sequence(F.lit(1), F.col("total_seats").cast("int")))))
    others = apportion(others, by=["contest_id", "house_size"], seats="house_size", method="seat_method",
                       first_divisor="first_divisor").select("contest_id", "house_size", "party", "seats")
    q = _quotient_rows(units, ["contest_id"], "party", "votes", "total_seats", method, fd)
    events = (q.filter((F.col("seat_no") <= F.col("total_seats")) & (F.col("votes") > 0))
              .select("contest_id", "party", F.col("seat_no").cast("int").alias("house_size"),
                      F.lit(1).alias("gained")))
    # sequence(1, 0) counts down to [1, 0], so a contest without seats gets no sizes at all.
    n = F.col("total_seats")
    grid = units.select("contest_id", "party",
                        F.explode(F.when(n >= 1, F.sequence(F.lit(1), n))).alias("house_size"),
                        F.lit(0).alias("gained"))
    running = Window.partitionBy("contest_id", "party").orderBy("house_size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (grid.unionByName(events)
            .groupBy("contest_id", "party", "house_size").agg(F.sum("gained").alias("gained"))
            .withColumn("seats", F.sum("gained").over(running).cast("long"))
            .select("contest_id", F.col("house_size").cast("int").alias("house_size"), "party", "seats")
            .union(others))


def threshold_sensitivity(totals: DataFrame, contests: DataFrame,
                          thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Party seats recomputed under alternative thresholds (the contest's own method and seats)."""
    params = contests.select("contest_id", "total_seats", "seat_method", "first_divisor")
    units = (totals.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
             .filter(reaches_threshold())
             .join(params, "contest_id"))
    seated = apportion(units, by=["contest_id", "threshold"], unit="party", method="seat_method",
                       first_divisor="first_divisor")
    return seated.select("contest_id", "threshold", "party", "seats")


def strongholds(precinct_results: DataFrame, k: int = 5) -> DataFrame:
    """Each party's k precincts of highest vote share in its contest.

    Ordered by share, then votes (both descending), then precinct id; precincts
    without votes are left out.  The rank filter lets Spark keep the k best
    rows per party in every task before the shuffle, so a contest holding most
    precincts never sends them all to one task.
    """
    w = Window.partitionBy("contest_id", "party").orderBy(
        F.col("vote_share").desc(), F.col("votes").desc(), F.col("precinct_id").asc())
    return (precinct_results.filter(F.col("vote_share").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("contest_id", "party", F.col("rank").cast("int").alias("rank"), "precinct_id",
                    "votes", "vote_share"))
