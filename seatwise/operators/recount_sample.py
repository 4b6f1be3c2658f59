"""How many randomly drawn recount ballots confirm the margins behind a contest's seats.

Every margin is a claim that some weighted sum of votes is positive. Ballots are
drawn in a random but fixed order, and each multiplies a bet on the claim by
1 + r x, x being the ballot's score. If the claim were wrong, the average bet would
reach 20 with a chance of at most 1 in 20, so reaching it confirms the claim.

The running product is a scan over all ballots of a contest. Ballots are cut into
blocks along their order; a first pass sums up each block, a second one
starts every block where the blocks before it end. No task holds more than a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import divisor
from seatwise.operators.allocation import party_seats, party_totals, reaches_threshold
from seatwise.session import cut_lineage

RATES = np.array([0.1, 0.03, 0.01, 0.003])  # shares of the bet put on each ballot
CONFIRMED = 20.0                            # 1 / risk
BLOCK_BALLOTS = 20_000
CLAIM = "contest_id string, party string, rival string, up double, down double, share double, sign double"
BLOCK_SCHEMA = (f"{CLAIM}, block long, drawn long, own long, other long, every long, "
                "log0 double, log1 double, log2 double, log3 double")
LOGS = ["log0", "log1", "log2", "log3"]


def seat_claims(results: DataFrame, contests: DataFrame) -> DataFrame:
    """The claims behind each contest's party seats, given its vote table.

    A ballot's score is sign x (party's votes x up / down - rival's votes - share x all votes).
    Each party with a seat is set against every other qualified party for its last
    seat (``up`` and ``down`` are divisors), and each party against a threshold above 0 (no rival).
    """
    params = contests.select("contest_id", "threshold", "seat_method", "first_divisor")
    seated = party_seats(results, contests).select("contest_id", "party", "seats").join(params, "contest_id")
    d = lambda k: divisor("seat_method", k, "first_divisor")
    winners = seated.where("seats > 0").select("contest_id", "party", d(F.col("seats")).alias("down"))
    rivals = seated.select("contest_id", F.col("party").alias("rival"), d(F.col("seats") + 1).alias("up"))
    zero, one = F.lit(0.0), F.lit(1.0)
    last_seats = (winners.join(rivals, "contest_id").where("party != rival and up != 0 and down != 0")
                  .select("contest_id", "party", "rival", "up", "down", zero.alias("share"), one.alias("sign")))
    thresholds = party_totals(results).join(params, "contest_id").where("threshold > 0").select(
        "contest_id", "party", F.lit(None).cast("string").alias("rival"), one.alias("up"), one.alias("down"),
        F.col("threshold").alias("share"), F.when(reaches_threshold(), one).otherwise(-one).alias("sign"))
    return last_seats.union(thresholds)


def drawn_votes(ballots: DataFrame, results: DataFrame) -> DataFrame:
    """Each ballot's counted votes with the ballot's block and its place there, in the order of drawing.

    The order is that of the SHA-256 of ``ballot_id``, whose leading digits
    spread a contest's ballots evenly over its blocks. A ballot without counted votes has
    one row without a party. Votes count if the contest reported their party and position.
    """
    sizes = ballots.groupBy("contest_id").agg(F.ceil(F.count("*") / BLOCK_BALLOTS).alias("blocks"))
    lead = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    placed = (ballots.withColumn("digest", F.sha2(F.col("ballot_id").cast("string").cast("binary"), 256))
              .join(sizes, "contest_id").withColumn("block", F.shiftright(lead * F.col("blocks"), 32)))
    order = Window.partitionBy("contest_id", "block").orderBy("digest")
    valid = F.when(F.size("votes").between(1, 5), F.col("votes"))
    lines = results.select("contest_id", "party", "list_position", F.lit(True).alias("known")).distinct()
    return (placed.withColumn("place", F.row_number().over(order))
            .select("contest_id", "block", "place", F.explode_outer(valid).alias("v"))
            .select("contest_id", "block", "place", "v.party", "v.list_position")
            .join(lines, ["contest_id", "party", "list_position"], "left")
            .select("contest_id", "block", "place", F.when(F.col("known"), F.col("party")).alias("party")))


def _scores(votes: pd.DataFrame, claims: pd.DataFrame):
    """Yield each claim with its party's, its rival's and all votes per ballot, and the ballots' scores."""
    drawn = int(votes["place"].max())
    counted = votes.dropna(subset=["party"])
    by_party = {party: np.bincount(places - 1, minlength=drawn)
                for party, places in counted.groupby("party")["place"]}
    none = np.zeros(drawn, np.int64)
    every = sum(by_party.values(), none)
    for claim in claims.itertuples(index=False):
        own, other = by_party.get(claim.party, none), by_party.get(claim.rival, none)
        yield claim, own, other, every, claim.sign * (own * claim.up / claim.down - other - claim.share * every)


def _sum_block(key: tuple, votes: pd.DataFrame, claims: pd.DataFrame) -> pd.DataFrame:
    """Each claim's votes in a block and the logarithms of its bets' growth there."""
    rows = [] if votes.empty else [
        (*claim[:7], key[1], len(x), own.sum(), other.sum(), every.sum(), *(np.log1p(r * x).sum() for r in RATES))
        for claim, own, other, every, x in _scores(votes, claims)]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])


def _first_confirmed(key: tuple, votes: pd.DataFrame, claims: pd.DataFrame) -> pd.DataFrame:
    """The ballot of a block at which each claim is first confirmed, counted from the contest's first ballot."""
    rows = []
    for claim, _, _, _, x in _scores(votes, claims) if len(votes) else ():
        with np.errstate(over="ignore"):
            bets = sum(np.exp(start + np.cumsum(np.log1p(r * x)))
                       for r, start in zip(RATES, (claim.log0, claim.log1, claim.log2, claim.log3)))
        reached = np.flatnonzero(bets / len(RATES) >= CONFIRMED)
        rows.append((key[0], claim.party, claim.rival, claim.ballots, claim.leads,
                     claim.before + reached[0] + 1 if len(reached) else None))
    found = pd.DataFrame(rows, columns=["contest_id", "party", "rival", "ballots", "leads", "needed"])
    return found.astype({"needed": "Int64"})


def recount_sample(ballots: DataFrame, results: DataFrame, contests: DataFrame) -> DataFrame:
    """Ballots needed to confirm each claim behind the party seats of contests with recount ballots.

    ``ballots`` has ballot_id, contest_id and the array ``votes`` of (party,
    list_position); ``results`` is the reported vote table. Invalid ballots are drawn without
    votes. A claim that no sample confirms needs all ballots if they bear it out, and is
    NULL otherwise.
    """
    votes = cut_lineage(drawn_votes(ballots, results))
    block = ["contest_id", "block"]
    held = votes.select("contest_id", F.col("block").alias("part")).distinct()
    claims = seat_claims(results, contests).join(held, "contest_id")
    sums = cut_lineage(votes.groupBy(*block).cogroup(claims.groupBy("contest_id", "part"))
                       .applyInPandas(_sum_block, BLOCK_SCHEMA))
    claim = Window.partitionBy("contest_id", "party", "rival")
    earlier = claim.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(claim)
    lead = F.col("sign") * (total("own") * F.col("up") / F.col("down") - total("other") - F.col("share") * total("every"))
    starts = sums.withColumns({
        "ballots": total("drawn"), "leads": lead > 0,
        "before": F.coalesce(F.sum("drawn").over(earlier), F.lit(0)),
        **{c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0)) for c in LOGS}})
    found = votes.groupBy(*block).cogroup(starts.groupBy(*block)).applyInPandas(
        _first_confirmed, "contest_id string, party string, rival string, ballots long, leads boolean, needed long")
    return (found.groupBy("contest_id", "party", "rival", "ballots", "leads").agg(F.min("needed").alias("needed"))
            .select("contest_id", "party", "rival", "ballots",
                    F.coalesce("needed", F.when(F.col("leads"), F.col("ballots"))).alias("ballots_needed")))
