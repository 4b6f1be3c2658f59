"""How parties' voters moved between two elections, estimated from district results.

A party's voters are assumed to move alike everywhere: of every hundred voters
of x, the same number turn to y in each district. The shares that explain the
districts' later results best follow by least squares. They depend on the
districts only through sums of products of party shares, so Spark adds those up
and a solver sees one small matrix per pair of elections.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLOW_SCHEMA = "election_from string, election_to string, party_from string, party_to string, share double"
PAIR = ("election_from", "election_to")


def nearest_shares(rows: np.ndarray) -> np.ndarray:
    """The rows of shares (none negative, sum 1) closest to ``rows``."""
    ordered = -np.sort(-rows, axis=1)
    excess = (np.cumsum(ordered, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    last = (ordered > excess).sum(axis=1) - 1
    return np.maximum(rows - excess[np.arange(len(rows)), last, None], 0)


def solve_flow(before: np.ndarray, across: np.ndarray, after: float, tolerance: float = 1e-3,
               most_steps: int = 200_000) -> np.ndarray:
    """Rows of shares t that minimise the squared error of ``r t`` as an estimate of ``s`` over all districts.

    ``before`` sums the products r'r, ``across`` r's, ``after`` the squares of
    s. Projected gradient steps with momentum, which starts afresh when it
    leads uphill. The gradient also bounds how far the error lies above its
    minimum; the search ends when that is ``tolerance`` of the minimum, or a ten-millionth.
    """
    step = 1 / max(np.linalg.eigvalsh(before)[-1], 1e-300)
    flow = ahead = np.full(across.shape, 1 / across.shape[1])
    momentum = 1.0
    for turn in range(most_steps):
        moved = nearest_shares(ahead - step * (before @ ahead - across))
        if ((ahead - moved) * (moved - flow)).sum() > 0:
            momentum, ahead = 1.0, flow
            continue
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - flow)
        flow, momentum = moved, following
        if turn % 20 == 0:
            slope = 2 * (before @ flow - across)
            error = (flow * (before @ flow - 2 * across)).sum() + after
            above = (slope * flow).sum() - slope.min(axis=1).sum()
            if above <= max(1e-7, tolerance * (error - above)):
                break
    return flow


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    parties = [sorted(sums.loc[sums["kind"] == kind, "x"].unique()) for kind in ("before", "after")]
    place = [{p: i for i, p in enumerate(side)} for side in parties]
    before, across = np.zeros([len(parties[0])] * 2), np.zeros([len(side) for side in parties])
    for matrix, kind, columns in ((before, "before", place[0]), (across, "across", place[1])):
        part = sums[sums["kind"] == kind]
        matrix[part["x"].map(place[0]), part["y"].map(columns)] = part["total"]
    flow = solve_flow(before, across, float(sums.loc[sums["kind"] == "after", "total"].sum()))
    first = sums.iloc[0]
    return pd.DataFrame({"election_from": first["election_from"], "election_to": first["election_to"],
                         "party_from": np.repeat(parties[0], len(parties[1])),
                         "party_to": np.tile(parties[1], len(parties[0])), "share": flow.ravel()})


def voter_flow(totals: DataFrame, contests: DataFrame, districts: DataFrame) -> DataFrame:
    """The share of each party's voters that turned to each party at the next election.

    ``totals`` has votes per contest and party; contests of one district_code
    form a district. Elections follow each other by their first election day.
    Uses the districts with votes in both elections, which all weigh the
    same, and the parties with votes there. Two elections without a common district
    give no rows.
    """
    elections = contests.groupBy("election_id").agg(F.min("election_day").alias("day"))
    following = F.lead("election_id").over(Window.orderBy("day", "election_id"))   # one row per election
    pairs = elections.select(F.col("election_id").alias("election_from"), following.alias("election_to")).dropna()
    held = ["district_code", "election_id"]
    votes = (totals.where("votes > 0").join(contests.select("contest_id", "election_id"), "contest_id")
             .join(districts.dropna(subset=["district_code"]), "contest_id")
             .groupBy(*held, "party").agg(F.sum("votes").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy(*held))
    results = (votes.withColumn("share", share).groupBy(*held)
               .agg(F.collect_list(F.struct("party", "share")).alias("shares")))
    both = (results.withColumnsRenamed({"election_id": "election_from", "shares": "earlier"})
            .join(pairs, "election_from")
            .join(results.withColumnsRenamed({"election_id": "election_to", "shares": "later"}),
                  ["district_code", "election_to"]))

    def products(kind: str, left: str, right) -> F.Column:
        return F.flatten(F.transform(left, lambda a: F.transform(right(a), lambda b: F.struct(
            F.lit(kind).alias("kind"), a["party"].alias("x"), b["party"].alias("y"),
            (a["share"] * b["share"]).alias("product")))))

    terms = F.concat(products("before", "earlier", lambda a: F.col("earlier")),
                     products("across", "earlier", lambda a: F.col("later")), products("after", "later", F.array))
    return (both.select(*PAIR, F.explode(terms).alias("term"))
            .groupBy(*PAIR, "term.kind", "term.x", "term.y").agg(F.sum("term.product").alias("total"))
            .groupBy(*PAIR).applyInPandas(_solve, FLOW_SCHEMA))
