"""Types of voters by how they spread their votes over the parties: k-means for all contests at once.

A ballot has few votes, so many voters spread them alike; equal ones are merged
into one weighted point. Points are dealt into parts of bounded size. Every
round, each part assigns its points to the contest's nearest centres and hands on
sums only, so no contest is gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import cut_lineage

PART_POINTS = 20_000     # points of one contest that one task handles at a time
SEED_POINTS = 5_000      # most common points of each contest, from which the first centres are chosen
SEED_STARTS = 20
MOST_ROUNDS = 100
SETTLED = 0.001          # share of a contest's voters by which its types may still grow or shrink at the end
CENTRES = "contest_id string, type int, centre array<double>, held long, unsettled double"
SUMS = "contest_id string, type int, sums array<double>, voters long, apart double, farthest array<double>"


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def first_centres(points: np.ndarray, weights: np.ndarray, types: int, seed: int = 1) -> np.ndarray:
    """Centres of the best of several k-means runs over weighted points, each started from points far apart."""
    rng, best = np.random.default_rng(seed), (np.inf, points[:1])
    for _ in range(SEED_STARTS):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < types:
            apart = weights * squared_distances(points, centres).min(1)
            apart[apart < 1e-12 * weights] = 0
            centres = np.vstack([centres, points[rng.choice(len(points), p=apart / apart.sum())]])
        for _ in range(MOST_ROUNDS):
            distances = squared_distances(points, centres)
            own = distances.argmin(1)
            held = np.bincount(own, weights, types)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, points * weights[:, None])
            moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-300)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        best = min(best, (weights @ squared_distances(points, centres).min(1), centres), key=lambda found: found[0])
    return best[1]


def _seed(types: int):
    def seed(points: pd.DataFrame) -> pd.DataFrame:
        shares = np.stack(points["shares"].to_numpy())
        centres = first_centres(shares, points["voters"].to_numpy(float), min(types, len(shares)))
        return pd.DataFrame({"contest_id": points["contest_id"].iloc[0], "type": np.arange(len(centres)),
                             "centre": list(centres), "held": 0, "unsettled": 1.0})
    return seed


def _assign(points: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Sums over the points of one part by type, and per type its point farthest from any centre."""
    if points.empty or centres.empty:
        return pd.DataFrame({"contest_id": [], "type": [], "sums": [], "voters": [], "apart": [], "farthest": []})
    shares, voters = np.stack(points["shares"].to_numpy()), points["voters"].to_numpy()
    centres = centres.sort_values("type")
    distances = squared_distances(shares, np.stack(centres["centre"].to_numpy()))
    own, rows = distances.argmin(1), []
    apart = distances.min(1)
    for place, kind in enumerate(centres["type"]):
        members = np.flatnonzero(own == place)
        if len(members):
            far = members[apart[members].argmax()]
            rows.append((points["contest_id"].iloc[0], kind, voters[members] @ shares[members], voters[members].sum(),
                         apart[far], shares[far]))
    return pd.DataFrame(rows, columns=["contest_id", "type", "sums", "voters", "apart", "farthest"])


def _move(parts: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """New centres of one contest; a type without voters moves to the point farthest from its centre."""
    contest, rows = centres["contest_id"].iloc[0], []
    far = iter(parts.sort_values("apart", ascending=False)["farthest"])
    groups = dict(list(parts.groupby("type")))
    changed = 0
    for kind, held in zip(centres["type"], centres["held"]):
        if kind in groups:
            voters = int(groups[kind]["voters"].sum())
            rows.append((contest, kind, np.stack(groups[kind]["sums"].to_numpy()).sum(0) / voters, voters))
        else:
            voters = 0
            rows.append((contest, kind, next(far), 0))
        changed += abs(voters - held)
    moved = pd.DataFrame(rows, columns=["contest_id", "type", "centre", "held"])
    moved["unsettled"] = changed / max(1, moved["held"].sum()) + (moved["held"] == 0).any()
    return moved


def voter_points(matrix: DataFrame, parties: DataFrame) -> DataFrame:
    """Distinct ways to spread votes: (contest_id, shares, voters), shares in the order of the contest's parties."""
    spread = (matrix.groupBy("contest_id", "voter_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("party", "votes"))).alias("given"),
                   F.sum("votes").alias("all")))
    spread = (spread.select("contest_id", F.array_sort(F.transform(F.map_entries("given"), lambda g: F.struct(
        g["key"].alias("party"), (g["value"] / F.col("all")).alias("share")))).alias("spread"))
        .groupBy("contest_id", "spread").agg(F.count("*").alias("voters")))
    names = parties.groupBy("contest_id").agg(F.array_sort(F.collect_set("party")).alias("parties"))
    given = F.map_from_entries("spread")
    return spread.join(names, "contest_id").select(
        "contest_id", F.transform("parties", lambda p: F.coalesce(F.try_element_at(given, p), F.lit(0.0))).alias("shares"),
        "voters")


def voter_types(matrix: DataFrame, parties: DataFrame, types: int = 5) -> DataFrame:
    """Each contest's voters in ``types`` groups of similar ballots: (contest_id, voter_type, party, voters, mean_share).

    ``matrix`` has each voter's votes per party, ``parties`` the parties that
    stand in each contest. Types are numbered by size, and ``mean_share`` is a
    party's average share of their votes. A contest with fewer different
    ballots has as many types, and one without voters none.
    """
    points = cut_lineage(voter_points(matrix, parties))
    place = F.xxhash64("shares")
    parts = points.groupBy("contest_id").agg(F.ceil(F.count("*") / PART_POINTS).cast("int").alias("parts"))
    points = cut_lineage(points.join(parts, "contest_id").withColumn("part", F.pmod(place, F.col("parts")).cast("int")))
    heaviest = Window.partitionBy("contest_id").orderBy(F.desc("voters"), place)
    centres = cut_lineage(points.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= SEED_POINTS)
                          .groupBy("contest_id").applyInPandas(_seed(types), CENTRES))
    for _ in range(MOST_ROUNDS):
        meet = centres.join(parts, "contest_id").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        sums = points.groupBy("contest_id", "part").cogroup(meet.groupBy("contest_id", "part")).applyInPandas(_assign, SUMS)
        centres = cut_lineage(sums.groupBy("contest_id").cogroup(centres.groupBy("contest_id")).applyInPandas(_move, CENTRES))
        if centres.where(F.col("unsettled") > SETTLED).isEmpty():
            break
    names = parties.groupBy("contest_id").agg(F.array_sort(F.collect_set("party")).alias("party"))
    by_size = F.row_number().over(Window.partitionBy("contest_id").orderBy(F.desc("held"), "type")).cast("int")
    return (centres.join(names, "contest_id").withColumn("voter_type", by_size)
            .select("contest_id", "voter_type", F.col("held").alias("voters"),
                    F.explode(F.arrays_zip("party", F.col("centre").alias("mean_share"))).alias("p"))
            .select("contest_id", "voter_type", "p.party", "voters", "p.mean_share"))
