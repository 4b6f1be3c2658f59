"""How firmly parties hold their seats, measured by redrawing a contest's precincts.

Each of many redrawn results takes as many precincts as the contest has, with
replacement. A contest's precincts are split into blocks, so that none has to fit
into one task: every block works out for itself how many draws fall to each block, from
the same seed, and then shares its own draws out among its precincts.

A few precincts give thousands of redrawn results, so the tasks are planned by the
number of contests and not by the size of their input.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.partitions import spread
from seatwise.operators.allocation import party_seats, party_totals, reaches_threshold
from seatwise.operators.apportionment import apportion
from seatwise.session import cut_lineage

REDRAWS = 1000            # a chance of one half is then off by 0.016 on average
BLOCK_PRECINCTS = 1000
TASK_CONTESTS = 25        # contests whose redrawn results one task handles


def _redraw(key: tuple, votes: pd.DataFrame, blocks: pd.DataFrame, redraws: int) -> pd.DataFrame:
    """The votes that a block of precincts adds to each redrawn result, per party."""
    contest, block = key
    sizes = dict(zip(blocks["blocks"].iloc[0], blocks["sizes"].iloc[0]))
    order, seed = sorted(sizes), crc32(contest.encode())
    precincts = sum(sizes.values())
    shares = np.array([sizes[b] for b in order]) / precincts
    falls = np.random.default_rng(seed).multinomial(precincts, shares, size=redraws)[:, order.index(block)]
    table = votes.pivot(index="precinct_id", columns="party", values="votes").fillna(0)
    held = len(table)
    drawn = np.random.default_rng([seed, int(block)]).multinomial(falls, np.full(held, 1 / held))
    sums = drawn @ table.to_numpy(np.int64)
    return pd.DataFrame({"contest_id": contest, "redraw": np.repeat(np.arange(redraws), sums.shape[1]),
                         "party": np.tile(table.columns.to_numpy(), redraws), "votes": sums.ravel()})


def redrawn_results(precinct_votes: DataFrame, redraws: int = REDRAWS, block_precincts: int = BLOCK_PRECINCTS) -> DataFrame:
    """Party votes of ``redraws`` results made of randomly drawn precincts of each contest.

    ``precinct_votes`` has one row per contest_id, precinct_id and party. Equal results
    are returned once. Columns: contest_id, result (an id), times (how often it was drawn), party, votes.
    """
    key = ["contest_id", "block"]
    counts = (precinct_votes.select("contest_id", "precinct_id").distinct().groupBy("contest_id")
              .agg(F.ceil(F.count("*") / block_precincts).alias("blocks")))
    placed = precinct_votes.join(counts, "contest_id").select(
        "contest_id", F.pmod(F.xxhash64("precinct_id"), "blocks").alias("block"), "precinct_id", "party", "votes")
    sizes = cut_lineage(placed.groupBy(*key).agg(F.count_distinct("precinct_id").alias("size")))
    planned = {"rows": sizes.count(), "task_rows": TASK_CONTESTS}
    listed = sizes.groupBy("contest_id").agg(F.collect_list(F.struct("block", "size")).alias("all"))
    blocks = listed.select(F.col("contest_id").alias("contest"), F.explode("all.block").alias("part"),
                           F.col("all.block").alias("blocks"), F.col("all.size").alias("sizes"))
    parts = spread(placed, *key, **planned).groupBy(*key).cogroup(
        spread(blocks, "contest", "part", **planned).groupBy("contest", "part")).applyInPandas(
        lambda k, votes, sizes: _redraw(k, votes, sizes, redraws),
        "contest_id string, redraw long, party string, votes long")
    whole = (spread(parts, "contest_id", **planned).groupBy("contest_id", "redraw", "party").agg(F.sum("votes").alias("votes"))
             .groupBy("contest_id", "redraw").agg(F.sort_array(F.collect_list(F.struct("party", "votes"))).alias("r")))
    return (whole.groupBy("contest_id", "r").agg(F.count("*").alias("times"), F.min("redraw").alias("result"))
            .select("contest_id", "result", "times", F.inline("r")))


def seat_uncertainty(precinct_votes: DataFrame, results: DataFrame, contests: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Each party's seats and the chances of fewer, as many, more and any seats in a redrawn result.

    ``precinct_votes`` has the final votes per contest, precinct and party, ``results`` the
    vote table. The contest's threshold and method apply to every redrawn result; parties below the
    threshold have no seats.
    """
    one = ["contest_id", "result"]
    drawn = redrawn_results(precinct_votes.join(contests, "contest_id", "left_semi"), redraws)
    share = F.try_divide(F.col("votes").cast("double"), F.sum("votes").over(Window.partitionBy(*one)))
    rules = contests.select("contest_id", "threshold", "total_seats", "seat_method", "first_divisor")
    qualified = drawn.withColumn("vote_share", share).join(rules, "contest_id").where(reaches_threshold())
    new = apportion(qualified, by=one, method="seat_method", first_divisor="first_divisor").select(
        "contest_id", "party", "times", F.col("seats").alias("new"))
    new = new.groupBy("contest_id", "party", "new").agg(F.sum("times").alias("times"))
    held = party_seats(results, contests).select("contest_id", "party", "seats")
    now = (party_totals(results).join(contests, "contest_id", "left_semi").join(held, ["contest_id", "party"], "left")
           .select("contest_id", "party", "votes", F.coalesce("seats", F.lit(0)).cast("long").alias("seats")))
    times = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("times"))), F.lit(0))
    seated, more, same = F.col("new") > 0, F.col("new") > F.col("seats"), F.col("new") == F.col("seats")
    tally = (now.join(new, ["contest_id", "party"], "left").groupBy("contest_id", "party", "votes", "seats")
             .agg(times(F.lit(True)).alias("qualified"), times(more).alias("more"), times(same).alias("same"),
                  times(seated).alias("seated")))
    # Results in which a party fails the threshold have no row for it and count as no seats.
    failed = F.lit(redraws) - F.col("qualified")
    same = F.col("same") + F.when(F.col("seats") == 0, failed).otherwise(0)
    return tally.select("contest_id", "party", "votes", "seats",
                        ((F.lit(redraws) - same - F.col("more")) / redraws).alias("p_fewer"),
                        (same / redraws).alias("p_same"), (F.col("more") / redraws).alias("p_more"),
                        (F.col("seated") / redraws).alias("p_seat"))
