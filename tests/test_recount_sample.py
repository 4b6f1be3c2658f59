"""Ballots needed to confirm a claim, against bets placed ballot by ballot."""

import hashlib
import math

import pytest

from seatwise.operators import recount_sample as rs
from seatwise.operators.allocation import party_seats
from seatwise.plans.seats import vote_table

DIVISORS = {"sainte_lague": lambda k: k - 0.5, "dhondt": lambda k: k, "adams": lambda k: k - 1,
            "huntington_hill": lambda k: math.sqrt(k * (k - 1))}


def placed_bets(ballots, results, contests, seats):
    """(contest, party, rival, ballots, ballots needed) by following every bet in the order of drawing."""
    found = []
    for c in contests:
        own = sorted((b for b in ballots if b.contest_id == c.contest_id),
                     key=lambda b: hashlib.sha256(str(b.ballot_id).encode()).hexdigest())
        lines = {(r.party, r.list_position) for r in results if r.contest_id == c.contest_id}
        votes = [[v.party for v in b.votes if (v.party, v.list_position) in lines] if b.votes and len(b.votes) < 6 else []
                 for b in own]
        won = {r.party: r.seats for r in seats if r.contest_id == c.contest_id}
        d = lambda k: c.first_divisor if k == 1 and c.first_divisor is not None else DIVISORS[c.seat_method](k)
        claims = {(p, q): lambda b, p=p, q=q: b.count(p) * d(won[q] + 1) / d(won[p]) - b.count(q)
                  for p in won for q in won if p != q and won[p] and d(won[p]) and d(won[q] + 1)}
        if c.threshold > 0:
            claims |= {(p, None): lambda b, p=p: (b.count(p) - c.threshold * len(b)) * (1 if p in won else -1)
                       for p in {p for p, _ in lines}}
        for (party, rival), score in claims.items() if own else ():
            bets, total, needed = [1.0] * 4, 0.0, None
            for drawn, ballot in enumerate(votes, 1):
                x = score(ballot)
                total += x
                bets = [b * (1 + r * x) for b, r in zip(bets, (0.1, 0.03, 0.01, 0.003))]
                if needed is None and sum(bets) / 4 >= 20:
                    needed = drawn
            found.append((c.contest_id, party, rival, len(own), needed or (len(own) if total > 1e-9 else None)))
    return found


@pytest.mark.parametrize("scale,block", [("sf0.01", 20_000), ("odd", 700)])
def test_claims_are_confirmed_at_the_same_ballot(spark, data_root, monkeypatch, scale, block):
    """Blocks of 700 ballots split every contest, whose bets then run on from block to block."""
    monkeypatch.setattr(rs, "BLOCK_BALLOTS", block)
    base = f"{data_root}/{scale}"
    ballots, contests = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("recount_ballots", "contests"))
    results = vote_table(spark, base)
    want = placed_bets(ballots.collect(), results.collect(), contests.collect(), party_seats(results, contests).collect())
    got = [tuple(r) for r in rs.recount_sample(ballots, results, contests).collect()]
    assert len(want) > 20 and sorted(got, key=str) == sorted(want, key=str)


def test_a_wrong_claim_is_never_confirmed(spark):
    """Made-up contest whose ballots contradict its report, with an empty and an over-voted ballot."""
    results = spark.createDataFrame([("C", "A", 0, 60), ("C", "B", 0, 40)],
                                    "contest_id string, party string, list_position int, votes long")
    contests = spark.createDataFrame([("C", 0.0, 1, "dhondt", None)],
                                     "contest_id string, threshold double, total_seats int, seat_method string, first_divisor double")
    votes = [[("B", 0)]] * 50 + [[("A", 0)]] * 10 + [None, [("A", 0)] * 6]
    ballots = spark.createDataFrame([(i, "C", v) for i, v in enumerate(votes)],
                                    "ballot_id long, contest_id string, votes array<struct<party: string, list_position: int>>")
    assert [tuple(r) for r in rs.recount_sample(ballots, results, contests).collect()] == [("C", "A", "B", 62, None)]
    assert rs.recount_sample(ballots.limit(0), results, contests).count() == 0
