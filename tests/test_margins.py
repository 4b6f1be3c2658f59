"""Seat change margins against a brute-force search over re-apportionments."""

from __future__ import annotations

import math
import random

import pytest

from seatwise.operators.apportionment import seat_margins
from seatwise.plans import seats

UNIT_SCHEMA = ("contest_id string, party string, votes long, total_seats int, seat_method string, "
               "first_divisor double")


def _divisor(method, k, first):
    if k == 1 and first is not None:
        return first
    return {"sainte_lague": k - 0.5, "dhondt": float(k),
            "huntington_hill": math.sqrt(k * (k - 1.0)), "adams": k - 1.0}[method]


def award(votes: dict[str, int], n: int, method: str, first=None) -> dict[str, int]:
    """Seats per party: the n best quotients votes / d(k), ties to the first name, then smaller k."""
    rows = []
    for party, v in votes.items():
        for k in range(1, n + 1):
            d = _divisor(method, k, first)
            if d == 0:
                q = math.inf if v > 0 else None
            else:
                q = float(v) / d
            rows.append((q is None, -(q or 0.0), party, k))
    rows.sort()
    won = {p: 0 for p in votes}
    for _, _, party, _ in rows[:n]:
        if votes[party] > 0:
            won[party] += 1
    return won


def _smallest(ok, lo: int, hi: int):
    """Smallest t in [lo, hi] with ok(t), for ok monotone; None if there is none."""
    if not ok(hi):
        return None
    while lo < hi:
        mid = (lo + hi) // 2
        if ok(mid):
            hi = mid
        else:
            lo = mid + 1
    return lo


def brute_margins(votes, n, method, first):
    base = award(votes, n, method, first)
    limit = (sum(votes.values()) + 10) * (n + 2) * 4
    out = {}
    for p, v in votes.items():
        s = base[p]

        def with_votes(t, p=p):
            return award({**votes, p: t}, n, method, first)[p]

        gain = None
        if s < n:
            t = _smallest(lambda t: with_votes(t) > s, v + 1, v + limit)
            gain = None if t is None else t - v
        spare = None
        if s >= 1:
            t = _smallest(lambda t: with_votes(t) >= s, 1, v)
            spare = v - t
        out[p] = (s, gain, spare)
    return out


def _random_cases(seed: int, count: int):
    rng = random.Random(seed)
    methods = ["sainte_lague", "dhondt", "huntington_hill", "adams"]
    cases = {}
    for i in range(count):
        parties = rng.randint(1, 5)
        votes = {"ABCDE"[j]: rng.choice([0, rng.randint(0, 12), rng.randint(0, 60)])
                 for j in range(parties)}
        cases[f"c{i:03d}"] = (votes, rng.randint(0, 7), rng.choice(methods), rng.choice([None, 0.7]))
    # Odd rows: no votes at all, one party, no seats, an exact tie, more parties than seats.
    cases["zero"] = ({"A": 0, "B": 0}, 3, "sainte_lague", None)
    cases["single"] = ({"A": 40}, 4, "dhondt", None)
    cases["no_seats"] = ({"A": 5, "B": 7}, 0, "sainte_lague", None)
    cases["tie"] = ({"A": 30, "B": 10, "C": 60}, 5, "sainte_lague", None)
    cases["adams_few"] = ({"A": 9, "B": 3, "C": 1}, 2, "adams", None)
    return cases


def _margins(spark, cases):
    rows = [(cid, p, v, n, m, f) for cid, (votes, n, m, f) in cases.items() for p, v in votes.items()]
    units = spark.createDataFrame(rows, UNIT_SCHEMA)
    df = seat_margins(units, method="seat_method", first_divisor="first_divisor")
    return {(r.contest_id, r.party): r for r in df.collect()}


def test_margins_equal_brute_force(spark):
    cases = _random_cases(7, 300)
    got = _margins(spark, cases)
    assert len(got) == sum(len(v) for v, *_ in cases.values())
    for cid, (votes, n, method, first) in cases.items():
        for p, (s, gain, spare) in brute_margins(votes, n, method, first).items():
            r = got[(cid, p)]
            assert (r.seats, r.votes_to_gain, r.votes_spare) == (s, gain, spare), (cid, p, votes, n, method, first)


def test_margin_rivals_change_seats(spark):
    """Gaining the margin takes a seat from the named rival; losing one vote beyond
    the spare gives the rival a seat.  Either may move more than one seat at once."""
    cases = _random_cases(11, 120)
    got = _margins(spark, cases)
    for cid, (votes, n, method, first) in cases.items():
        base = award(votes, n, method, first)
        for p in votes:
            r = got[(cid, p)]
            if r.votes_to_gain is not None and r.gain_from is not None:
                after = award({**votes, p: votes[p] + r.votes_to_gain}, n, method, first)
                assert after[p] > base[p] and after[r.gain_from] < base[r.gain_from]
            if r.votes_spare is not None and r.lose_to is not None:
                after = award({**votes, p: votes[p] - r.votes_spare - 1}, n, method, first)
                assert after[p] < base[p] and after[r.lose_to] > base[r.lose_to]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_seat_change_margins_on_tables(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    units = seats._qualified_units(spark, base).collect()
    by_contest = {}
    for u in units:
        by_contest.setdefault(u.contest_id, (u.total_seats, u.seat_method, u.first_divisor, {}))[3][u.party] = u.votes
    got = {(r.contest_id, r.party): r for r in seats.seat_change_margins(spark, base).collect()}
    assert len(got) == len(units)
    for cid, (n, method, first, votes) in by_contest.items():
        for p, (s, gain, spare) in brute_margins(votes, n, method, first).items():
            r = got[(cid, p)]
            assert (r.seats, r.votes_to_gain, r.votes_spare) == (s, gain, spare), (cid, p)
