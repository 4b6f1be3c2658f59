"""Chances of keeping seats against all possible draws of a contest's precincts."""

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise.operators.seat_uncertainty import redrawn_results, seat_uncertainty

CONTEST_SCHEMA = "contest_id string, threshold double, total_seats int, seat_method string, first_divisor double"
# Invented precinct votes: a close race, one precinct only, and a party near the threshold.
PRECINCTS = {"close": [{"A": 50, "B": 40, "C": 9}, {"A": 30, "B": 45}, {"A": 20, "B": 22, "C": 1}, {"A": 10, "B": 3, "C": 12}],
             "single": [{"A": 5, "B": 4}], "empty": [{"A": 0}, {"A": 0}]}
RULES = {"close": (0.08, 5), "single": (0.05, 3), "empty": (0.05, 2)}


def seats(votes, threshold, total):
    """Seats by D'Hondt among the parties that reach the threshold."""
    held = {p: v for p, v in votes.items() if v and v >= threshold * sum(votes.values())}
    best = sorted(((-v / k, p) for p, v in held.items() for k in range(1, total + 1)))[:total]
    return Counter(p for _, p in best)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(c, f"{c}-{i}", p, v) for c, precincts in PRECINCTS.items() for i, votes in enumerate(precincts)
            for p, v in votes.items()]
    votes = spark.createDataFrame(rows, "contest_id string, precinct_id string, party string, votes long")
    contests = spark.createDataFrame([(c, *RULES[c], "dhondt", None) for c in RULES], CONTEST_SCHEMA)
    return votes, contests


def test_chances_are_close_to_the_exact_ones(spark, tables):
    votes, contests = tables
    found = {(r.contest_id, r.party): r for r in
             seat_uncertainty(votes, votes.groupBy("contest_id", "party").agg(F.sum("votes").alias("votes")), contests).collect()}
    exact = defaultdict(Counter)
    for contest, precincts in PRECINCTS.items():
        parties = {p for votes in precincts for p in votes}
        now = seats({p: sum(v.get(p, 0) for v in precincts) for p in parties}, *RULES[contest])
        for drawn in itertools.product(precincts, repeat=len(precincts)):
            new = seats({p: sum(v.get(p, 0) for v in drawn) for p in parties}, *RULES[contest])
            for p in parties:
                change = "p_fewer" if new[p] < now[p] else "p_more" if new[p] > now[p] else "p_same"
                exact[contest, p].update({change: 1 / len(precincts) ** len(precincts)})
                exact[contest, p]["p_seat"] += (new[p] > 0) / len(precincts) ** len(precincts)
                assert found[contest, p].seats == now[p]
    assert found.keys() == exact.keys()
    for key, row in found.items():
        assert row.p_fewer + row.p_same + row.p_more == pytest.approx(1)
        for chance in ("p_fewer", "p_same", "p_more", "p_seat"):
            assert getattr(row, chance) == pytest.approx(exact[key][chance], abs=0.08), (key, chance)
    assert found["single", "A"].p_same == 1


def test_blocks_of_precincts_draw_as_many_as_the_contest_has(spark):
    votes = spark.range(90).selectExpr("'C' AS contest_id", "cast(id AS string) AS precinct_id", "'A' AS party", "1L AS votes")
    whole = redrawn_results(votes, redraws=50, block_precincts=10).collect()
    assert sum(r.times for r in whole) == 50 and {r.votes for r in whole} == {90}
    tens = redrawn_results(votes.withColumn("votes", F.expr("cast(precinct_id AS long) % 10")), 400, 10).collect()
    mean = sum(r.times * r.votes for r in tens) / 400
    spread = (sum(r.times * (r.votes - mean) ** 2 for r in tens) / 400) ** 0.5
    assert mean == pytest.approx(405, abs=6) and spread == pytest.approx((90 * 8.25) ** 0.5, rel=0.15)
