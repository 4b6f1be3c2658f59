"""Worked examples and properties of apportionment, allocation and reports."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatwise.operators import allocation as al
from seatwise.operators import cleaning as cl
from seatwise.operators import reports as rp
from seatwise.operators.apportionment import apportion, marginal_seats

UNIT_SCHEMA = ("contest_id string, party string, votes long, total_seats int, seat_method string, "
               "first_divisor double")


def _units(spark, cases):
    rows = []
    for cid, (votes, seats, method, fd) in cases.items():
        for i, v in enumerate(votes):
            rows.append((cid, "ABCDEFGH"[i], v, seats, method, fd))
    return spark.createDataFrame(rows, UNIT_SCHEMA)


def _seats(spark, cases):
    df = apportion(_units(spark, cases), method="seat_method", first_divisor="first_divisor")
    got = {}
    for r in df.collect():
        got.setdefault(r.contest_id, {})[r.party] = r.seats
    return {cid: [got[cid][p] for p in sorted(got[cid])] for cid in got}


EXAMPLE = [680, 205, 63, 52]
CASES = {
    "sl": (EXAMPLE, 12, "sainte_lague", None),
    "sl07": (EXAMPLE, 12, "sainte_lague", 0.7),
    "dh": (EXAMPLE, 12, "dhondt", None),
    "hh": (EXAMPLE, 12, "huntington_hill", None),
    "ad": (EXAMPLE, 12, "adams", None),
    "sl2": ([620, 250, 90, 40], 10, "sainte_lague", None),
    "dh2": ([620, 250, 90, 40], 10, "dhondt", None),
    "hh2": ([620, 250, 90, 40], 10, "huntington_hill", None),
    "ad2": ([620, 250, 90, 40], 10, "adams", None),
    "tie": ([50, 50], 3, "sainte_lague", None),
    "exact_tie": ([3, 1, 6], 5, "sainte_lague", None),
    "zero_div": ([10, 20, 70], 2, "huntington_hill", None),
    "adams_zero": ([0, 100], 3, "adams", None),
    "no_seats": ([30, 20], 0, "sainte_lague", None),
    "no_votes": ([0, 0], 3, "sainte_lague", None),
}
EXPECTED = {
    "sl": [8, 2, 1, 1], "sl07": [8, 3, 1, 0], "dh": [9, 3, 0, 0], "hh": [8, 2, 1, 1], "ad": [7, 3, 1, 1],
    "sl2": [6, 3, 1, 0], "dh2": [7, 2, 1, 0], "hh2": [6, 2, 1, 1], "ad2": [5, 3, 1, 1],
    "tie": [2, 1], "exact_tie": [2, 0, 3], "zero_div": [1, 1, 0], "adams_zero": [0, 3],
    "no_seats": [0, 0], "no_votes": [0, 0],
}
# (second-last winner, quotient), (last winner, quotient), quotients in vote-share units.
MARGINAL = {
    "sl": (("D", 0.104), ("A", 0.090667)),
    "sl07": (("C", 0.09), ("B", 0.082)),
    "dh": (("A", 0.075556), ("B", 0.068333)),
    "hh": (("A", 0.104926), ("A", 0.090869)),
    "ad": (("A", 0.113333), ("B", 0.1025)),
}


def test_worked_examples(spark):
    assert _seats(spark, CASES) == EXPECTED


def test_marginal_seats(spark):
    cases = {k: CASES[k] for k in MARGINAL}
    rows = marginal_seats(_units(spark, cases), method="seat_method",
                          first_divisor="first_divisor").collect()
    for cid, ((second, q2), (last, q1)) in MARGINAL.items():
        mine = [r for r in rows if r.contest_id == cid]
        assert [r.party for r in mine if r.last_seat] == [last]
        assert [r.party for r in mine if r.second_last_seat] == [second]
        assert mine[0].last_quotient == pytest.approx(q1, abs=1e-6)
        assert mine[0].second_last_quotient == pytest.approx(q2, abs=1e-6)


def test_marginal_seats_without_enough_seats(spark):
    cases = {"one": ([30, 20], 1, "sainte_lague", None), "none": ([30, 20], 0, "sainte_lague", None)}
    rows = {(r.contest_id, r.party): r for r in marginal_seats(
        _units(spark, cases), method="seat_method", first_divisor="first_divisor").collect()}
    assert rows[("one", "A")].last_seat is True and rows[("one", "A")].second_last_seat is None
    assert rows[("one", "B")].second_last_quotient is None
    assert rows[("none", "A")].last_seat is None and rows[("none", "A")].last_quotient is None


def test_unknown_method_raises(spark):
    df = apportion(_units(spark, {"x": ([1, 2], 2, "cube_root", None)}), method="seat_method")
    with pytest.raises(Exception, match="unknown seat method"):
        df.collect()


def _exact_divisor(method, k, first):
    if k == 1 and first is not None:
        return Fraction(str(first))
    if method == "sainte_lague":
        return Fraction(2 * k - 1, 2)
    if method == "dhondt":
        return Fraction(k)
    if method == "adams":
        return Fraction(k - 1)
    return None


def _priority(votes, method, k, first):
    """A value ordered like votes / d(k), exact (squared for Huntington-Hill)."""
    if method == "huntington_hill":
        # Compare squared quotients: the divisor sqrt(k (k - 1)) is irrational.
        den = Fraction(str(first)) ** 2 if (k == 1 and first is not None) else Fraction(k * (k - 1))
        return math.inf if den == 0 else Fraction(votes * votes) / den
    d = _exact_divisor(method, k, first)
    return math.inf if d == 0 else Fraction(votes) / d


def award_one_by_one(votes, seats, method, first=None):
    """Award seats one at a time to the largest next quotient (ties: first party)."""
    won = [0] * len(votes)
    for _ in range(seats):
        best, best_i = None, None
        for i, v in enumerate(votes):
            if v == 0:
                continue
            p = _priority(v, method, won[i] + 1, first)
            if best is None or p > best:
                best, best_i = p, i
        if best_i is None:
            break
        won[best_i] += 1
    return won


def test_exact_award_agrees_on_examples():
    for cid, (votes, seats, method, fd) in CASES.items():
        assert award_one_by_one(votes, seats, method, fd) == EXPECTED[cid], cid


contest = st.tuples(
    st.lists(st.integers(0, 2000), min_size=1, max_size=6),
    st.integers(0, 25),
    st.sampled_from(["sainte_lague", "dhondt", "huntington_hill", "adams"]),
    st.sampled_from([None, 0.7]))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(contest, min_size=1, max_size=25))
def test_properties_against_exact_award(spark, contests):
    cases = {f"c{i:03d}": c for i, c in enumerate(contests)}
    got = _seats(spark, cases)
    for cid, (votes, seats, method, fd) in cases.items():
        assert got[cid] == award_one_by_one(votes, seats, method, fd), (cid, votes, seats, method, fd)
        if any(votes):
            assert sum(got[cid]) == seats


def test_house_monotone_and_order_free(spark):
    cases = {f"c{i}": ([620, 250, 90, 40, 7], n, m, None)
             for i, (n, m) in enumerate([(n, m) for n in (9, 10, 11)
                                         for m in ("sainte_lague", "dhondt", "adams")])}
    qualified = _units(spark, cases)
    sizes = rp.seat_count_sensitivity(qualified).collect()
    by = {}
    for r in sizes:
        by.setdefault((r.contest_id, r.party), {})[r.house_size] = r.seats
    for series in by.values():
        values = [series[n] for n in sorted(series)]
        assert values == sorted(values)
    shuffled = qualified.repartition(7).orderBy(F.rand(3))
    a = apportion(qualified, method="seat_method").select("contest_id", "party", "seats")
    b = apportion(shuffled, method="seat_method").select("contest_id", "party", "seats")
    assert sorted(a.collect()) == sorted(b.collect())



def test_sensitivity_equals_each_house_size(spark):
    """Every house size re-apportioned on its own; no seats means no sizes at all."""
    cases = {"zero": ([50, 30], 0, "sainte_lague", None), "one": ([50, 30, 20], 1, "dhondt", None),
             "sl07": ([620, 250, 90, 40], 8, "sainte_lague", 0.7), "ad": ([9, 3, 1], 4, "adams", None),
             "hh": ([500, 300, 10], 6, "huntington_hill", None)}
    got = {(r.contest_id, r.house_size, r.party): r.seats
           for r in rp.seat_count_sensitivity(_units(spark, cases)).collect()}
    want = {}
    for cid, (votes, n, method, fd) in cases.items():
        for size in range(1, n + 1):
            for i, won in enumerate(award_one_by_one(votes, size, method, fd)):
                want[(cid, size, "ABCDEFGH"[i])] = won
    assert got == want

# A small invented election: contest X (7 seats) and Y (4 seats), 5 % threshold.
LIST_VOTES = {("X", "A"): 300, ("X", "B"): 160, ("X", "C"): 30, ("X", "D"): 25, ("Y", "E"): 300}
CANDIDATE_VOTES = {("X", "A"): [100, 10, 5, 15, 20, 90, 60], ("X", "B"): [30, 60, 60],
                   ("X", "C"): [20], ("X", "D"): [15], ("Y", "E"): [70, 30]}
MANDATES = {
    ("X", "A", 1): (1, "person", "list", "list", "person"),
    ("X", "A", 2): (6, "list", "list", "list", "none"),
    ("X", "A", 3): (7, "list", "list", "list", "none"),
    ("X", "A", 4): (5, "list", "none", "list", "person"),
    ("X", "A", 5): (4, "none", "none", "list", "person"),
    ("X", "A", 6): (2, "person", "person", "none", "person"),
    ("X", "A", 7): (3, "none", "person", "none", "person"),
    ("X", "B", 1): (3, "list", "list", "list", "none"),
    ("X", "B", 2): (1, "person", "person", "list", "person"),
    ("X", "B", 3): (1, "person", "person", "none", "person"),
    ("X", "C", 1): (1, "none", "none", "none", "none"),
    ("X", "D", 1): (1, None, None, None, None),
    ("Y", "E", 1): (1, "person", "list", "list", "person"),
    ("Y", "E", 2): (2, "list", "list", "list", "person"),
}


@pytest.fixture(scope="module")
def election(spark):
    rows = []
    for (c, p), v in LIST_VOTES.items():
        rows.append((c, p, 0, "Parteistimmen", v))
        for i, cv in enumerate(CANDIDATE_VOTES[(c, p)], start=1):
            rows.append((c, p, i, f"{p}{i}", cv))
    results = spark.createDataFrame(rows, "contest_id string, party string, list_position int, "
                                          "candidate string, votes long")
    contests = spark.createDataFrame([("X", 7, 0.05, "sainte_lague", None),
                                      ("Y", 4, 0.05, "sainte_lague", None)],
                                     "contest_id string, total_seats int, threshold double, "
                                     "seat_method string, first_divisor double")
    return results, contests


def test_small_election_seats(election):
    results, contests = election
    ps = {r.party: r for r in al.party_seats(results, contests).collect()}
    assert {p: r.seats for p, r in ps.items()} == {"A": 5, "B": 2, "C": 0, "E": 4}
    assert ps["A"].ideal_seats == pytest.approx(4.375) and ps["B"].ideal_seats == pytest.approx(2.260417)
    quotas = {r.party: (r.list_seats, r.person_seats) for r in al.bank_quotas(results, contests).collect()}
    assert quotas == {"A": (3, 2), "B": (1, 1), "C": (0, 0), "E": (3, 1)}


def test_small_election_mandates(election):
    results, contests = election
    got = {(r.contest_id, r.party, r.list_position):
           (r.vote_rank, r.person_first, r.list_first, r.list_only, r.rank_only)
           for r in al.candidate_mandates(results, contests).collect()}
    assert got == MANDATES


def test_small_election_reports(spark, election):
    results, contests = election
    x = results.filter("contest_id = 'X'")
    long = rp.mandates_long(al.candidate_mandates(x, contests))
    roster_rows = []
    for (c, p), votes in CANDIDATE_VOTES.items():
        if c != "X":
            continue
        for i in range(1, len(votes) + 1):
            name = f"{p}{i}"
            roster_rows.append((c, p, i, name, "ja" if name in ("A2", "A4", "B1") else None,
                                "ja" if name in ("A6", "A7", "B3") else None, "x.xlsx"))
    roster = spark.createDataFrame(roster_rows, "contest_id string, party string, list_position int, "
                                                "candidate string, weiblich string, migration string, "
                                                "sheet string")
    attrs = cl.distinct_attributes(roster)
    gender = {(r.model, r.gender): r.n for r in rp.gender_representation(long, attrs).collect()}
    migration = {(r.model, r.migration): r.n for r in rp.migration_representation(long, attrs).collect()}
    expected = {"person_first": (3, 5, 2, 6), "list_only": (3, 4, 0, 7), "rank_only": (1, 6, 3, 4),
                "list_first": (2, 6, 3, 5)}
    for model, (w, m, ja, nein) in expected.items():
        assert (gender[(model, "w")], gender[(model, "m")]) == (w, m)
        assert (migration[(model, "ja")], migration[(model, "nein")]) == (ja, nein)
    qualified = al.qualified_parties(x, contests)
    per_seat = rp.votes_per_seat(x, qualified, contests).collect()[0]
    assert per_seat.all_per_seat == pytest.approx(1000 / 7)
    assert per_seat.qualified_per_seat == pytest.approx(960 / 7)
    assert per_seat.personal_per_seat == pytest.approx(485 / 7)
    scale = sorted((r.k, r.votes) for r in rp.seat_vote_scale(qualified, contests).collect()
                   if r.contest_id == "X")
    assert [v for _, v in scale[:3]] == [137, 274, 411]
    top = [(r.party, r.list_position) for r in rp.top_candidates(x, 3).orderBy("rank").collect()]
    assert top == [("A", 1), ("A", 6), ("A", 7)]
    labels = spark.createDataFrame([("X", p) for p in "ABCD"], "contest_id string, party string")
    buckets = {(r.party, r.bucket): r.votes for r in rp.votes_by_position(
        x.join(qualified.select("contest_id", "party"), ["contest_id", "party"], "left_semi"),
        labels.withColumn("color", F.lit(None).cast("string"))).collect()}
    assert [buckets[("A", b)] for b in ("list", "position_1", "position_2", "rest")] == [300, 100, 10, 190]


def test_threshold_is_inclusive(election):
    results, contests = election
    parties = {r.party for r in al.apply_threshold(al.party_totals(results), contests).collect()}
    assert "C" in parties and "D" not in parties


def test_nth_lowest(election):
    results, contests = election
    quotas = al.bank_quotas(results, contests)
    got = {r.party: r.cutoff for r in al.nth_lowest(al.vote_rank(results), quotas).collect()}
    # A: P = 2 -> second smallest rank 2; B: P = 1 -> 1; C: P = 0 -> 0; E: P = 1 -> 1.
    assert got == {"A": 2, "B": 1, "C": 0, "E": 1}


def test_label_parties(spark):
    pairs = spark.createDataFrame([("X", "DIE FOO"), ("X", "Bar"), ("X", "DIE UNKNOWN")],
                                  "contest_id string, party string")
    lookup = spark.createDataFrame([("DIE FOO", None, "#000000", 2), ("Bar", "B", None, 1)],
                                   "party string, label string, color string, sort_order int")
    got = {r.party: (r.label, r.color, r.sort_order) for r in cl.label_parties(pairs, lookup).collect()}
    assert got == {"DIE FOO": ("FOO", "#000000", 2), "Bar": ("B", None, 1),
                   "DIE UNKNOWN": ("DIE UNKNOWN", None, None)}


def test_recode_attributes(spark):
    roster = spark.createDataFrame(
        [("X", "A", i, f"A{i}", w, m, "s") for i, (w, m) in
         enumerate([(None, None), ("", ""), ("ja", "ja"), ("JA", "nein"), (" ja", "x")], start=1)],
        "contest_id string, party string, list_position int, candidate string, weiblich string, "
        "migration string, sheet string")
    got = [(r.gender, r.migration) for r in cl.recode_attributes(roster).orderBy("list_position").collect()]
    assert got == [("m", "nein"), ("m", "nein"), ("w", "ja"), (None, "nein"), (None, "x")]


def test_contest_without_votes_seats_nobody(spark):
    # Made-up contests: Z reported only zero counts, W is an ordinary contest.
    rows = [("Z", "A", 0, 0), ("Z", "B", 0, 0), ("Z", "B", 1, 0), ("W", "A", 0, 90), ("W", "B", 0, 10)]
    results = spark.createDataFrame(rows, "contest_id string, party string, list_position int, votes long")
    contests = spark.createDataFrame([("Z", 3, 0.05, "sainte_lague", None), ("W", 3, 0.2, "dhondt", None)],
                                     "contest_id string, total_seats int, threshold double, "
                                     "seat_method string, first_divisor double")
    got = {(r.contest_id, r.party): (r.vote_share, r.seats) for r in al.party_seats(results, contests).collect()}
    # In Z every party qualifies (0 >= 0.05 x 0) and wins nothing; in W only A passes 20 %.
    assert got == {("Z", "A"): (None, 0), ("Z", "B"): (None, 0), ("W", "A"): (0.9, 3)}
    sens = {(r.contest_id, r.threshold, r.party): r.seats
            for r in rp.threshold_sensitivity(al.party_totals(results), contests).collect()}
    assert {k: v for k, v in sens.items() if k[0] == "Z"} == {
        ("Z", t, p): 0 for t in (0.0, 0.03, 0.05, 0.10) for p in "AB"}
    assert sens[("W", 0.0, "B")] == 0 and sens[("W", 0.10, "B")] == 0 and ("W", 0.2, "B") not in sens
