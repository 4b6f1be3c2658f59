"""Voter flows and voter types, on tables small enough to check by other means."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.operators import voter_types as vt
from seatwise.operators.voter_flow import nearest_shares, solve_flow, voter_flow
from seatwise.plans import comparisons, covoting


def error(r, s, flow):
    return float(((s - r @ flow) ** 2).sum())


def best_by_support(r, s):
    """The least error over shares, found by trying every set of shares that may be above zero."""
    x, y = r.shape[1], s.shape[1]
    best = np.inf
    supports = [c for n in range(1, y + 1) for c in itertools.combinations(range(y), n)]
    for chosen in itertools.product(supports, repeat=x):
        cells = [(i, j) for i, c in enumerate(chosen) for j in c]
        design = np.zeros((s.size, len(cells)))
        for k, (i, j) in enumerate(cells):
            design[j::y, k] = r[:, i]
        sums = np.array([[float(i == row) for i, _ in cells] for row in range(x)])
        system = np.block([[design.T @ design, sums.T], [sums, np.zeros((x, x))]])
        found = np.linalg.lstsq(system, np.concatenate([design.T @ s.ravel(), np.ones(x)]), rcond=None)[0][:len(cells)]
        if found.min() >= -1e-9 and abs(sums @ found - 1).max() < 1e-9:
            best = min(best, float(((design @ found - s.ravel()) ** 2).sum()))
    return best


@pytest.mark.parametrize("seed,districts", [(0, 3), (1, 6), (2, 12), (3, 40), (4, 2)])
def test_flow_is_within_one_percent_of_the_best(seed, districts):
    rng = np.random.default_rng(seed)
    r, s = rng.dirichlet([0.5] * 3, districts), rng.dirichlet([0.5] * 3, districts)
    flow = solve_flow(r.T @ r, r.T @ s, float((s**2).sum()))
    assert flow.min() >= 0 and np.allclose(flow.sum(1), 1, atol=1e-9)
    best = best_by_support(r, s)
    assert error(r, s, flow) <= best + max(0.01 * best, 1e-6)


def test_nearest_shares():
    rows = nearest_shares(np.array([[0.2, 0.8], [3.0, -1.0], [0.5, 0.7]]))
    assert np.allclose(rows, [[0.2, 0.8], [1, 0], [0.4, 0.6]])


def test_flow_between_elections(spark):
    """Made-up districts in which a third of A's and all of B's voters turn to C; one district was redrawn."""
    contests, districts, totals = [], [], []
    for d in range(6):
        a = 100 + 70 * d
        for election, votes in (("e1", {"A": 3 * a, "B": 900}), ("e2", {"A": 2 * a, "C": a + 900, "Z": 0})):
            contest = f"{election}/{d}"
            contests.append((contest, election, 1 if election == "e1" else 5))
            districts.append((contest, f"d{d}" if d else None))
            totals += [(contest, p, v) for p, v in votes.items()]
    contests.append(("e3/9", "e3", 9))
    totals.append(("e3/9", "A", 10))
    rows = voter_flow(spark.createDataFrame(totals, "contest_id string, party string, votes long"),
                      spark.createDataFrame(contests, "contest_id string, election_id string, election_day int"),
                      spark.createDataFrame(districts, "contest_id string, district_code string")).collect()
    found = {tuple(r)[:4]: r.share for r in rows}
    assert found.keys() == {("e1", "e2", x, y) for x in "AB" for y in "AC"}
    assert found["e1", "e2", "A", "C"] == pytest.approx(1 / 3, abs=0.02)
    assert found["e1", "e2", "B", "C"] == pytest.approx(1, abs=0.02)


def test_flow_of_the_sample_tables(spark, sf_dir):
    flow = comparisons.voter_flow(spark, sf_dir)
    sums = flow.groupBy("election_from", "election_to", "party_from").agg(F.sum("share"), F.min("share")).collect()
    assert sums and all(abs(r[3] - 1) < 1e-6 and r[4] >= 0 for r in sums)


def types_of(df):
    found = {}
    for r in df.orderBy("contest_id", "voter_type", "party").collect():
        found.setdefault(r.contest_id, {}).setdefault(r.voter_type, [r.voters, []])[1].append(r.mean_share)
    return found


def plain_kmeans(points, types, rng):
    centres = points[rng.choice(len(points), types, replace=False)]
    for _ in range(100):
        own = vt.squared_distances(points, centres).argmin(1)
        centres = np.array([points[own == t].mean(0) if (own == t).any() else centres[t] for t in range(types)])
    return vt.squared_distances(points, centres).min(1).sum()


def check_types(spark, base, matrix, found):
    parties = {}
    for r in matrix.collect():
        parties.setdefault(r.contest_id, {}).setdefault(r.voter_id, {})[r.party] = r.votes
    assert parties.keys() == found.keys()
    rng = np.random.default_rng(2)
    roster = {r.contest_id: sorted(r.p) for r in covoting.cv.contest_parties(covoting.tables.candidates(spark, base))
              .groupBy("contest_id").agg(F.collect_set("party").alias("p")).collect()}
    for contest, voters in parties.items():
        names = roster[contest]
        points = np.array([[v.get(p, 0) / sum(v.values()) for p in names] for v in voters.values()])
        held = [found[contest][t][0] for t in sorted(found[contest])]
        centres = np.array([found[contest][t][1] for t in sorted(found[contest])])
        different = np.unique(points.round(12), axis=0)
        types = min(5, len(different))
        assert len(held) == types and held == sorted(held, reverse=True) and sum(held) == len(points)
        assert np.allclose(centres.sum(1), 1)
        distances = vt.squared_distances(points, centres)
        best = min(plain_kmeans(points, types, rng) for _ in range(10)) if len(different) > types else 0
        assert distances.min(1).sum() <= max(1.2 * best, best + 1e-6), contest
        again = np.bincount(distances.argmin(1), minlength=types)
        assert abs(again - held).max() <= 0.01 * len(points), contest


@pytest.mark.parametrize("part", [20_000, 50])
def test_types_are_as_good_as_ten_random_starts(spark, small_dir, monkeypatch, part):
    """With small parts and few seeds, every contest is spread over many tasks."""
    monkeypatch.setattr(vt, "PART_POINTS", part)
    monkeypatch.setattr(vt, "SEED_POINTS", 5_000 if part > 50 else 40)
    found = types_of(covoting.voter_types(spark, small_dir))
    check_types(spark, small_dir, covoting.voter_party_matrix(spark, small_dir), found)


def votes_by_voter(spark, base):
    """{contest: {voter: {party: votes}}} of the voters that count, those with blank ballots included."""
    held = {}
    for r in covoting.validated_ballots(spark, base).where("status <> 'overvote'").collect():
        given = held.setdefault(r.contest_id, {}).setdefault(r.voter_id, {})
        if r.status == "valid":
            given[r.party.strip()] = given.get(r.party.strip(), 0) + 1
    return held


def test_shared_patterns_equal_counting_ballots(spark, small_dir):
    want = {}
    for contest, voters in votes_by_voter(spark, small_dir).items():
        texts = Counter("; ".join(f"{p}={n}" for p, n in sorted(v.items())) for v in voters.values())
        for text, n in texts.items():
            key = contest, text if n >= 10 else None
            want[key] = want.get(key, 0) + n
    found = covoting.shareable_ballots(spark, small_dir)
    assert found.columns == ["contest_id", "pattern", "voters"]
    assert {(r.contest_id, r.pattern): r.voters for r in found.collect()} == want
    assert any(text for _, text in want) and None in {text for _, text in want}


def test_patterns_of_few_voters_are_hidden(spark):
    """Made-up ballots: twelve blank ones, ten for A, and nine that would tell of their voters."""
    rows = ([("C", i, None, "blank") for i in range(12)] + [("C", 100 + i, " A", "valid") for i in range(10)]
            + [("C", 200 + i, "B", "valid") for i in range(9)] + [("C", 300, "B", "overvote")])
    votes = spark.createDataFrame(rows, "contest_id string, voter_id long, party string, status string")
    assert {(r.pattern, r.voters) for r in covoting.cv.ballot_texts(votes).collect()} == {("", 12), ("A=1", 10), (None, 9)}


def test_single_votes_equal_sharing_fractions(spark, small_dir):
    want = {}
    for contest, voters in votes_by_voter(spark, small_dir).items():
        for given in voters.values():
            first = [p for p, n in given.items() if n == max(given.values())]
            for party, n in given.items():
                sums = want.setdefault((contest, party), [0, Fraction(0)])
                sums[0] += n
                sums[1] += Fraction(party in first, len(first))
    rows = covoting.single_vote_model(spark, small_dir).collect()
    assert {(r.contest_id, r.party): [r.votes, r.single_votes] for r in rows} == {
        k: [n, float(single)] for k, (n, single) in want.items()}
    seats = {r.contest_id: r.total_seats for r in comparisons.tables.contests(spark, small_dir).collect()}
    for contest in {r.contest_id for r in rows}:
        held = [r for r in rows if r.contest_id == contest]
        assert sum(r.seats for r in held) == sum(r.single_seats for r in held) == seats[contest]
