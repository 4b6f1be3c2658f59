"""Co-voting jobs against reference SQL, a worked example and error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seatwise.operators import covoting as cv
from seatwise.plans import covoting
from seatwise.plans import covoting_sql as sql
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (covoting.ballots_validation, sql.BALLOTS_VALIDATION_SQL),
    (covoting.voter_party_matrix, sql.VOTER_PARTY_MATRIX_SQL),
    (covoting.party_pairs, sql.PARTY_PAIRS_SQL),
    (covoting.party_overlap_report, sql.PARTY_OVERLAP_REPORT_SQL),
    (covoting.num_covoters, sql.NUM_COVOTERS_SQL),
    (covoting.frac_covoters_x, sql.FRAC_COVOTERS_X_SQL),
    (covoting.frac_covoters_y, sql.FRAC_COVOTERS_Y_SQL),
    (covoting.frac_covoters_joint, sql.FRAC_COVOTERS_JOINT_SQL),
    (covoting.frac_covoters_all, sql.FRAC_COVOTERS_ALL_SQL),
    (covoting.dissim_voters_x, sql.DISSIM_VOTERS_X_SQL),
    (covoting.dissim_voters_sym, sql.DISSIM_VOTERS_SYM_SQL),
    (covoting.ballot_pattern_counts, sql.BALLOT_PATTERN_COUNTS_SQL),
    (covoting.party_loyalty, sql.PARTY_LOYALTY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_covoting_job_matches_sql(spark, data_root, scale, job, statement):
    base = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, base), base, statement)


# Eight invented voters, as numbers of votes for parties (A, B, C).
EXAMPLE = [(5, 0, 0), (3, 2, 0), (1, 1, 3), (0, 5, 0), (0, 4, 1), (4, 1, 0), (5, 0, 0), (5, 0, 0)]


def _example_frames(spark, extra_blank=False):
    rows = []
    for voter, counts in enumerate(EXAMPLE, start=1):
        no = 0
        for party, n in zip("ABC", counts):
            for _ in range(n):
                no += 1
                rows.append(("X", voter, no, party, 0))
    if extra_blank:
        rows.append(("X", 99, 1, None, None))
    ballots = spark.createDataFrame(rows, "contest_id string, voter_id long, vote_no int, party string, "
                                          "list_position int")
    roster = spark.createDataFrame([("X", p, 1) for p in "ABC"],
                                   "contest_id string, party string, list_position int")
    return ballots, roster


def test_example_measures(spark):
    ballots, roster = _example_frames(spark)
    pairs = cv.party_pairs(cv.ballots_validation(ballots, roster), roster)
    got = {(r.party_x, r.party_y): r for r in cv.measures(pairs).collect()}
    assert got[("A", "A")].num == 6 and got[("A", "A")].frac_all == pytest.approx(3 / 4)
    ab = got[("A", "B")]
    assert (ab.num, ab.frac_x, ab.frac_y, ab.joint, ab.frac_all) == (3, 1 / 2, 3 / 5, 3 / 8, 3 / 8)
    assert ab.dissim_x == pytest.approx(1 / 2) and ab.dissim_sym == pytest.approx(5 / 8)
    ac = got[("A", "C")]
    assert ac.num == 1 and ac.joint == pytest.approx(1 / 7) and ac.dissim_x == pytest.approx(5 / 6)
    bc = got[("B", "C")]
    assert bc.frac_y == 1.0 and bc.frac_all == pytest.approx(1 / 4)
    assert got[("C", "B")].frac_x == 1.0
    for (x, y), r in got.items():
        assert got[(y, x)].joint == pytest.approx(r.joint)
        assert got[(y, x)].frac_y == pytest.approx(r.frac_x)


def test_blank_ballot_only_changes_share_of_all(spark):
    ballots, roster = _example_frames(spark, extra_blank=True)
    pairs = cv.party_pairs(cv.ballots_validation(ballots, roster), roster)
    ab = {(r.party_x, r.party_y): r for r in cv.measures(pairs).collect()}[("A", "B")]
    assert ab.frac_all == pytest.approx(3 / 9) and ab.joint == pytest.approx(3 / 8)


def test_example_party_map(spark):
    ballots, roster = _example_frames(spark)
    pairs = cv.party_pairs(cv.ballots_validation(ballots, roster), roster)
    got = {r.party: (r.dim1, r.dim2) for r in cv.party_map(pairs).collect()}
    expected = {"A": (0.437586, 0.136342), "B": (-0.018231, -0.291274), "C": (-0.419355, 0.154932)}
    for party, (d1, d2) in expected.items():
        assert got[party][0] == pytest.approx(d1, abs=1e-5)
        assert got[party][1] == pytest.approx(d2, abs=1e-5)


def test_party_map_reproduces_distances(spark, sf_dir):
    pairs = covoting.party_pairs(spark, sf_dir).cache()
    coords = {(r.contest_id, r.party): (r.dim1, r.dim2) for r in cv.party_map(pairs).collect()}
    dist = {(r.contest_id, r.party_x, r.party_y): r.value
            for r in cv.measure(pairs.filter("n_x > 0 and n_y > 0"), "dissim_voters_sym").collect()}
    assert {(c, x) for c, x, _ in dist} == set(coords)
    for (c, x, y), d in dist.items():
        # A two-dimensional map cannot reproduce every distance; it never stretches them much.
        (a1, a2), (b1, b2) = coords[(c, x)], coords[(c, y)]
        assert math.hypot(a1 - b1, a2 - b2) <= d + 0.35
    pairs.unpersist()


def test_approx_voter_counts_within_bounds(spark, sf_dir):
    exact_cols, exact = duck_rows(sf_dir, "WITH" + sql.PAIRS_CTE + """
        SELECT contest_id, party_x AS party, n_xy AS voters FROM pairs WHERE party_x = party_y AND n_xy > 0
        UNION ALL SELECT contest_id, NULL, n FROM nall""")
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.contest_id, r.party): r.voters for r in covoting.approx_voter_counts(spark, sf_dir).collect()}
    assert set(got) == set(want)
    errors = [abs(got[k] - v) / v for k, v in want.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_covoter_counts_within_bounds(spark, sf_dir):
    _, exact = duck_rows(sf_dir, "WITH" + sql.PAIRS_CTE + """
        SELECT contest_id, party_x, party_y, n_xy, n_all FROM pairs WHERE party_x < party_y AND n_xy > 0""")
    got = {(r.contest_id, r.party_x, r.party_y): r.n_xy
           for r in covoting.approx_covoter_counts(spark, sf_dir).collect()}
    ok = 0
    for c, x, y, n_xy, n_all in exact:
        est = got.get((c, x, y))
        if est is None:
            assert n_xy <= 0.01 * n_all
            continue
        ok += abs(est - n_xy) <= 0.05 * n_xy + 0.01 * n_all
    assert ok >= 0.95 * len(exact)



def test_sketches_in_estimation_mode(spark):
    """200,000 made-up voters: far more than the sketches hold exactly."""
    n = 200_000
    rules = {"A": lambda i: True, "B": lambda i: i % 3 == 0, "C": lambda i: i % 7 == 0,
             "D": lambda i: i % 50 == 1}
    ids = spark.range(n).withColumnRenamed("id", "voter_id")
    conds = {"A": F.lit(True), "B": F.col("voter_id") % 3 == 0, "C": F.col("voter_id") % 7 == 0,
             "D": F.col("voter_id") % 50 == 1}
    frames = [ids.filter(cond).select(F.lit("X").alias("contest_id"), "voter_id",
                                      F.lit(no).alias("vote_no"), F.lit(p).alias("party"),
                                      F.lit(0).alias("list_position"))
              for no, (p, cond) in enumerate(conds.items(), start=1)]
    ballots = frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
    roster = spark.createDataFrame([("X", p, 1) for p in rules],
                                   "contest_id string, party string, list_position int")
    validated = cv.ballots_validation(ballots, roster)
    members = {p: {i for i in range(n) if rule(i)} for p, rule in rules.items()}
    voters = {(r.contest_id, r.party): r.voters for r in cv.approx_voter_counts(ballots, roster).collect()}
    exact = {("X", p): len(m) for p, m in members.items()} | {("X", None): n}
    assert set(voters) == set(exact)
    for k, v in exact.items():
        assert abs(voters[k] - v) <= 0.02 * v, (k, voters[k], v)
    pairs = {(r.party_x, r.party_y): r.n_xy for r in cv.approx_covoter_counts(validated).collect()}
    for x in rules:
        for y in rules:
            if x < y:
                both = len(members[x] & members[y])
                assert abs(pairs[(x, y)] - both) <= 0.05 * both + 0.01 * n, (x, y, pairs[(x, y)], both)

def test_example_ballot_patterns(spark):
    # Made-up ballots: (voter, [(party, list_position), ...]); position 0 is the list vote.
    ballots = {
        1: [("A", 0), ("A", 1), ("A", 2)],              # one party, mixed
        2: [("A", 1), ("B", 1)],                        # two parties, personal only
        3: [("B", 0)],                                  # one party, list only
        4: [("A", 0), ("A", 0)],                        # one party, list only
        5: [("A", 0)] * 3 + [("B", 0)] * 3,             # six votes: over-voted, not counted
        6: [(None, None)],                              # blank: no party
        7: [("C", 9), ("B", 0)],                        # C's position is off its list
        8: [("A", 0), ("B", 1), ("C", 0)],              # three parties, mixed
    }
    rows = [("X", v, no, p, pos) for v, votes in ballots.items()
            for no, (p, pos) in enumerate(votes, start=1)]
    df = spark.createDataFrame(rows, "contest_id string, voter_id long, vote_no int, party string, "
                                     "list_position int")
    roster = spark.createDataFrame([("X", "A", 1), ("X", "A", 2), ("X", "B", 1), ("X", "C", 1)],
                                   "contest_id string, party string, list_position int")
    got = {r.n_parties: tuple(r)[2:6] for r in cv.ballot_patterns(cv.ballots_validation(df, roster)).collect()}
    assert got == {0: (1, 0, 0, 0), 1: (4, 3, 0, 1), 2: (1, 0, 1, 0), 3: (1, 0, 0, 1)}


def test_example_party_loyalty(spark):
    ballots, roster = _example_frames(spark)
    got = {r.party: r for r in cv.party_loyalty(cv.ballots_validation(ballots, roster)).collect()}
    # Voters of A: 1, 2, 3, 6, 7, 8; all five votes to A from 1, 7 and 8.
    assert (got["A"].voters, got["A"].loyal) == (6, 3)
    assert got["A"].mean_votes == pytest.approx((5 + 3 + 1 + 4 + 5 + 5) / 6)
    # Voters of B: 2, 3, 4, 5, 6; only voter 4 gave B all its votes.
    assert (got["B"].voters, got["B"].loyal) == (5, 1)
    assert (got["C"].voters, got["C"].loyal, got["C"].loyal_share) == (2, 0, 0.0)


def test_party_names_lose_surrounding_white_space(spark):
    # Made-up ballots whose party names carry a tab, a line break or blanks around them.
    rows = [("X", 1, 1, "A\t", 0), ("X", 2, 1, "\nB", 1), ("X", 3, 1, " A ", 0), ("X", 4, 1, "a", 0)]
    ballots = spark.createDataFrame(rows, "contest_id string, voter_id long, vote_no int, party string, "
                                          "list_position int")
    roster = spark.createDataFrame([("X", "A ", 1), ("X", "B", 1)],
                                   "contest_id string, party string, list_position int")
    got = {r.voter_id: r.status for r in cv.ballots_validation(ballots, roster).collect()}
    assert got == {1: "valid", 2: "valid", 3: "valid", 4: "unknown_party"}
