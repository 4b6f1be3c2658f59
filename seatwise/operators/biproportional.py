"""Seats that are proportional in two ways: every contest fills its seats, every party gets its total.

Each number of seats is votes / (c x p), rounded, with one divisor c per contest and one p
per party. Such a table is the cheapest way to meet both totals if a party's k-th seat in
a contest costs log((k - 1/2) / votes). The search starts from each contest's own
apportionment, under party divisors from proportional fitting, and then passes single seats
from parties with too many to parties with too few along the cheapest chain of
exchanges. That keeps the table optimal, and a missing chain proves that no solution exists.

An election's task holds its table of contests by parties, whose size does not
depend on the number of ballots or precincts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.allocation import party_seats
from seatwise.operators.apportionment import apportion

TIE = 1e-11  # costs closer than this are equal
FITTING_STEPS = 50


def _fitted_divisors(votes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Party divisors under which fractional seats come close to both totals."""
    p = np.ones(votes.shape[1])
    for _ in range(FITTING_STEPS):
        scaled = votes / p
        scaled *= (rows / np.maximum(scaled.sum(axis=1), 1e-300))[:, None]
        p *= np.clip(scaled.sum(axis=0) / np.maximum(columns, 0.1), 0.01, 100)
    return p


def _own_seats(votes: np.ndarray, seats: int) -> np.ndarray:
    """One contest's seats by highest averages with divisors k - 1/2."""
    won = np.floor(votes / max(votes.sum(), 1e-300) * seats).astype(np.int64)
    while won.sum() != seats:
        if won.sum() < seats:
            won[np.argmax(votes / (won + 0.5))] += 1
        else:
            won[np.argmin(np.where(won > 0, votes / np.maximum(won - 0.5, 0.5), np.inf))] -= 1
    # Exchange seats until no party's next seat has a better claim than another one's last.
    while True:
        up, down = votes / (won + 0.5), np.where(won > 0, votes / np.maximum(won - 0.5, 0.5), np.inf)
        if not seats or up.max() <= down.min() * (1 + TIE):
            return won
        won[np.argmax(up)] += 1
        won[np.argmin(down)] -= 1


def _exchange_costs(votes: np.ndarray, seats: np.ndarray) -> np.ndarray:
    """Cost of one more seat for party b and one less for party a in a contest, as [..., a, b]."""
    with np.errstate(divide="ignore"):
        logs = np.log(votes)
        more = np.where(votes > 0, np.log(seats + 0.5) - logs, np.inf)
        less = np.where(seats > 0, np.log(np.maximum(seats - 0.5, 0.5)) - logs, -np.inf)
    return more[..., None, :] - less[..., :, None]


def _cheapest_chain(costs: np.ndarray, sources: np.ndarray, goals: np.ndarray) -> list[int] | None:
    """Parties along the cheapest chain of exchanges from any source to any goal, or None."""
    far = np.where(sources, 0.0, np.inf)
    before = np.full(len(far), -1)
    for _ in range(len(far)):
        through = far[:, None] + costs
        best = through.argmin(axis=0)
        reached = through[best, np.arange(len(far))]
        better = reached < far - TIE
        if not better.any():
            break
        far[better], before[better] = reached[better], best[better]
    goal = int(np.argmin(np.where(goals, far, np.inf)))
    if not goals[goal] or not np.isfinite(far[goal]):
        return None
    chain = [goal]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return chain[::-1]


def _prefer_earlier(votes: np.ndarray, seats: np.ndarray) -> np.ndarray:
    """Among equally good tables, the one with more seats in the first cell where they differ.

    Tables differ by closed chains of exchanges that cost nothing. Cells are
    settled in order; a settled cell takes no part in later exchanges.
    """
    costs = _exchange_costs(votes, seats)
    n = votes.shape[1]
    # Potentials under which every exchange costs at least 0; only those that cost 0 can lie on a free chain.
    cheapest, level = costs.min(axis=0), np.zeros(n)
    for _ in range(n):
        level = np.minimum(level, (level[:, None] + cheapest).min(axis=0))
    free = np.abs(costs + level[:, None] - level[None, :]) < TIE * 10
    free[:, np.arange(n), np.arange(n)] = False
    settled = np.zeros(votes.shape, bool)
    for i, b in np.argwhere(free.any(axis=1) | free.any(axis=2)):
        while True:
            open_ = free & ~settled[:, :, None] & ~settled[:, None, :]
            step = _closed_chain(open_, i, b)
            if step is None:
                break
            for contest, a, c in step:
                seats[contest, a] -= 1
                seats[contest, c] += 1
            costs = _exchange_costs(votes, seats)
            free = np.abs(costs + level[:, None] - level[None, :]) < TIE * 10
            free[:, np.arange(n), np.arange(n)] = False
        settled[i, b] = True
    return seats


def _closed_chain(free: np.ndarray, contest: int, party: int) -> list[tuple[int, int, int]] | None:
    """Free exchanges (contest, loser, winner) that give ``party`` a seat in ``contest`` and change no total."""
    before: dict[int, tuple[int, int]] = {}
    queue, givers = [party], set(np.flatnonzero(free[contest, :, party]))
    for a in queue:  # party a has one seat too many and passes it on in another contest
        for other, b in np.argwhere(free[:, a, :]):
            if other != contest and b not in before and b != party:
                before[int(b)] = int(other), int(a)
                queue.append(int(b))
                if b in givers:
                    chain, at = [(contest, int(b), party)], int(b)
                    while at != party:
                        where, source = before[at]
                        chain.append((where, source, at))
                        at = source
                    return chain
    return None


def biproportional_table(votes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray | None:
    """Whole seats per contest (row) and party (column) that meet both totals, or None if there are none."""
    votes = votes.astype(float)
    scaled = votes / _fitted_divisors(votes, rows, columns)
    if ((scaled.sum(axis=1) == 0) & (rows > 0)).any() or rows.sum() != columns.sum():
        return None
    seats = np.array([_own_seats(v, int(n)) for v, n in zip(scaled, rows)])
    costs = _exchange_costs(votes, seats)
    while (surplus := seats.sum(axis=0) - columns).any():
        chain = _cheapest_chain(costs.min(axis=0), surplus > 0, surplus < 0)
        if chain is None:
            return None
        where = [int(costs[:, a, b].argmin()) for a, b in zip(chain, chain[1:])]
        for contest, a, b in zip(where, chain, chain[1:]):
            seats[contest, a] -= 1
            seats[contest, b] += 1
        costs[where] = _exchange_costs(votes[where], seats[where])
    return _prefer_earlier(votes, seats)


def _seat_election(cells: pd.DataFrame) -> pd.DataFrame:
    """Add the column ``seats`` to one election's cells."""
    contests, parties = (sorted(cells[c].unique(), key=str.encode) for c in ("contest_id", "party"))
    i, j = (pd.Index(names).get_indexer(cells[c]) for names, c in ((contests, "contest_id"), (parties, "party")))
    votes = np.zeros((len(contests), len(parties)))
    rows, columns = np.zeros(len(contests), np.int64), np.zeros(len(parties), np.int64)
    votes[i, j], rows[i], columns[j] = cells["votes"], cells["total_seats"], cells["party_total"]
    seats = biproportional_table(votes, rows, columns)
    found = pd.Series(seats[i, j] if seats is not None else [None] * len(cells), index=cells.index, dtype="Int64")
    return cells.drop(columns="total_seats").assign(seats=found)


def biproportional_seats(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Seats of every qualified party that meet each contest's seats and each party's total in the election.

    A party's total is its share, by Sainte-Lague, of all seats of the
    election, on its ideal seats summed over the contests. Contests without votes are left out. ``seats`` is NULL
    throughout an election whose totals cannot be met without seats for parties without votes.
    """
    cells = (party_seats(results, contests).where(F.col("vote_share").isNotNull())
             .withColumnRenamed("seats", "separate_seats")
             .join(contests.select("election_id", "contest_id", "total_seats"), "contest_id"))
    house = (cells.select("election_id", "contest_id", "total_seats").distinct()
             .groupBy("election_id").agg(F.sum("total_seats").alias("house")))
    # Rounded, so that equal claims stay equal in whatever order they are summed up.
    claims = cells.groupBy("election_id", "party").agg(F.round(F.sum("ideal_seats"), 9).alias("claim")).join(house, "election_id")
    totals = apportion(claims, by=["election_id"], votes="claim", seats="house", method="sainte_lague", out="party_total")
    return (cells.join(totals.select("election_id", "party", "party_total"), ["election_id", "party"])
            .select("election_id", "contest_id", "party", "votes", "separate_seats", "party_total", "total_seats")
            .groupBy("election_id").applyInPandas(
                _seat_election, "election_id string, contest_id string, party string, votes long, separate_seats long, "
                                "party_total long, seats long"))
