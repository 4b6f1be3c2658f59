"""Reference SQL (DuckDB dialect) for the comparison jobs, over the raw tables."""

from seatwise.plans.reports_sql import METHOD_COMPARISON_SQL
from seatwise.plans.seats_sql import QUALIFIED_CTE, VOTE_TABLE_CTE, quotients_cte

DISPROPORTIONALITY_SQL = "WITH" + QUALIFIED_CTE + f""",
wide AS ({METHOD_COMPARISON_SQL}),
long AS (UNPIVOT (SELECT contest_id, party, sainte_lague, dhondt, huntington_hill, adams FROM wide)
         ON sainte_lague, dhondt, huntington_hill, adams INTO NAME method VALUE seats),
grid AS (SELECT p.contest_id, m.method, p.vote_share AS v, COALESCE(l.seats, 0) AS seats
         FROM party_totals p CROSS JOIN (SELECT DISTINCT method FROM long) m
         LEFT JOIN long l ON l.contest_id = p.contest_id AND l.party = p.party AND l.method = m.method),
shares AS (SELECT *, seats / NULLIF(SUM(seats) OVER (PARTITION BY contest_id, method), 0) AS s FROM grid)
SELECT contest_id, method, sqrt(SUM(power(v - s, 2)) / 2) AS gallagher,
       COALESCE(SUM(v) FILTER (WHERE seats = 0), 0) AS unrepresented_share,
       1 / SUM(v * v) AS effective_parties_votes, 1 / SUM(s * s) AS effective_parties_seats
FROM shares WHERE s IS NOT NULL GROUP BY ALL"""

PRECINCT_OUTLIERS_SQL = "WITH" + VOTE_TABLE_CTE + """,
votes AS (SELECT contest_id, precinct_id, party, SUM(COALESCE(votes, 0)) AS votes FROM cur GROUP BY ALL),
p AS (SELECT contest_id, precinct_id, SUM(votes)::DOUBLE AS p FROM votes GROUP BY ALL),
q AS (SELECT contest_id, party, SUM(votes)::DOUBLE AS q FROM votes GROUP BY ALL),
v AS (SELECT contest_id, SUM(votes)::DOUBLE AS v FROM votes GROUP BY ALL),
cells AS (SELECT contest_id, precinct_id, party, COALESCE(votes, 0)::BIGINT AS votes, p, q, v,
                 CASE WHEN v > 0 THEN p * q / v END AS expected
          FROM p JOIN q USING (contest_id) JOIN v USING (contest_id)
          LEFT JOIN votes USING (contest_id, precinct_id, party))
SELECT contest_id, precinct_id, party, votes, expected,
       CASE WHEN expected * (1 - q / v) * (1 - p / v) > 0
            THEN (votes - expected) / sqrt(expected * (1 - q / v) * (1 - p / v)) END AS residual
FROM cells"""

ELECTION_SWING_SQL = "WITH" + QUALIFIED_CTE + quotients_cte() + """,
elections AS (SELECT election_id, row_number() OVER (ORDER BY MIN(election_day), election_id) AS n
              FROM contests GROUP BY election_id),
sums AS (SELECT d.district_code, e.n, p.party, SUM(p.votes)::BIGINT AS votes,
                SUM(COALESCE(s.seats, 0))::BIGINT AS seats
         FROM party_totals p JOIN contests c USING (contest_id) JOIN elections e USING (election_id)
         JOIN contest_districts d USING (contest_id) LEFT JOIN seated s USING (contest_id, party)
         WHERE d.district_code IS NOT NULL GROUP BY ALL),
held AS (SELECT district_code, n, SUM(votes) AS total FROM sums GROUP BY ALL),
pairs AS (SELECT a.district_code, a.n, a.total, MAX(b.n) AS m
          FROM held a LEFT JOIN held b ON a.district_code = b.district_code AND b.n < a.n GROUP BY ALL),
keys AS (SELECT p.*, s.party FROM pairs p JOIN sums s ON s.district_code = p.district_code AND s.n = p.n
         UNION SELECT p.*, s.party FROM pairs p JOIN sums s ON s.district_code = p.district_code AND s.n = p.m),
rows AS (SELECT k.district_code, k.n, k.m, k.party, COALESCE(s.votes, 0) AS votes, COALESCE(s.seats, 0) AS seats,
                COALESCE(s.votes, 0) / NULLIF(k.total, 0) AS vote_share,
                CASE WHEN k.m IS NOT NULL THEN COALESCE(o.votes, 0) / NULLIF(h.total, 0) END AS previous_share,
                CASE WHEN k.m IS NOT NULL THEN COALESCE(o.seats, 0) END AS previous_seats
         FROM keys k LEFT JOIN sums s ON s.district_code = k.district_code AND s.n = k.n AND s.party = k.party
         LEFT JOIN sums o ON o.district_code = k.district_code AND o.n = k.m AND o.party = k.party
         LEFT JOIN held h ON h.district_code = k.district_code AND h.n = k.m)
SELECT district_code, a.election_id, party, votes, vote_share, seats, b.election_id AS previous_election,
       previous_share, vote_share - previous_share AS swing, seats - previous_seats AS seat_change
FROM rows r JOIN elections a ON a.n = r.n LEFT JOIN elections b ON b.n = r.m"""

RECOUNT_RECONCILIATION_SQL = "WITH" + VOTE_TABLE_CTE + """,
places AS (SELECT DISTINCT contest_id, precinct_id FROM recount_ballots),
entries AS (SELECT contest_id, precinct_id, unnest(votes) AS v FROM recount_ballots WHERE len(votes) BETWEEN 1 AND 5),
counted AS (SELECT contest_id, precinct_id, v.party AS party, v.list_position AS list_position, COUNT(*) AS n
            FROM entries WHERE v.party IS NOT NULL AND v.list_position IS NOT NULL GROUP BY ALL),
reports AS (SELECT contest_id, precinct_id, party, list_position, COALESCE(votes, 0) AS reported
            FROM cur JOIN places USING (contest_id, precinct_id)),
lines AS (SELECT contest_id, precinct_id, party, list_position, reported, COALESCE(n, 0) AS recounted,
                 COALESCE(n, 0) - COALESCE(reported, 0) AS difference
          FROM reports FULL JOIN counted USING (contest_id, precinct_id, party, list_position))
SELECT *, bool_and(difference = 0) OVER (PARTITION BY contest_id, precinct_id) AS precinct_agrees FROM lines"""
