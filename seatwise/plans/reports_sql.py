"""Reference SQL (DuckDB dialect) for the report jobs, built on the shared
common-table expressions of the seat statements."""

from seatwise.plans.seats_sql import MANDATES_CTE, QUALIFIED_CTE, VOTE_TABLE_CTE, quotients_cte

# Party labels from the lookup, for every party seen in the precinct reports.
_LABELS = """,
labels AS (
  SELECT r.contest_id, r.party,
         CASE WHEN p.party IS NULL THEN r.party
              ELSE COALESCE(p.label, regexp_replace(r.party, '^(.*?)DIE ', '\\1')) END AS label,
         p.color, CAST(p.sort_order AS INTEGER) AS sort_order
  FROM (SELECT DISTINCT contest_id, party FROM precinct_reports) r
  LEFT JOIN parties p ON p.party = r.party)"""

LABEL_PARTIES_SQL = "WITH" + QUALIFIED_CTE + _LABELS + "\nSELECT * FROM labels"

RECODE_ATTRIBUTES_SQL = """
SELECT contest_id, party, list_position, candidate,
       CASE WHEN weiblich IS NULL OR weiblich = '' THEN 'm' WHEN weiblich = 'ja' THEN 'w' END AS gender,
       CASE WHEN migration IS NULL OR migration = '' THEN 'nein' ELSE migration END AS migration
FROM candidates"""

SEAT_QUOTA_REPORT_SQL = "WITH" + MANDATES_CTE + _LABELS + """
SELECT b.contest_id, b.party, l.label, l.sort_order, b.bank, b.votes,
       replace(format('{:,}', b.votes), ',', '.') AS votes_text, b.ideal_seats, b.seats
FROM bank_seats b LEFT JOIN labels l USING (contest_id, party)"""

VOTES_BY_POSITION_SQL = "WITH" + QUALIFIED_CTE + _LABELS + """
SELECT r.contest_id, r.party,
       CASE WHEN list_position = 0 THEN 'list' WHEN list_position = 1 THEN 'position_1'
            WHEN list_position = 2 THEN 'position_2' ELSE 'rest' END AS bucket,
       CAST(SUM(r.votes) AS BIGINT) AS votes, any_value(l.color) AS color
FROM results r JOIN (SELECT contest_id, party FROM qual) q USING (contest_id, party)
LEFT JOIN labels l USING (contest_id, party)
GROUP BY 1, 2, 3"""

SEAT_VOTE_SCALE_SQL = "WITH" + QUALIFIED_CTE + """,
qs AS (SELECT contest_id, SUM(votes) AS q FROM qual GROUP BY 1)
SELECT c.contest_id, CAST(k AS INTEGER) AS k,
       CAST(round_even(k * COALESCE(qs.q, 0) / c.total_seats, 0) AS BIGINT) AS votes
FROM contests c LEFT JOIN qs USING (contest_id), range(1, 25) t(k)
WHERE c.total_seats > 0"""

VOTES_PER_SEAT_SQL = "WITH" + QUALIFIED_CTE + """,
qs AS (SELECT contest_id, SUM(votes) AS q FROM qual GROUP BY 1),
a AS (SELECT contest_id, SUM(votes) AS all_votes,
             SUM(CASE WHEN list_position >= 1 THEN votes ELSE 0 END) AS personal
      FROM results GROUP BY 1)
SELECT a.contest_id,
       CASE WHEN c.total_seats > 0 THEN a.all_votes / c.total_seats END AS all_per_seat,
       CASE WHEN c.total_seats > 0 THEN COALESCE(qs.q, 0) / c.total_seats END AS qualified_per_seat,
       CASE WHEN c.total_seats > 0 THEN a.personal / c.total_seats END AS personal_per_seat
FROM a LEFT JOIN contests c USING (contest_id) LEFT JOIN qs USING (contest_id)"""

TOP_CANDIDATES_SQL = "WITH" + QUALIFIED_CTE + """
SELECT contest_id, CAST(rank AS INTEGER) AS rank, party, list_position, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY contest_id ORDER BY votes DESC, party, list_position) AS rank
  FROM results WHERE list_position >= 1)
WHERE rank <= 20"""

_LONG = """,
long AS (
  SELECT contest_id, party, list_position, model, outcome,
         CASE WHEN outcome IS NULL THEN NULL ELSE outcome IN ('list', 'person') END AS elected
  FROM (
    SELECT contest_id, party, list_position, 'person_first' AS model, person_first AS outcome FROM mandates
    UNION ALL SELECT contest_id, party, list_position, 'list_only', list_only FROM mandates
    UNION ALL SELECT contest_id, party, list_position, 'rank_only', rank_only FROM mandates
    UNION ALL SELECT contest_id, party, list_position, 'list_first', list_first FROM mandates)),
models AS (SELECT unnest(['person_first', 'list_only', 'rank_only', 'list_first']) AS model),
attrs AS (
  SELECT contest_id, party, list_position,
         CASE WHEN weiblich IS NULL OR weiblich = '' THEN 'm' WHEN weiblich = 'ja' THEN 'w' END AS gender,
         CASE WHEN migration IS NULL OR migration = '' THEN 'nein' ELSE migration END AS migration
  FROM (SELECT DISTINCT * FROM candidates))"""

MANDATES_LONG_SQL = "WITH" + MANDATES_CTE + _LONG + "\nSELECT * FROM long"

GENDER_REPRESENTATION_SQL = "WITH" + MANDATES_CTE + _LONG + """,
el AS (SELECT l.model, a.gender FROM long l JOIN attrs a USING (contest_id, party, list_position)
       WHERE l.elected AND a.gender IS NOT NULL),
cnt AS (SELECT model, gender, COUNT(*) AS n FROM el GROUP BY ALL),
grid AS (SELECT model, gender FROM models, (SELECT unnest(['w', 'm']) AS gender))
SELECT g.model, g.gender, CAST(COALESCE(c.n, 0) AS BIGINT) AS n,
       CASE WHEN SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.model) > 0
            THEN COALESCE(c.n, 0) / SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.model) END AS share
FROM grid g LEFT JOIN cnt c USING (model, gender)"""

MIGRATION_REPRESENTATION_SQL = "WITH" + MANDATES_CTE + _LONG + """,
el AS (SELECT l.model, COALESCE(a.migration, 'nein') AS migration
       FROM long l LEFT JOIN attrs a USING (contest_id, party, list_position) WHERE l.elected),
cnt AS (SELECT model, migration, COUNT(*) AS n FROM el GROUP BY ALL),
vals AS (SELECT DISTINCT migration FROM (SELECT migration FROM el UNION ALL
                                         SELECT unnest(['ja', 'nein']))),
grid AS (SELECT model, migration FROM models, vals)
SELECT g.model, g.migration, CAST(COALESCE(c.n, 0) AS BIGINT) AS n,
       CASE WHEN SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.model) > 0
            THEN COALESCE(c.n, 0) / SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.model) END AS share
FROM grid g LEFT JOIN cnt c USING (model, migration)"""

MODEL_COMPARISON_SQL = "WITH" + MANDATES_CTE + """
SELECT CAST(page_row AS INTEGER) AS page_row, contest_id, party, list_position, votes,
       person_first, list_first, list_only, rank_only FROM (
  SELECT *, row_number() OVER (ORDER BY contest_id, party, list_position) - 50 AS page_row
  FROM mandates
  WHERE list_seats IS NOT NULL AND contains(lower(party), 'liste')
    AND starts_with(CAST(list_position AS VARCHAR), ''))
WHERE page_row BETWEEN 1 AND 50"""

MODEL_DISAGREEMENTS_SQL = "WITH" + MANDATES_CTE + """
SELECT contest_id, party, list_position, elected_models, person_first, list_first, list_only, rank_only
FROM (SELECT *, CAST((person_first IN ('list', 'person'))::INT + (list_first IN ('list', 'person'))::INT
                     + (list_only IN ('list', 'person'))::INT + (rank_only IN ('list', 'person'))::INT
                     AS INTEGER) AS elected_models
      FROM mandates WHERE list_seats IS NOT NULL)
WHERE elected_models BETWEEN 1 AND 3"""

ELECTED_COUNTS_SQL = "WITH" + MANDATES_CTE + _LONG + """,
cnt AS (SELECT contest_id, party, model, COUNT(*) AS elected FROM long WHERE elected GROUP BY ALL)
SELECT s.contest_id, s.party, m.model, s.seats, CAST(COALESCE(c.elected, 0) AS BIGINT) AS elected,
       CAST(COALESCE(c.elected, 0) - s.seats AS BIGINT) AS surplus
FROM seated s CROSS JOIN models m LEFT JOIN cnt c USING (contest_id, party, model)"""


def _method_seats(method: str) -> str:
    return ("WITH" + QUALIFIED_CTE + quotients_cte(f"'{method}'", "NULL") +
            "\nSELECT contest_id, party, votes, seats FROM seated")


METHOD_COMPARISON_SQL = f"""
WITH sl AS ({_method_seats('sainte_lague')}),
dh AS ({_method_seats('dhondt')}),
hh AS ({_method_seats('huntington_hill')}),
ad AS ({_method_seats('adams')})
SELECT sl.contest_id, sl.party, sl.votes, sl.seats AS sainte_lague, dh.seats AS dhondt,
       hh.seats AS huntington_hill, ad.seats AS adams
FROM sl JOIN dh USING (contest_id, party) JOIN hh USING (contest_id, party) JOIN ad USING (contest_id, party)"""

# House sizes 1..N: the quotient table restricted to k <= n, ranked per house size.
SEAT_COUNT_SENSITIVITY_SQL = "WITH" + QUALIFIED_CTE + """,
sizes AS (SELECT q.*, unnest(range(1, q.total_seats + 1)) AS house_size FROM qual q),
qk AS (SELECT s.*, unnest(range(1, s.house_size + 1)) AS k FROM sizes s),
qd AS (
  SELECT *, CASE WHEN k = 1 AND first_divisor IS NOT NULL THEN first_divisor
                 WHEN seat_method = 'sainte_lague' THEN CAST(k AS DOUBLE) - 0.5
                 WHEN seat_method = 'dhondt' THEN CAST(k AS DOUBLE)
                 WHEN seat_method = 'huntington_hill' THEN sqrt(CAST(k AS DOUBLE) * (k - 1))
                 WHEN seat_method = 'adams' THEN CAST(k AS DOUBLE) - 1 END AS d
  FROM qk),
qr AS (SELECT *, CASE WHEN d = 0 THEN CASE WHEN votes > 0 THEN 'inf'::DOUBLE END ELSE votes / d END AS raw
       FROM qd),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id, house_size
                               ORDER BY raw DESC NULLS LAST, party, k) AS seat_no FROM qr)
SELECT contest_id, CAST(house_size AS INTEGER) AS house_size, party,
       CAST(COUNT(*) FILTER (WHERE seat_no <= house_size AND votes > 0) AS BIGINT) AS seats
FROM ranked GROUP BY ALL"""

THRESHOLD_SENSITIVITY_SQL = "WITH" + QUALIFIED_CTE.replace(
    "WHERE COALESCE(p.vote_share >= c.threshold, p.vote_share IS NULL))",
    "WHERE COALESCE(p.vote_share >= t.threshold, p.vote_share IS NULL))").replace(
    "SELECT p.*, c.total_seats, c.seat_method, c.first_divisor,\n"
    "         SUM(p.votes) OVER (PARTITION BY p.contest_id) AS qv\n"
    "  FROM party_totals p JOIN contests c USING (contest_id)",
    "SELECT p.contest_id || '|' || t.threshold AS contest_id, p.contest_id AS real_contest,\n"
    "         t.threshold, p.party, p.votes, p.vote_share, c.total_seats, c.seat_method, c.first_divisor,\n"
    "         SUM(p.votes) OVER (PARTITION BY p.contest_id, t.threshold) AS qv\n"
    "  FROM party_totals p JOIN contests c USING (contest_id)\n"
    "  CROSS JOIN (SELECT unnest([0.0, 0.03, 0.05, 0.10]::DOUBLE[]) AS threshold) t") + quotients_cte() + """
SELECT real_contest AS contest_id, threshold, party, seats FROM seated"""

# Final votes, share and place of each party per precinct.
PRECINCT_RESULTS_SQL = "WITH" + VOTE_TABLE_CTE + """,
pp AS (SELECT contest_id, precinct_id, party, CAST(SUM(COALESCE(votes, 0)) AS BIGINT) AS votes
       FROM cur GROUP BY ALL)
SELECT contest_id, precinct_id, party, votes,
       CASE WHEN SUM(votes) OVER w = 0 THEN NULL ELSE votes / SUM(votes) OVER w END AS vote_share,
       CAST(rank() OVER (w ORDER BY votes DESC) AS INT) AS place
FROM pp WINDOW w AS (PARTITION BY contest_id, precinct_id)"""

# Delivery audit of the precinct reports per contest (late: 24 hours or more).
DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT contest_id, precinct_id, party, list_position, report_id, count(*) AS copies,
         any_value(revision) AS revision, any_value(received_at) AS received_at,
         any_value(reported_at) AS reported_at, any_value(votes) AS votes
  FROM precinct_reports GROUP BY 1, 2, 3, 4, 5),
a AS (
  SELECT *,
         row_number() OVER (PARTITION BY contest_id, precinct_id, party, list_position
                            ORDER BY revision DESC, received_at DESC, report_id DESC) = 1 AS cur,
         COALESCE(max(revision) OVER (PARTITION BY contest_id, precinct_id, party, list_position
                                      ORDER BY received_at, report_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > revision,
                  false) AS ooo,
         epoch_us(received_at) - epoch_us(reported_at) AS delay
  FROM r)
SELECT contest_id, count(*) AS reports, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE cur) AS counting_units, count(*) FILTER (WHERE NOT cur) AS superseded,
       count(*) FILTER (WHERE ooo) AS out_of_order,
       count(*) FILTER (WHERE delay >= 24 * 3600000000) AS late,
       count(*) FILTER (WHERE votes IS NULL) AS null_votes,
       count(*) FILTER (WHERE votes IS NULL AND cur) AS null_votes_current,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM a GROUP BY 1"""

# Each party's five precincts of highest vote share.
PARTY_STRONGHOLDS_SQL = "WITH" + VOTE_TABLE_CTE + """,
pp AS (SELECT contest_id, precinct_id, party, CAST(SUM(COALESCE(votes, 0)) AS BIGINT) AS votes
       FROM cur GROUP BY ALL),
sh AS (SELECT *, CASE WHEN SUM(votes) OVER (PARTITION BY contest_id, precinct_id) = 0 THEN NULL
                      ELSE votes / SUM(votes) OVER (PARTITION BY contest_id, precinct_id) END AS vote_share
       FROM pp),
rk AS (SELECT *, row_number() OVER (PARTITION BY contest_id, party
                                    ORDER BY vote_share DESC, votes DESC, precinct_id) AS rank
       FROM sh WHERE vote_share IS NOT NULL)
SELECT contest_id, party, CAST(rank AS INT) AS rank, precinct_id, votes, vote_share
FROM rk WHERE rank <= 5"""
