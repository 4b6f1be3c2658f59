"""Reference SQL (DuckDB dialect) for the seat jobs, over the raw tables
registered as views under their own names.  The tests run each statement and
compare it with the Spark job of the same name.  Statements are composed from
shared common-table expressions, one per step of the allocation chain."""

# Current precinct counts and the contest vote table.
VOTE_TABLE_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY contest_id, precinct_id, party, list_position
                                 ORDER BY revision DESC, received_at DESC, report_id DESC) AS rn
    FROM precinct_reports) WHERE rn = 1),
results AS (
  SELECT contest_id, party, list_position, CAST(SUM(COALESCE(votes, 0)) AS BIGINT) AS votes
  FROM cur GROUP BY ALL)"""

# Party totals, shares and the qualified parties with their contest parameters.
QUALIFIED_CTE = VOTE_TABLE_CTE + """,
totals AS (
  SELECT contest_id, party, CAST(SUM(votes) AS BIGINT) AS votes FROM results GROUP BY ALL),
party_totals AS (
  SELECT contest_id, party, votes,
         CASE WHEN SUM(votes) OVER (PARTITION BY contest_id) = 0 THEN NULL
              ELSE votes / SUM(votes) OVER (PARTITION BY contest_id) END AS vote_share
  FROM totals),
qual AS (
  SELECT p.*, c.total_seats, c.seat_method, c.first_divisor,
         SUM(p.votes) OVER (PARTITION BY p.contest_id) AS qv
  FROM party_totals p JOIN contests c USING (contest_id)
  WHERE COALESCE(p.vote_share >= c.threshold, p.vote_share IS NULL))"""


def quotients_cte(method: str = "seat_method", first_divisor: str = "first_divisor") -> str:
    """Quotient rows of the qualified parties for a method column or literal."""
    return f""",
qk AS (SELECT q.*, unnest(range(1, q.total_seats + 1)) AS k FROM qual q),
qd AS (
  SELECT *, CASE WHEN k = 1 AND {first_divisor} IS NOT NULL THEN CAST({first_divisor} AS DOUBLE)
                 WHEN {method} = 'sainte_lague' THEN CAST(k AS DOUBLE) - 0.5
                 WHEN {method} = 'dhondt' THEN CAST(k AS DOUBLE)
                 WHEN {method} = 'huntington_hill' THEN sqrt(CAST(k AS DOUBLE) * (k - 1))
                 WHEN {method} = 'adams' THEN CAST(k AS DOUBLE) - 1 END AS d
  FROM qk),
qr AS (
  SELECT *,
    CASE WHEN d = 0 THEN CASE WHEN votes > 0 THEN 'inf'::DOUBLE END ELSE votes / d END AS raw,
    CASE WHEN d = 0 THEN CASE WHEN votes > 0 THEN 'inf'::DOUBLE END
         ELSE (CASE WHEN qv > 0 THEN votes / qv END) / d END AS quotient
  FROM qd),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id ORDER BY raw DESC NULLS LAST, party, k) AS seat_no
  FROM qr),
won AS (
  SELECT contest_id, party,
         COUNT(*) FILTER (WHERE seat_no <= total_seats AND votes > 0) AS seats
  FROM ranked GROUP BY ALL),
seated AS (
  SELECT q.*, CAST(COALESCE(w.seats, 0) AS BIGINT) AS seats
  FROM qual q LEFT JOIN won w USING (contest_id, party))"""


PARTY_TOTALS_SQL = "WITH" + QUALIFIED_CTE + "\nSELECT contest_id, party, votes, vote_share FROM party_totals"

QUALIFIED_PARTIES_SQL = "WITH" + QUALIFIED_CTE + "\nSELECT contest_id, party, votes, vote_share FROM qual WHERE vote_share IS NOT NULL"

IDEAL_SEATS_SQL = ("WITH" + QUALIFIED_CTE +
                   "\nSELECT contest_id, party, votes, votes / qv * total_seats AS ideal_seats FROM qual")

QUALIFIED_ROWS_SQL = ("WITH" + QUALIFIED_CTE + """
SELECT r.contest_id, r.party, r.list_position, r.votes FROM results r
WHERE (r.contest_id, r.party) IN (SELECT (contest_id, party) FROM qual)""")

PARTY_SEATS_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() + """
SELECT contest_id, party, votes, vote_share,
       CASE WHEN qv > 0 THEN votes / qv * total_seats END AS ideal_seats, seats FROM seated""")


def _fixed_method_sql(method: str, first_divisor: str = "NULL") -> str:
    return ("WITH" + QUALIFIED_CTE + quotients_cte(f"'{method}'", first_divisor) +
            "\nSELECT contest_id, party, votes, seats FROM seated")


APPORTION_SAINTE_LAGUE_SQL = _fixed_method_sql("sainte_lague")
APPORTION_DHONDT_SQL = _fixed_method_sql("dhondt")
APPORTION_HUNTINGTON_HILL_SQL = _fixed_method_sql("huntington_hill")
APPORTION_ADAMS_SQL = _fixed_method_sql("adams")
APPORTION_FIRST_DIVISOR_SQL = _fixed_method_sql("sainte_lague", "0.7")

QUOTIENT_TABLE_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() +
                      "\nSELECT contest_id, party, CAST(k AS INTEGER) AS k, quotient, "
                      "CAST(seat_no AS INTEGER) AS seat_no FROM ranked")

LAST_SEAT_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() + """
SELECT q.contest_id, q.party,
       CASE WHEN q.total_seats >= 1 THEN COALESCE(
         (SELECT bool_or(r.seat_no = r.total_seats) FROM ranked r
          WHERE r.contest_id = q.contest_id AND r.party = q.party), false) END AS last_seat
FROM qual q""")

SECOND_LAST_SEAT_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() + """
SELECT q.contest_id, q.party,
       CASE WHEN q.total_seats >= 2 THEN COALESCE(
         (SELECT bool_or(r.seat_no = r.total_seats - 1) FROM ranked r
          WHERE r.contest_id = q.contest_id AND r.party = q.party), false) END AS second_last_seat
FROM qual q""")

LAST_QUOTIENT_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() + """
SELECT q.contest_id,
       (SELECT max(r.quotient) FROM ranked r
        WHERE r.contest_id = q.contest_id AND r.seat_no = r.total_seats) AS last_quotient
FROM (SELECT DISTINCT contest_id FROM qual) q""")

SECOND_LAST_QUOTIENT_SQL = ("WITH" + QUALIFIED_CTE + quotients_cte() + """
SELECT q.contest_id,
       (SELECT max(r.quotient) FROM ranked r
        WHERE r.contest_id = q.contest_id AND r.seat_no = r.total_seats - 1) AS second_last_quotient
FROM (SELECT DISTINCT contest_id FROM qual) q""")

# Bank votes, bank seats and bank quotas.
BANKS_CTE = QUALIFIED_CTE + quotients_cte() + """,
bank_votes AS (
  SELECT contest_id, party, CASE WHEN list_position = 0 THEN 'list' ELSE 'person' END AS bank,
         CAST(SUM(votes) AS BIGINT) AS votes
  FROM results GROUP BY ALL),
bk AS (
  SELECT b.*, s.seats AS party_seats, SUM(b.votes) OVER (PARTITION BY b.contest_id, b.party) AS pv
  FROM bank_votes b JOIN seated s USING (contest_id, party)),
bkk AS (SELECT b.*, unnest(range(1, b.party_seats + 1)) AS k FROM bk b),
bkr AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id, party
                               ORDER BY votes / (k - 0.5)::DOUBLE DESC, bank, k) AS seat_no
  FROM bkk),
bkw AS (
  SELECT contest_id, party, bank,
         COUNT(*) FILTER (WHERE seat_no <= party_seats AND votes > 0) AS seats
  FROM bkr GROUP BY ALL),
bank_seats AS (
  SELECT b.contest_id, b.party, b.bank, b.votes, b.party_seats,
         CASE WHEN pv > 0 THEN b.votes / pv * b.party_seats END AS ideal_seats,
         CAST(COALESCE(w.seats, 0) AS BIGINT) AS seats
  FROM bk b LEFT JOIN bkw w USING (contest_id, party, bank)),
quotas AS (
  SELECT contest_id, party,
         CAST(COALESCE(SUM(seats) FILTER (WHERE bank = 'list'), 0) AS BIGINT) AS list_seats,
         CAST(COALESCE(SUM(seats) FILTER (WHERE bank = 'person'), 0) AS BIGINT) AS person_seats
  FROM bank_seats GROUP BY ALL)"""

BANK_VOTES_SQL = "WITH" + BANKS_CTE + "\nSELECT contest_id, party, bank, votes FROM bank_votes"
BANK_SEATS_SQL = "WITH" + BANKS_CTE + "\nSELECT * FROM bank_seats"
BANK_QUOTAS_SQL = "WITH" + BANKS_CTE + "\nSELECT * FROM quotas"

# Candidates, vote ranks and the four outcomes.
MANDATES_CTE = BANKS_CTE + """,
cand AS (
  SELECT r.contest_id, r.party, r.list_position, r.votes,
         CAST(rank() OVER (PARTITION BY r.contest_id, r.party ORDER BY r.votes DESC) AS INTEGER) AS vote_rank,
         q.list_seats, q.person_seats
  FROM results r LEFT JOIN quotas q USING (contest_id, party)
  WHERE r.list_position >= 1),
cand2 AS (
  SELECT *,
    rank() OVER (PARTITION BY contest_id, party, vote_rank <= person_seats ORDER BY list_position) AS r_pf,
    rank() OVER (PARTITION BY contest_id, party, list_position <= list_seats ORDER BY votes DESC) AS r_lf
  FROM cand),
mandates AS (
  SELECT contest_id, party, list_position, votes, vote_rank, list_seats, person_seats,
    CASE WHEN list_seats IS NULL THEN NULL WHEN vote_rank <= person_seats THEN 'person'
         WHEN r_pf <= list_seats THEN 'list' ELSE 'none' END AS person_first,
    CASE WHEN list_seats IS NULL THEN NULL WHEN list_position <= list_seats THEN 'list'
         WHEN r_lf <= person_seats THEN 'person' ELSE 'none' END AS list_first,
    CASE WHEN list_seats IS NULL THEN NULL WHEN list_position <= list_seats + person_seats THEN 'list'
         ELSE 'none' END AS list_only,
    CASE WHEN list_seats IS NULL THEN NULL WHEN vote_rank <= list_seats + person_seats THEN 'person'
         ELSE 'none' END AS rank_only
  FROM cand2)"""

VOTE_RANK_SQL = ("WITH" + MANDATES_CTE +
                 "\nSELECT contest_id, party, list_position, votes, vote_rank FROM cand")
CANDIDATE_MANDATES_SQL = "WITH" + MANDATES_CTE + "\nSELECT * FROM mandates"
ELECT_PERSON_FIRST_SQL = ("WITH" + MANDATES_CTE +
                          "\nSELECT contest_id, party, list_position, person_first AS outcome FROM mandates")
ELECT_LIST_FIRST_SQL = ("WITH" + MANDATES_CTE +
                        "\nSELECT contest_id, party, list_position, list_first AS outcome FROM mandates")
ELECT_LIST_ONLY_SQL = ("WITH" + MANDATES_CTE +
                       "\nSELECT contest_id, party, list_position, list_only AS outcome FROM mandates")
ELECT_RANK_ONLY_SQL = ("WITH" + MANDATES_CTE +
                       "\nSELECT contest_id, party, list_position, rank_only AS outcome FROM mandates")

NTH_LOWEST_SQL = ("WITH" + MANDATES_CTE + """,
pos AS (
  SELECT c.contest_id, c.party, c.vote_rank,
         row_number() OVER (PARTITION BY c.contest_id, c.party ORDER BY c.vote_rank, c.list_position) AS p
  FROM cand c)
SELECT q.contest_id, q.party, q.person_seats,
  CAST(CASE WHEN q.person_seats = 0 THEN 0
       ELSE (SELECT max(vote_rank) FROM pos
             WHERE pos.contest_id = q.contest_id AND pos.party = q.party AND pos.p = q.person_seats)
       END AS INTEGER) AS cutoff
FROM quotas q""")
