"""Reference SQL (DuckDB dialect) for the co-voting jobs."""


def _stripped(column: str) -> str:
    """``column`` without leading and trailing white space."""
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


PARTY = _stripped("party")
B_PARTY = _stripped("b.party")

# Distinct ballot rows, the over-vote check per ballot, and each row's status.
VALIDATED_CTE = """
b AS (SELECT DISTINCT contest_id, voter_id, vote_no, party, list_position FROM ballots),
over AS (SELECT voter_id, (max(vote_no) > 5 OR count(*) > 5) AS ov FROM b GROUP BY 1),
cp AS (SELECT contest_id, """ + PARTY + """ AS party, max(list_position) AS mx
       FROM candidates GROUP BY 1, 2),
validated AS (
  SELECT b.contest_id, b.voter_id, b.vote_no, b.party, b.list_position,
         CASE WHEN o.ov THEN 'overvote' WHEN b.party IS NULL THEN 'blank'
              WHEN cp.party IS NULL THEN 'unknown_party'
              WHEN b.list_position IS NULL OR b.list_position > cp.mx THEN 'bad_position'
              ELSE 'valid' END AS status
  FROM b JOIN over o USING (voter_id)
  LEFT JOIN cp ON cp.contest_id = b.contest_id AND cp.party = """ + B_PARTY + """)"""

# Ordered party pairs with n_x, n_y, n_xy and N.
PAIRS_CTE = VALIDATED_CTE + """,
vs AS (SELECT DISTINCT contest_id, voter_id, """ + PARTY + """ AS party
       FROM validated WHERE status = 'valid'),
cnt AS (SELECT a.contest_id, a.party AS party_x, b.party AS party_y, count(*) AS n_xy
        FROM vs a JOIN vs b ON a.contest_id = b.contest_id AND a.voter_id = b.voter_id GROUP BY ALL),
nall AS (SELECT contest_id, count(DISTINCT voter_id) AS n FROM validated
         WHERE status <> 'overvote' GROUP BY 1),
parties AS (SELECT DISTINCT contest_id, party FROM cp),
pairs AS (
  SELECT x.contest_id, x.party AS party_x, y.party AS party_y,
         CAST(COALESCE(nx.n_xy, 0) AS BIGINT) AS n_x, CAST(COALESCE(ny.n_xy, 0) AS BIGINT) AS n_y,
         CAST(COALESCE(c.n_xy, 0) AS BIGINT) AS n_xy, CAST(COALESCE(nall.n, 0) AS BIGINT) AS n_all
  FROM parties x JOIN parties y USING (contest_id)
  LEFT JOIN cnt c ON c.contest_id = x.contest_id AND c.party_x = x.party AND c.party_y = y.party
  LEFT JOIN cnt nx ON nx.contest_id = x.contest_id AND nx.party_x = x.party AND nx.party_y = x.party
  LEFT JOIN cnt ny ON ny.contest_id = x.contest_id AND ny.party_x = y.party AND ny.party_y = y.party
  LEFT JOIN nall ON nall.contest_id = x.contest_id),
m AS (
  SELECT contest_id, party_x, party_y, n_xy AS num,
         CASE WHEN n_x = 0 THEN NULL ELSE n_xy / n_x END AS frac_x,
         CASE WHEN n_y = 0 THEN NULL ELSE n_xy / n_y END AS frac_y,
         CASE WHEN n_x + n_y - n_xy = 0 THEN NULL ELSE n_xy / (n_x + n_y - n_xy) END AS joint,
         CASE WHEN n_all = 0 THEN NULL ELSE n_xy / n_all END AS frac_all,
         CASE WHEN n_x = 0 THEN NULL ELSE 1 - n_xy / n_x END AS dissim_x,
         CASE WHEN n_x + n_y - n_xy = 0 THEN NULL ELSE 1 - n_xy / (n_x + n_y - n_xy) END AS dissim_sym
  FROM pairs)"""

BALLOTS_VALIDATION_SQL = "WITH" + VALIDATED_CTE + "\nSELECT * FROM validated"

VOTER_PARTY_MATRIX_SQL = "WITH" + VALIDATED_CTE + """
SELECT contest_id, voter_id, """ + PARTY + """ AS party, count(*) AS votes
FROM validated WHERE status = 'valid' GROUP BY ALL"""

PARTY_PAIRS_SQL = "WITH" + PAIRS_CTE + "\nSELECT * FROM pairs"

PARTY_OVERLAP_REPORT_SQL = "WITH" + PAIRS_CTE + "\nSELECT * FROM m"


def _measure_sql(column: str) -> str:
    return "WITH" + PAIRS_CTE + f"\nSELECT contest_id, party_x, party_y, {column} AS value FROM m"


NUM_COVOTERS_SQL = _measure_sql("num")
FRAC_COVOTERS_X_SQL = _measure_sql("frac_x")
FRAC_COVOTERS_Y_SQL = _measure_sql("frac_y")
FRAC_COVOTERS_JOINT_SQL = _measure_sql("joint")
FRAC_COVOTERS_ALL_SQL = _measure_sql("frac_all")
DISSIM_VOTERS_X_SQL = _measure_sql("dissim_x")
DISSIM_VOTERS_SYM_SQL = _measure_sql("dissim_sym")

# Ballots per contest and number of parties chosen, by list/personal mix.
BALLOT_PATTERN_COUNTS_SQL = "WITH" + VALIDATED_CTE + """,
pb AS (
  SELECT contest_id, voter_id,
         count(DISTINCT CASE WHEN status = 'valid' THEN """ + PARTY + """ END) AS n_parties,
         bool_or(status = 'valid' AND list_position = 0) AS has_list,
         bool_or(status = 'valid' AND list_position > 0) AS has_personal
  FROM validated WHERE status <> 'overvote' GROUP BY 1, 2)
SELECT contest_id, CAST(n_parties AS INT) AS n_parties, count(*) AS ballots,
       count(*) FILTER (WHERE has_list AND NOT has_personal) AS list_only,
       count(*) FILTER (WHERE has_personal AND NOT has_list) AS personal_only,
       count(*) FILTER (WHERE has_list AND has_personal) AS mixed,
       count(*) / sum(count(*)) OVER (PARTITION BY contest_id) AS share
FROM pb GROUP BY 1, 2"""

# Per party: its voters, those who gave it all their valid votes, mean votes given.
PARTY_LOYALTY_SQL = "WITH" + VALIDATED_CTE + """,
m AS (SELECT contest_id, voter_id, """ + PARTY + """ AS party, count(*) AS votes
      FROM validated WHERE status = 'valid' GROUP BY ALL),
t AS (SELECT *, votes = sum(votes) OVER (PARTITION BY contest_id, voter_id) AS loyal FROM m)
SELECT contest_id, party, count(*) AS voters, count(*) FILTER (WHERE loyal) AS loyal,
       count(*) FILTER (WHERE loyal) / count(*) AS loyal_share, avg(votes) AS mean_votes
FROM t GROUP BY 1, 2"""
