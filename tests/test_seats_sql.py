"""The seat jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from seatwise.plans import seats
from seatwise.plans import seats_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (seats.party_totals, sql.PARTY_TOTALS_SQL),
    (seats.apply_threshold, sql.QUALIFIED_PARTIES_SQL),
    (seats.ideal_seats, sql.IDEAL_SEATS_SQL),
    (seats.qualified_rows, sql.QUALIFIED_ROWS_SQL),
    (seats.party_seats, sql.PARTY_SEATS_SQL),
    (seats.apportion_sainte_lague, sql.APPORTION_SAINTE_LAGUE_SQL),
    (seats.apportion_dhondt, sql.APPORTION_DHONDT_SQL),
    (seats.apportion_huntington_hill, sql.APPORTION_HUNTINGTON_HILL_SQL),
    (seats.apportion_adams, sql.APPORTION_ADAMS_SQL),
    (seats.apportion_first_divisor, sql.APPORTION_FIRST_DIVISOR_SQL),
    (seats.quotient_table_by_contest_method, sql.QUOTIENT_TABLE_SQL),
    (seats.last_seat, sql.LAST_SEAT_SQL),
    (seats.second_last_seat, sql.SECOND_LAST_SEAT_SQL),
    (seats.last_quotient, sql.LAST_QUOTIENT_SQL),
    (seats.second_last_quotient, sql.SECOND_LAST_QUOTIENT_SQL),
    (seats.bank_votes, sql.BANK_VOTES_SQL),
    (seats.bank_seats, sql.BANK_SEATS_SQL),
    (seats.bank_quotas, sql.BANK_QUOTAS_SQL),
    (seats.vote_rank, sql.VOTE_RANK_SQL),
    (seats.nth_lowest, sql.NTH_LOWEST_SQL),
    (seats.candidate_mandates, sql.CANDIDATE_MANDATES_SQL),
    (seats.elect_person_first, sql.ELECT_PERSON_FIRST_SQL),
    (seats.elect_list_first, sql.ELECT_LIST_FIRST_SQL),
    (seats.elect_list_only, sql.ELECT_LIST_ONLY_SQL),
    (seats.elect_rank_only, sql.ELECT_RANK_ONLY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seat_job_matches_sql(spark, data_root, scale, job, statement):
    base = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, base), base, statement)
