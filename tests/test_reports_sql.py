"""The report jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from seatwise.plans import reports
from seatwise.plans import reports_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (reports.label_parties, sql.LABEL_PARTIES_SQL),
    (reports.recode_attributes, sql.RECODE_ATTRIBUTES_SQL),
    (reports.seat_quota_report, sql.SEAT_QUOTA_REPORT_SQL),
    (reports.votes_by_position, sql.VOTES_BY_POSITION_SQL),
    (reports.seat_vote_scale, sql.SEAT_VOTE_SCALE_SQL),
    (reports.votes_per_seat, sql.VOTES_PER_SEAT_SQL),
    (reports.top_candidates, sql.TOP_CANDIDATES_SQL),
    (reports.mandates_long, sql.MANDATES_LONG_SQL),
    (reports.gender_representation, sql.GENDER_REPRESENTATION_SQL),
    (reports.migration_representation, sql.MIGRATION_REPRESENTATION_SQL),
    (reports.model_comparison, sql.MODEL_COMPARISON_SQL),
    (reports.model_disagreements, sql.MODEL_DISAGREEMENTS_SQL),
    (reports.elected_counts, sql.ELECTED_COUNTS_SQL),
    (reports.method_comparison, sql.METHOD_COMPARISON_SQL),
    (reports.seat_count_sensitivity, sql.SEAT_COUNT_SENSITIVITY_SQL),
    (reports.threshold_sensitivity, sql.THRESHOLD_SENSITIVITY_SQL),
    (reports.precinct_results, sql.PRECINCT_RESULTS_SQL),
    (reports.delivery_audit, sql.DELIVERY_AUDIT_SQL),
    (reports.party_strongholds, sql.PARTY_STRONGHOLDS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_job_matches_sql(spark, data_root, scale, job, statement):
    base = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, base), base, statement)
