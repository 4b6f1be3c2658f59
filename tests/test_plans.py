"""Shapes of the physical plans that keep the jobs cheap on large inputs.

Plans are taken with adaptive execution off, so they show what the planner
itself picks; each check names the property a regression would break.
"""

from __future__ import annotations

import re

import pytest

from seatwise.plans import covoting, reports, seats


@pytest.fixture()
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    """Hash/range/single-partition exchanges, reused ones not counted twice."""
    return re.findall(r"^\W*Exchange (\w+partitioning\([^)]*\)|SinglePartition)", plan, re.M)


def test_ballots_shuffle_once_by_voter(spark, small_dir, static_plans):
    plan = _plan(covoting.ballot_pattern_counts(spark, small_dir))
    ballot_exchanges = [e for e in _shuffles(plan) if "voter_id" in e]
    assert len(ballot_exchanges) == 1 and ballot_exchanges[0].startswith("hashpartitioning(voter_id")
    # The per-ballot aggregate reuses that partitioning: no exchange keyed on (contest, voter).
    assert not any(re.match(r"hashpartitioning\(contest_id#\d+L?, voter_id", e) for e in _shuffles(plan))


def test_ballot_scan_reads_only_used_columns(spark, small_dir, static_plans):
    plan = _plan(covoting.party_pairs(spark, small_dir))
    schemas = re.findall(r"ballots\.parquet\].*?ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "counted_at" not in schema and "precinct_id" not in schema


def test_pair_counts_combine_before_shuffle(spark, small_dir, static_plans):
    plan = _plan(covoting.party_pairs(spark, small_dir))
    assert "partial_count(1)" in plan


def test_strongholds_limit_before_shuffle(spark, small_dir, static_plans):
    plan = _plan(reports.party_strongholds(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_margins_need_no_join(spark, small_dir, static_plans):
    plan = _plan(seats.seat_change_margins(spark, small_dir))
    assert "SortMergeJoin" not in plan
    assert len(_shuffles(plan)) <= 2


def test_representation_plans_outcomes_once(spark, small_dir, static_plans):
    plan = _plan(reports.gender_representation(spark, small_dir))
    assert "ReusedExchange" not in plan
    assert len(_shuffles(plan)) <= 9
