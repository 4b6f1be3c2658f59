"""Tasks must not grow with the tables: more rows give more tasks, and large houses few quotients."""

from pyspark.sql import functions as F

from seatwise.functions.partitions import spread
from seatwise.operators import apportionment as ap
from seatwise.operators import covoting as cv


def test_more_rows_give_more_partitions(spark):
    rows = spread(spark.range(4000).selectExpr("id % 1000 as voter"), "voter", task_rows=100)
    assert rows.rdd.getNumPartitions() == 40
    assert rows.select("voter", F.spark_partition_id()).distinct().count() == 1000


def test_ballots_stay_with_their_voters(spark, monkeypatch):
    monkeypatch.setitem(spread.__kwdefaults__, "task_rows", 50)
    ballots = spark.range(1000).selectExpr("'X' as contest_id", "id as voter_id", "1 as vote_no", "'A' as party", "1 as list_position")
    roster = spark.createDataFrame([("X", "A", 1)], "contest_id string, party string, list_position int")
    assert cv.ballots_validation(ballots, roster).rdd.getNumPartitions() == 20


def test_a_large_house_ranks_few_quotients(spark):
    votes = [700_001, 150_003, 90_000, 90_000, 7, 0]
    units = spark.createDataFrame([(m, f"P{i}", v, 50_000) for m in ("sainte_lague", "dhondt", "huntington_hill", "adams")
                                   for i, v in enumerate(votes)], "contest_id string, party string, votes long, total_seats int")
    units = units.withColumn("seat_method", F.col("contest_id"))
    ranked = ap.quotient_table(units).where(F.col("seat_no") <= 50_000).groupBy("contest_id", "party").count()
    want = {(r.contest_id, r.party): r["count"] for r in ranked.collect()}
    got = {(r.contest_id, r.party): r.seats for r in ap.apportion(units).collect()}
    assert {k: v for k, v in got.items() if v} == want and len(got) == 24
    sure = ap._with_sure_seats(units, ["contest_id"], "votes", "total_seats", F.lit(None))
    assert ap._quotient_rows(sure, ["contest_id"], "party", "votes", "total_seats", "seat_method", None, "_sure").count() < 500
