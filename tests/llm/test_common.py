from pyspark.sql import functions as F

from seatwise.llm.common import bounded_groups, sample_ids


def test_sample_takes_the_wanted_rows_of_every_group(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.when(F.col("id") % 100 > 0, "large").otherwise("small").alias("group"))
    rows = rows.union(spark.createDataFrame([(None, "large"), (-1, None), (-2, "one")], "key long, group string"))
    sizes = {r.group: r["count"] for r in sample_ids(rows, "key", "group", 150).groupBy("group").count().collect()}
    assert sizes == {"large": 150, "small": 150, "one": 1}
    assert sample_ids(rows.limit(0), "key", "group", 5).count() == 0


def test_all_members_of_a_split_group_meet(spark):
    rows = spark.range(60).select(F.lit(1).alias("key"), "id").union(spark.createDataFrame([(2, 99)], "key int, id long"))
    groups = bounded_groups(rows, ["key"], "id", 20).groupBy("key", "block_a", "block_b").agg(F.collect_list("id").alias("ids"))
    met = {(a, b) for r in groups.collect() for a in r.ids for b in r.ids}
    assert met == {(a, b) for a in range(60) for b in range(60)}
