"""Candidates who stand again in their district, linked by name from election to election."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["contest_id", "party", "list_position"]


def name_key(name: str) -> Column:
    """A name without white space, case and the title 'Dr.' before the given names; equal keys are one person."""
    return F.regexp_replace(F.lower(F.regexp_replace(name, r"(?U)\s+", "")), r",dr\.", ",")


def candidate_careers(roster: DataFrame, mandates: DataFrame, contests: DataFrame, districts: DataFrame) -> DataFrame:
    """Every candidacy of someone who stood in the district before, next to the latest earlier one.

    ``roster`` names the candidates of each party's list, ``mandates`` has their
    outcome ``person_first``. Elections follow each other by their first
    election day. Left out are contests without a district_code, places whose
    roster rows name different people, and names that several candidacies
    share in one district and election, since these cannot be told apart.
    """
    day = F.min("election_day").over(Window.partitionBy("election_id"))
    held = contests.select("contest_id", F.struct(day.alias("day"), "election_id").alias("election")).join(
        districts.dropna(subset=["district_code"]), "contest_id")
    key = F.col("name")
    people = (roster.select(*PLACE, "candidate", name_key("candidate").alias("name")).groupBy(*PLACE)
              .agg(F.min("candidate").alias("candidate"), F.min(key).alias("name"), F.max(key).alias("other"))
              .where("name = other").drop("other").join(held, "contest_id"))
    namesakes = F.count("*").over(Window.partitionBy("district_code", "name", "election"))
    won = mandates.where(F.col("person_first").isin("person", "list")).select(*PLACE, F.lit(True).alias("won"))
    alone = (people.withColumn("namesakes", namesakes).where("namesakes = 1").join(won, PLACE, "left")
             .withColumn("elected", F.coalesce("won", F.lit(False))))
    before = F.lag(F.struct(*PLACE, "elected")).over(Window.partitionBy("district_code", "name").orderBy("election"))
    return (alone.withColumn("before", before).where("before is not null")
            .select(*PLACE, "candidate", "elected", F.col("before.contest_id").alias("previous_contest"),
                    F.col("before.party").alias("previous_party"), F.col("before.list_position").alias("previous_position"),
                    F.col("before.elected").alias("previous_elected")))
