"""Cleaning operators for hand-made inputs: candidate attributes, party
labels and frames whose headers are spelled differently."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import recode_gender, recode_migration, strip_first_die

# Header spellings seen in hand-annotated candidate workbooks, mapped to the
# canonical column names.
ATTRIBUTE_ALIASES = {"weibl.": "weiblich"}

ROSTER_COLUMNS = ("contest_id", "party", "list_position", "candidate", "weiblich", "migration", "sheet")


def union_contests(frames: Iterable[DataFrame], aliases: Mapping[str, str] | None = None,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Stack frames by column name after renaming alias spellings.

    A column missing from a frame becomes NULL; repeated rows are kept.  With
    ``columns`` the result is projected to those columns in that order.
    """
    aliases = dict(aliases or {})
    renamed = []
    for frame in frames:
        mapping = {c: aliases[c] for c in frame.columns if c in aliases}
        renamed.append(frame.withColumnsRenamed(mapping) if mapping else frame)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)
    if columns is not None:
        cols = list(columns)
        missing = [c for c in cols if c not in stacked.columns]
        for c in missing:
            stacked = stacked.withColumn(c, F.lit(None).cast("string"))
        stacked = stacked.select(*cols)
    return stacked


def recode_attributes(roster: DataFrame) -> DataFrame:
    """Gender ('w', 'm' or NULL) and migration ('nein' when blank) per roster row."""
    return roster.select("contest_id", "party", "list_position", "candidate",
                         recode_gender("weiblich").alias("gender"),
                         recode_migration("migration").alias("migration"))


def distinct_attributes(roster: DataFrame) -> DataFrame:
    """Recoded attributes with repeated roster rows counted once."""
    return recode_attributes(roster.distinct())


def label_parties(contest_parties: DataFrame, parties: DataFrame) -> DataFrame:
    """Attach label, colour and sort order from the party lookup.

    ``contest_parties`` has (contest_id, party).  A party in the lookup with no
    label gets its name with the first 'DIE ' removed; a party missing from the
    lookup keeps its name, with NULL colour and NULL sort order.
    """
    lookup = parties.select("party", F.col("label").alias("_label"), "color", "sort_order",
                            F.lit(True).alias("_known"))
    joined = contest_parties.join(lookup, "party", "left")
    label = (F.when(F.col("_known").isNull(), F.col("party"))
             .otherwise(F.coalesce(F.col("_label"), strip_first_die("party"))))
    return joined.select("contest_id", "party", label.alias("label"), "color",
                         F.col("sort_order").cast("int").alias("sort_order"))
