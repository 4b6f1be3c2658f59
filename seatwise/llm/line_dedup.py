"""Remove boilerplate lines that stand on many sites.

Every line's spread is the number of distinct sites that show it. HyperLogLog
sketches per line hash, merged by the aggregation, settle the spread of most
lines; only lines near the threshold are counted exactly. Long lines need fewer
sites than short ones, since they do not come about twice by chance. One copy of
each boilerplate line stays, in the document of the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.llm.common import documents, free_name
from seatwise.session import cut_lineage

SKETCH_ERROR = 0.15
MARGIN = 4            # standard errors on either side of the threshold that are counted exactly
LONG_LINE = 60        # characters, about ten words


def _line_hash(line: Column) -> Column:
    """A hash of the line whose last bit is set for long lines."""
    is_long = (F.length(F.trim(line)) >= LONG_LINE).cast("long")
    return F.xxhash64(F.trim(line)).bitwiseAND(F.lit(-2)).bitwiseOR(is_long)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def widespread_lines(lines: DataFrame, min_sites: int, min_sites_long: int) -> DataFrame:
    """The repeated lines (line, first_id) of ``lines`` (line, site, id) that stand on enough sites.

    That is ``min_sites``, and ``min_sites_long`` for long lines.
    """
    needed = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, min_sites_long).otherwise(min_sites)
    # Rounded down, since the sketch of very few sites can be one short. Lines of one document have no copy to remove.
    low, high = F.floor(needed * (1 - MARGIN * SKETCH_ERROR)), needed * (1 + MARGIN * SKETCH_ERROR)
    sketched = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("spread"),
                                         F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    sketched = cut_lineage(sketched.where((F.col("spread") >= low) & (F.col("first_id") < F.col("last_id")))
                           .drop("last_id"))
    near = sketched.where(F.col("spread") <= high)
    # Distinct before the join: a line in very many documents comes down to one row for each site.
    exact = (lines.select("line", "site").where(F.col("site").isNotNull()).distinct()
             .join(near.select("line"), "line", "left_semi").groupBy("line").count().where(F.col("count") >= needed))
    return (sketched.where(F.col("spread") > high).select("line", "first_id")
            .union(near.join(exact, "line", "left_semi").select("line", "first_id")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source", key: str = "doc_id",
                       counter: str | None = "removed_lines", min_sites_long: int = 3) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more distinct sites.

    Lines of 60 characters or more go from ``min_sites_long`` sites on, if that
    is fewer. Passages on two sites only are mostly pairs of copied documents,
    which are better compared whole. Lines are compared without surrounding blanks; blank lines stay. The
    document of the smallest key keeps its copy of a boilerplate line. Rows
    with a null key or text are unchanged, and null sites do not count. The
    number of removed lines is added in column ``counter`` (replacing one of
    that name) unless that is None; all other columns stay.
    """
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(site).alias("site"),
        F.explode(F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""),
                                               _line_hash))).alias("line"))
    rows = cut_lineage(rows)
    drop, own = free_name(docs, "boilerplate"), free_name(docs, "boilerplate_key")
    # Stored first, so that the join below can split a line that stands in very many documents.
    boilerplate = cut_lineage(widespread_lines(rows, min_sites, min(min_sites, min_sites_long)))
    hits = (rows.join(boilerplate, "line").where(F.col("id") > F.col("first_id"))
            .groupBy(F.col("id").alias(own)).agg(F.collect_set("line").alias(drop)))
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(F.col(drop), _line_hash(x)) | (F.trim(x) == ""))
    joined = docs.join(hits, docs[key] == hits[own], "left")
    out = {"text": F.when(F.col(drop).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))}
    if counter:
        out[counter] = F.when(F.col(drop).isNull(), 0).otherwise(F.size(_lines(F.col("text"))) - F.size(kept))
    return joined.withColumns(out).drop(drop, own)


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """All documents without lines that stand on ten or more sources, or three if the line is long."""
    return remove_boilerplate(documents(spark, base))
