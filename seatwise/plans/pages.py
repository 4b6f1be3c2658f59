"""Result-page jobs: table extraction, cleaning steps, ingest into a stored
vote table (also incrementally), and the election-night job from pages to
candidate outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import pages as pg
from seatwise.session import cut_lineage
from seatwise.sources import html, tables


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    """Parsed page rows, materialised once so the Python parse runs once per page."""
    return cut_lineage(html.parse_pages(tables.result_pages(spark, base)))


def _complete(spark: SparkSession, base: str) -> DataFrame:
    return pg.complete_rows(_parsed(spark, base))


def html_tables(spark: SparkSession, base: str) -> DataFrame:
    return html.html_tables(tables.result_pages(spark, base))


def drop_summary_rows(spark: SparkSession, base: str) -> DataFrame:
    return pg.drop_summary_rows(_complete(spark, base)).select(
        "page_id", "row_no", "nr", "name", "votes_text")


def parse_counts(spark: SparkSession, base: str) -> DataFrame:
    kept = pg.drop_summary_rows(_complete(spark, base))
    return pg.parse_counts(kept).select("page_id", "row_no", F.col("list_position").cast("int"),
                                        F.col("votes").cast("long"))


def segment_blocks(spark: SparkSession, base: str) -> DataFrame:
    counted = pg.parse_counts(pg.drop_summary_rows(_complete(spark, base)))
    return pg.segment_blocks(counted).select("page_id", "row_no", "block_no")


def party_directory(spark: SparkSession, base: str) -> DataFrame:
    return pg.party_directory(_complete(spark, base))


def normalize_results(spark: SparkSession, base: str) -> DataFrame:
    return pg.normalize_results(_complete(spark, base))
