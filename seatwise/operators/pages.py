"""From parsed result pages to the contest vote table.

A result page holds three tables: an overview, the parties (first column,
followed by an empty row and turnout rows) and the candidates.  The
candidate table has one block per party, in the party table's order; each
block is opened by the party's list-vote row ('Parteistimmen', list position
0), followed by one row per candidate, with subtotal rows and repeated header
rows in between.  The n-th block belongs to the n-th party.

All steps work on the parsed rows (see :mod:`seatwise.sources.html`), keyed
by page and row number; windows are partitioned by page, so their size is
bounded by one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import parse_position, parse_votes

# Rows of the candidate table that are not votes of one list or candidate:
# party subtotals, the personal-vote subtotal and the repeated header.
SUMMARY_LABELS = ("Partei + Personenstimmen", "Personenstimmen", "Name, Vorname")

# First-column labels of the party table that are not parties: the header and
# the turnout rows below the party list.
NON_PARTY_LABELS = ("Partei", "Wahlberechtigte", "Wähler:innen", "Ungültige Stimmzettel",
                    "Gültige Stimmen")

# Turnout rows below the party list, in page order, and the column each becomes.
TURNOUT_ROWS = (("Wahlberechtigte", "eligible_voters"), ("Wähler:innen", "voters"),
                ("Ungültige Stimmzettel", "invalid_ballots"), ("Gültige Stimmen", "valid_votes"))

LIST_VOTE_LABEL = "Parteistimmen"
TABLES_PER_PAGE = 3


def complete_rows(parsed: DataFrame) -> DataFrame:
    """Table rows of fetches with status 200 holding all three tables."""
    return parsed.filter((F.col("http_status") == 200) & (F.col("n_tables") >= TABLES_PER_PAGE)
                         & (F.col("table_no") >= 1))


def page_summary(parsed: DataFrame) -> DataFrame:
    """One row per fetched page: page_id, contest_id, fetched_at, http_status, n_tables."""
    return parsed.filter(F.col("table_no") == 0).select(
        "page_id", "contest_id", "fetched_at", "http_status", "n_tables")


def quarantined_fetches(parsed: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the reason: 'http_status' or 'incomplete_tables'."""
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("n_tables") < TABLES_PER_PAGE, F.lit("incomplete_tables")))
    return (page_summary(parsed).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()))


def latest_complete_pages(parsed: DataFrame) -> DataFrame:
    """The latest usable fetch of each contest: (page_id, contest_id)."""
    usable = page_summary(parsed).filter((F.col("http_status") == 200)
                                         & (F.col("n_tables") >= TABLES_PER_PAGE))
    w = Window.partitionBy("contest_id").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (usable.withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") == 1).select("page_id", "contest_id"))


def drop_summary_rows(rows: DataFrame) -> DataFrame:
    """Candidate-table rows without subtotal and repeated-header rows.

    Rows whose second cell is missing stay.  Output: page_id, row_no, nr,
    name, votes_text (and any other columns of ``rows``).
    """
    cand = rows.filter(F.col("table_no") == 3)
    name = F.get(F.col("cells"), 1)
    kept = cand.filter(name.isNull() | ~name.isin(*SUMMARY_LABELS))
    return kept.withColumns({"nr": F.get(F.col("cells"), 0), "name": name,
                             "votes_text": F.get(F.col("cells"), 2)})


def parse_counts(kept: DataFrame) -> DataFrame:
    """List position (0 when empty or not a number) and dotted vote count as integers."""
    return kept.withColumns({"list_position": parse_position("nr"), "votes": parse_votes("votes_text")})


def segment_blocks(parsed_counts: DataFrame) -> DataFrame:
    """block_no: the number of list-vote rows (position 0) at or before each row of its page."""
    upto = (Window.partitionBy("page_id").orderBy("row_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opens = (F.col("list_position") == 0).cast("int")
    return parsed_counts.withColumn("block_no", F.sum(opens).over(upto).cast("int"))


def party_directory(rows: DataFrame) -> DataFrame:
    """Each page's parties from the first column of its party table, numbered in row order."""
    first = F.get(F.col("cells"), 0)
    named = (rows.filter(F.col("table_no") == 2)
             .withColumn("party", first)
             .filter(F.col("party").isNotNull() & (F.col("party") != "")
                     & ~F.col("party").isin(*NON_PARTY_LABELS)))
    w = Window.partitionBy("page_id").orderBy("row_no")
    return named.select("page_id", F.row_number().over(w).cast("int").alias("party_no"), "party")


def normalize_results(rows: DataFrame) -> DataFrame:
    """Vote rows of complete pages named by party, list position and candidate.

    A block without a matching party gets a NULL party.  Output: page_id,
    contest_id, party, list_position, candidate, votes.
    """
    blocks = segment_blocks(parse_counts(drop_summary_rows(rows)))
    parties = party_directory(rows).withColumnRenamed("party_no", "block_no")
    return (blocks.join(parties, ["page_id", "block_no"], "left")
            .select("page_id", "contest_id", "party", F.col("list_position").cast("int"),
                    F.col("name").alias("candidate"), F.col("votes").cast("long")))


VOTE_TABLE_COLUMNS = ("contest_id", "party", "list_position", "candidate", "votes")


def page_vote_table(parsed: DataFrame) -> DataFrame:
    """The vote table from the latest usable fetch of every contest."""
    latest = latest_complete_pages(parsed).select("page_id")
    rows = complete_rows(parsed).join(latest, "page_id", "left_semi")
    return normalize_results(rows).select(*VOTE_TABLE_COLUMNS)


def turnout(rows: DataFrame) -> DataFrame:
    """Each page's turnout rows as one row: page_id, contest_id and the four counts.

    A count missing from the page, or not a number, is NULL.
    """
    label = F.get(F.col("cells"), 0)
    count = parse_votes(F.get(F.col("cells"), 1))
    counts = [F.max(F.when(label == text, count)).cast("long").alias(column)
              for text, column in TURNOUT_ROWS]
    return (rows.filter((F.col("table_no") == 2) & label.isin(*[t for t, _ in TURNOUT_ROWS]))
            .groupBy("page_id", "contest_id").agg(*counts))


PROGRESS_COLUMNS = ("contest_id", "fetch_no", "page_id", "fetched_at", "http_status", "complete",
                    "valid_votes", "votes_added", "used")


def count_progress(parsed: DataFrame) -> DataFrame:
    """Every fetch of each contest's page in fetch order, with the count it showed.

    complete marks a usable fetch (status 200, all three tables); valid_votes
    is the page's valid-vote turnout row (NULL when the party table is missing
    or cut off); votes_added is the change from the latest earlier fetch that
    showed a count; used marks the fetch the vote table is built from.  The
    windows hold one contest's fetches, a handful each.
    """
    summary = page_summary(parsed)
    valid = turnout(parsed.filter(F.col("table_no") >= 1)).select("page_id", "valid_votes")
    used = latest_complete_pages(parsed).select("page_id", F.lit(True).alias("_used"))
    order = Window.partitionBy("contest_id").orderBy("fetched_at", "page_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("valid_votes", ignorenulls=True).over(earlier)
    complete = (F.col("http_status") == 200) & (F.col("n_tables") >= TABLES_PER_PAGE)
    return (summary.join(valid, "page_id", "left").join(used, "page_id", "left")
            .select("contest_id", F.row_number().over(order).cast("int").alias("fetch_no"),
                    "page_id", "fetched_at", "http_status", complete.alias("complete"),
                    "valid_votes", (F.col("valid_votes") - before).alias("votes_added"),
                    F.coalesce(F.col("_used"), F.lit(False)).alias("used")))
