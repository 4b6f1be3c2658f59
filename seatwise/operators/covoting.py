"""Co-voting: how much the electorates of two parties overlap.

A ballot holds up to five votes, each for a party list or one of its
candidates.  A voter *chose* party x when at least one valid vote went to x.
For every ordered pair (x, y) of a contest's parties we count n_x, n_y, the
voters choosing both (n_xy) and all voters N, and derive shares, Jaccard
overlap and distances, and a two-dimensional party map.

Plan shape: ballots are shuffled once, by voter id, into partitions of a fixed
number of rows, so a task needs the same memory however many ballots there are.
Deduplication, the per-ballot over-vote check and the per-voter party sets all
run on that one partitioning.  Voters who chose the same parties are counted
together before their ordered pairs (25 at most) are listed, with map-side
partial aggregation, so a contest holding a third of all ballots is spread over
all tasks rather than landing in one.  The party lookup derived from the rosters
has one row per contest and party and is broadcast: a join by party would move
the ballots away from their voters' partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import strip_whitespace
from seatwise.functions.partitions import spread

MAX_VOTES = 5
STATUSES = ("valid", "overvote", "blank", "unknown_party", "bad_position")
BALLOT_COLUMNS = ("contest_id", "voter_id", "vote_no", "party", "list_position")
PAIR_KEY = ("contest_id", "party_x", "party_y")


def contest_parties(roster: DataFrame) -> DataFrame:
    """Parties standing in each contest (names trimmed) with their longest list."""
    return (roster.select("contest_id", strip_whitespace("party").alias("party"), "list_position")
            .groupBy("contest_id", "party")
            .agg(F.max("list_position").cast("int").alias("max_position")))


def ballots_validation(ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Mark each distinct vote 'valid', 'overvote', 'blank', 'unknown_party' or 'bad_position'.

    The first rule that applies wins:

    * ``overvote``: every row of a ballot (voter id) with a vote number above
      5 or more than five distinct rows;
    * ``blank``: no party;
    * ``unknown_party``: the party, stripped of surrounding white space (case
      kept), does not stand in the contest;
    * ``bad_position``: no list position, or one beyond the party's list;
    * ``valid`` otherwise (position 0 is the list vote).

    Output: (contest_id, voter_id, vote_no, party, list_position, status),
    hash-partitioned by voter_id.
    """
    known = F.broadcast(contest_parties(roster).select(
        "contest_id", F.col("party").alias("_party"), "max_position", F.lit(True).alias("_known")))
    rows = spread(ballots.select(*BALLOT_COLUMNS), "voter_id").distinct()
    per_ballot = Window.partitionBy("voter_id")
    overvote = ((F.max("vote_no").over(per_ballot) > MAX_VOTES)
                | (F.count(F.lit(1)).over(per_ballot) > MAX_VOTES))
    pos = F.col("list_position")
    status = (F.when(F.col("_over"), F.lit("overvote"))
              .when(F.col("party").isNull(), F.lit("blank"))
              .when(F.col("_known").isNull(), F.lit("unknown_party"))
              .when(pos.isNull() | (pos > F.col("max_position")), F.lit("bad_position"))
              .otherwise(F.lit("valid")))
    return (rows.withColumn("_over", overvote)
            .withColumn("_party", strip_whitespace("party"))
            .join(known, ["contest_id", "_party"], "left")
            .select(*BALLOT_COLUMNS, status.alias("status")))


def valid_votes(validated: DataFrame) -> DataFrame:
    """Valid votes with the party name trimmed."""
    return (validated.filter(F.col("status") == "valid")
            .select("contest_id", "voter_id", "vote_no", strip_whitespace("party").alias("party"),
                    "list_position"))


def voter_party_matrix(validated: DataFrame) -> DataFrame:
    """Per (contest_id, voter_id, party): how many of the voter's valid votes went to the party."""
    return (valid_votes(validated).groupBy("contest_id", "voter_id", "party")
            .agg(F.count(F.lit(1)).alias("votes")))


def voter_pairs(sets: DataFrame) -> DataFrame:
    """Ordered party pairs (diagonal included) of each voter's set of chosen parties.

    ``sets`` has contest_id and ``parties`` (an array of at most five names on
    a valid ballot), so each voter yields at most 25 rows.
    """
    return (sets.select("contest_id", F.explode("parties").alias("party_x"), "parties")
            .select("contest_id", "party_x", F.explode("parties").alias("party_y")))


def pair_counts(validated: DataFrame) -> DataFrame:
    """Voter counts per (contest_id, party_x, party_y) in one aggregation over the ballots.

    Rows with both parties set are n_xy (diagonal: n_x); the row with both
    parties NULL is N, the contest's voters with a ballot that is not
    over-voted.  Validated rows are already partitioned by voter, so the
    per-voter sets need no further shuffle, and the final count combines
    partial counts before its shuffle.
    """
    counted = validated.filter(F.col("status") != "overvote")
    chosen = F.when(F.col("status") == "valid", strip_whitespace("party"))
    sets = (counted.groupBy("contest_id", "voter_id")
            .agg(F.array_sort(F.collect_set(chosen)).alias("parties")))
    return count_pairs(sets)


def count_pairs(sets: DataFrame) -> DataFrame:
    """The counts of :func:`pair_counts` from one row (contest_id, sorted ``parties``) per voter."""
    none = F.lit(None).cast("string")
    voter_row = F.array(F.struct(none.alias("x"), none.alias("y")))
    pairs = F.transform("parties", lambda x: F.transform("parties", lambda y: F.struct(
        x.alias("x"), y.alias("y"))))
    keys = F.explode(F.concat(voter_row, F.flatten(pairs))).alias("k")
    return (sets.groupBy("contest_id", "parties").agg(F.count(F.lit(1)).alias("voters"))
            .select("contest_id", "voters", keys)
            .groupBy("contest_id", F.col("k.x").alias("party_x"), F.col("k.y").alias("party_y"))
            .agg(F.sum("voters").alias("n_xy")))


def party_pairs(validated: DataFrame, roster: DataFrame) -> DataFrame:
    """Every ordered pair (x, y) of a contest's parties with n_x, n_y, n_xy and N.

    Pairs without a common voter, and parties without voters, are included
    with zero counts.
    """
    return assemble_pairs(pair_counts(validated), roster)


def assemble_pairs(counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Pair rows from the counts of :func:`pair_counts` and the contests' party lists.

    The grid of a contest's parties (one row per ordered pair, the size of the
    output) gets one extra row per contest for N; a single null-safe join
    attaches the counts, and windows over the grid fill n_x, n_y and N, so the
    counts are read once.
    """
    parties = contest_parties(roster).select("contest_id", "party")
    none = F.lit(None).cast("string")
    grid = (parties.withColumnRenamed("party", "party_x")
            .join(parties.withColumnRenamed("party", "party_y"), "contest_id")
            .unionByName(parties.select("contest_id").distinct()
                         .select("contest_id", none.alias("party_x"), none.alias("party_y"))))
    c = counts.select(F.col("contest_id").alias("_c"), F.col("party_x").alias("_x"),
                      F.col("party_y").alias("_y"), "n_xy")
    on = ((grid["contest_id"] == c["_c"]) & grid["party_x"].eqNullSafe(c["_x"])
          & grid["party_y"].eqNullSafe(c["_y"]))
    n = F.coalesce(F.col("n_xy"), F.lit(0)).cast("long")
    diag = F.when(F.col("party_x") == F.col("party_y"), F.col("n"))
    return (grid.join(c, on, "left").withColumn("n", n)
            .withColumn("n_x", F.max(diag).over(Window.partitionBy("contest_id", "party_x")))
            .withColumn("n_y", F.max(diag).over(Window.partitionBy("contest_id", "party_y")))
            .withColumn("n_all", F.max(F.when(F.col("party_x").isNull(), F.col("n")))
                        .over(Window.partitionBy("contest_id")))
            .filter(F.col("party_x").isNotNull())
            .select(*PAIR_KEY, F.coalesce("n_x", F.lit(0)).cast("long").alias("n_x"),
                    F.coalesce("n_y", F.lit(0)).cast("long").alias("n_y"),
                    F.col("n").alias("n_xy"), F.coalesce("n_all", F.lit(0)).cast("long").alias("n_all")))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def measures(pairs: DataFrame) -> DataFrame:
    """All seven co-voting measures per ordered pair; a zero denominator gives NULL."""
    n_x, n_y, n_xy, n = F.col("n_x"), F.col("n_y"), F.col("n_xy"), F.col("n_all")
    union = n_x + n_y - n_xy
    return pairs.select(
        *PAIR_KEY,
        n_xy.alias("num"),
        _ratio(n_xy, n_x).alias("frac_x"),
        _ratio(n_xy, n_y).alias("frac_y"),
        _ratio(n_xy, union).alias("joint"),
        _ratio(n_xy, n).alias("frac_all"),
        (F.lit(1.0) - _ratio(n_xy, n_x)).alias("dissim_x"),
        (F.lit(1.0) - _ratio(n_xy, union)).alias("dissim_sym"))


MEASURE_COLUMNS = {
    "num_covoters": "num",
    "frac_covoters_x": "frac_x",
    "frac_covoters_y": "frac_y",
    "frac_covoters_joint": "joint",
    "frac_covoters_all": "frac_all",
    "dissim_voters_x": "dissim_x",
    "dissim_voters_sym": "dissim_sym",
}


def measure(pairs: DataFrame, name: str) -> DataFrame:
    """One measure by name, as (contest_id, party_x, party_y, value)."""
    return measures(pairs).select(*PAIR_KEY, F.col(MEASURE_COLUMNS[name]).alias("value"))


MAP_SCHEMA = "contest_id string, party string, dim1 double, dim2 double"


def _classical_scaling(group: pd.DataFrame) -> pd.DataFrame:
    """Torgerson scaling of one contest's distance matrix into two dimensions."""
    contest = group["contest_id"].iloc[0]
    names = sorted(set(group["party_x"]))
    index = {p: i for i, p in enumerate(names)}
    k = len(names)
    d = np.zeros((k, k))
    for x, y, v in zip(group["party_x"], group["party_y"], group["value"]):
        d[index[x], index[y]] = 0.0 if pd.isna(v) else float(v)
    j = np.eye(k) - np.full((k, k), 1.0 / k)
    b = -0.5 * j @ (d ** 2) @ j
    b = (b + b.T) / 2.0
    values, vectors = np.linalg.eigh(b)
    order = np.argsort(values)[::-1]
    coords = np.zeros((k, 2))
    for axis in range(min(2, k)):
        lam = max(float(values[order[axis]]), 0.0)
        coords[:, axis] = vectors[:, order[axis]] * np.sqrt(lam)
        nonzero = np.flatnonzero(np.abs(coords[:, axis]) > 1e-12)
        if nonzero.size and coords[nonzero[0], axis] < 0:
            coords[:, axis] = -coords[:, axis]
    coords[np.abs(coords) <= 1e-12] = 0.0
    return pd.DataFrame({"contest_id": contest, "party": names,
                         "dim1": coords[:, 0], "dim2": coords[:, 1]})


def party_map(pairs: DataFrame) -> DataFrame:
    """Place each contest's parties with voters in a plane by classical scaling.

    Distances are Jaccard distances.  Each contest's matrix (parties squared,
    independent of the number of ballots) is solved in one pandas group; axes
    are flipped so the first party in byte order with a non-zero coordinate is
    positive, and negative eigenvalues count as zero.
    """
    with_voters = pairs.filter((F.col("n_x") > 0) & (F.col("n_y") > 0))
    dist = measure(with_voters, "dissim_voters_sym")
    return dist.groupBy("contest_id").applyInPandas(_classical_scaling, MAP_SCHEMA)


def approx_voter_counts(ballots: DataFrame, roster: DataFrame, lg_nom_entries: int = 16) -> DataFrame:
    """Distinct voters per (contest, party) and per contest (party NULL) from theta sketches.

    Votes are checked and sketched where they are read, so no ballot is
    shuffled.  Over-voted ballots are found from voter ids, vote numbers and a
    hash of each row; the sketches of their voters are subtracted.  The
    relative standard error is about 1 / sqrt(2^lg_nom_entries) (0.4 % at the default).
    """
    rows = ballots.select("voter_id", "vote_no", F.xxhash64(*BALLOT_COLUMNS).alias("row"))
    over = (rows.groupBy("voter_id").agg(F.max("vote_no").alias("last"), F.count_distinct("row").alias("rows"))
            .where((F.col("last") > MAX_VOTES) | (F.col("rows") > MAX_VOTES)).select("voter_id"))
    known = contest_parties(roster).withColumnRenamed("party", "_party")
    pos = F.col("list_position")
    checked = (ballots.withColumn("_party", strip_whitespace("party")).join(known, ["contest_id", "_party"], "left")
               .select("contest_id", "voter_id", F.when(pos <= F.col("max_position"), F.col("_party")).alias("_party")))

    def sketches(votes: DataFrame, name: str) -> DataFrame:
        keys = F.explode(F.array(F.lit(None).cast("string"), "_party")).alias("party")
        return (votes.select("contest_id", "voter_id", keys).groupBy("contest_id", "party")
                .agg(F.theta_sketch_agg("voter_id", lg_nom_entries).alias(name)))

    everyone = sketches(checked, "all")
    void = sketches(checked.join(over, "voter_id", "left_semi"), "void").withColumnsRenamed(
        {"contest_id": "_contest", "party": "_party"})
    left = F.when(F.col("void").isNull(), F.col("all")).otherwise(F.theta_difference("all", "void"))
    return (everyone.join(void, (F.col("contest_id") == F.col("_contest"))
                          & F.col("party").eqNullSafe(F.col("_party")), "left")
            .select("contest_id", "party", F.theta_sketch_estimate(left).cast("long").alias("voters"))
            .where("voters > 0"))


def approx_covoter_counts(validated: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Voters choosing both parties of each unordered pair (x < y), from theta sketches.

    One sketch of voter ids per (contest, party) is built map-side; pairs are
    estimated by sketch intersection, so voters are never paired up.  A sketch
    with fewer than 2^lg_nom_entries voters is exact.  Pairs estimated at zero
    are omitted.
    """
    sketches = (valid_votes(validated).groupBy("contest_id", "party")
                .agg(F.theta_sketch_agg("voter_id", lg_nom_entries).alias("sketch")))
    x = sketches.select("contest_id", F.col("party").alias("party_x"), F.col("sketch").alias("sx"))
    y = sketches.select("contest_id", F.col("party").alias("party_y"), F.col("sketch").alias("sy"))
    est = F.theta_sketch_estimate(F.theta_intersection("sx", "sy"))
    return (x.join(y, "contest_id").filter(F.col("party_x") < F.col("party_y"))
            .select(*PAIR_KEY, est.cast("long").alias("n_xy"))
            .filter(F.col("n_xy") > 0))


PATTERN_COLUMNS = ("contest_id", "n_parties", "ballots", "list_only", "personal_only", "mixed",
                   "share")


def ballot_patterns(validated: DataFrame) -> DataFrame:
    """How ballots split their votes: across how many parties, and by kind of vote.

    Per contest and number of parties a ballot chose (0 when none of its
    votes is valid, up to 5): the ballots, those whose valid votes are all
    list votes, all personal votes, or both kinds mixed, and the share of the
    contest's counted ballots.  Over-voted ballots are not counted.

    The per-ballot step groups by (contest, voter) on rows already
    partitioned by voter, so it adds no shuffle; the per-contest counts are
    combined map-side, so a contest holding most ballots costs one row per
    map task and party count.
    """
    counted = validated.filter(F.col("status") != "overvote")
    valid = F.col("status") == "valid"
    pos = F.col("list_position")
    per_ballot = (counted.groupBy("contest_id", "voter_id")
                  .agg(F.size(F.collect_set(F.when(valid, strip_whitespace("party")))).alias("n_parties"),
                       F.bool_or(valid & (pos == 0)).alias("has_list"),
                       F.bool_or(valid & (pos > 0)).alias("has_personal")))
    has_list, has_personal = F.col("has_list"), F.col("has_personal")
    patterns = (per_ballot.groupBy("contest_id", F.col("n_parties").cast("int").alias("n_parties"))
                .agg(F.count(F.lit(1)).alias("ballots"),
                     F.count_if(has_list & ~has_personal).alias("list_only"),
                     F.count_if(has_personal & ~has_list).alias("personal_only"),
                     F.count_if(has_list & has_personal).alias("mixed")))
    share = _ratio(F.col("ballots"), F.sum("ballots").over(Window.partitionBy("contest_id")))
    return patterns.withColumn("share", share).select(*PATTERN_COLUMNS)


LOYALTY_COLUMNS = ("contest_id", "party", "voters", "loyal", "loyal_share", "mean_votes")


def party_loyalty(validated: DataFrame) -> DataFrame:
    """How faithful each party's voters are: all their valid votes to it, or split.

    Per (contest, party) chosen by at least one voter: voters (n_x), loyal =
    those whose valid votes all went to the party, loyal_share = loyal /
    voters, and mean_votes = the average number of valid votes its voters gave
    it.  Over-voted ballots do not count.  The per-voter steps run on the
    partitioning by voter that validation already made; only per-party partial
    counts are shuffled.
    """
    matrix = voter_party_matrix(validated)
    per_voter = Window.partitionBy("contest_id", "voter_id")
    loyal = F.col("votes") == F.sum("votes").over(per_voter)
    counts = (matrix.withColumn("_loyal", loyal)
              .groupBy("contest_id", "party")
              .agg(F.count(F.lit(1)).alias("voters"), F.count_if("_loyal").alias("loyal"),
                   F.avg("votes").alias("mean_votes")))
    return counts.withColumn("loyal_share", _ratio(F.col("loyal"), F.col("voters"))).select(
        *LOYALTY_COLUMNS)


def ballot_texts(validated: DataFrame, fewest: int = 10) -> DataFrame:
    """How many voters of each contest spread their votes alike: (contest_id, pattern, voters).

    A pattern names the parties with their votes, such as ``A=3; B=2``; it is
    empty for ballots without a valid vote. Patterns of under ``fewest``
    voters are counted together, with a NULL pattern, so no row tells of a
    single ballot. Over-voted ballots are left out.
    """
    chosen = F.when(F.col("status") == "valid", strip_whitespace("party")).alias("party")
    given = (validated.filter(F.col("status") != "overvote").select("contest_id", "voter_id", chosen)
             .groupBy("contest_id", "voter_id", "party").agg(F.count(F.lit(1)).alias("votes")))
    parties = F.array_sort(F.collect_list(F.when(F.col("party").isNotNull(), F.struct("party", "votes"))))
    text = F.array_join(F.transform("parties", lambda p: F.concat_ws("=", p["party"], p["votes"])), "; ")
    shared = (given.groupBy("contest_id", "voter_id").agg(parties.alias("parties"))
              .groupBy("contest_id", text.alias("pattern")).agg(F.count(F.lit(1)).alias("held")))
    return (shared.groupBy("contest_id", F.when(F.col("held") >= fewest, F.col("pattern")).alias("pattern"))
            .agg(F.sum("held").alias("voters")))


SHARED_VOTE = 60    # one vote in parts that up to five tied parties can share evenly


def single_votes(matrix: DataFrame) -> DataFrame:
    """Votes per contest and party, and what they would be if every voter had one vote.

    The one vote goes to the party that got most of the voter's votes; parties
    tied for most share it. ``single`` counts sixtieths of a vote, so shares add up exactly.
    """
    voter = Window.partitionBy("contest_id", "voter_id")
    most = F.col("votes") == F.max("votes").over(voter)
    tied = matrix.withColumn("most", most).withColumn("tied", F.count_if("most").over(voter))
    return tied.groupBy("contest_id", "party").agg(
        F.sum("votes").alias("votes"),
        F.sum(F.when(F.col("most"), F.lit(SHARED_VOTE) / F.col("tied")).otherwise(0).cast("long")).alias("single"))
