"""Highest-averages apportionment as a windowed Spark plan.

A *unit* (a party within a contest, or a bank within a party) receives seats
from its *group* (``by``).  Every unit's votes are divided by the divisors
d(1)..d(N) of the method (N is the group's seat count), all quotients of a
group are ranked, and a unit wins one seat per quotient among the N largest.

Each group's rows are units x N quotients, independent of how many ballots or
reports fed the vote counts, so the single window per group stays small even
for the largest contest.  No Python runs: the plan is explode, one window, one
conditional count.

Ranking rules:

* quotients are compared as ``votes / d(k)`` in raw votes, so a tie between
  units is an exact tie of rationals and not an artefact of first rounding
  votes to shares;
* a zero divisor gives +infinity for a unit with votes and NULL without;
  NULL quotients rank last;
* equal quotients go to the unit first in byte order, then to the smaller k;
* a unit with zero votes never wins a seat, and a group with N = 0 hands out
  nothing.

The reported ``quotient`` is in share units: the unit's share of the group's
votes over d(k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import divisor

INF = float("inf")


def _quotient_rows(units: DataFrame, by: Sequence[str], unit: str, votes: str, seats: str,
                   method: Column | str, first_divisor: Column | str | float | None,
                   sure: str | None = None) -> DataFrame:
    """All units with one row per k = 1..N (one row with NULL k when N = 0).

    With ``sure``, a column of seats that each unit wins in any case, only the
    quotients that may win one of the other seats are listed and ranked.
    """
    by = list(by)
    n = F.col(seats)
    v = F.col(votes).cast("double")
    d = F.col("_d")
    share = F.when(F.col("_group_votes") > 0, v / F.col("_group_votes"))
    raw = F.when(d == 0, F.when(v > 0, F.lit(INF))).otherwise(v / d)
    quotient = F.when(d == 0, F.when(v > 0, F.lit(INF))).otherwise(share / d)
    order = Window.partitionBy(*by).orderBy(F.col("_raw").desc_nulls_last(), F.col(unit).asc(),
                                            F.col("k").asc())
    first, last = F.lit(1), n.cast("int")
    if sure is not None:
        first = F.col(sure) + 1
        last = F.least(last, F.greatest(F.col(sure) + n.cast("int") - F.col("_all_sure"), first))
    return (units
            .withColumn("_group_votes", F.sum(votes).over(Window.partitionBy(*by)))
            .withColumn("k", F.explode_outer(F.when(n >= 1, F.sequence(first, last))))
            .withColumn("_d", divisor(method, "k", first_divisor))
            .withColumn("_raw", raw)
            .withColumn("quotient", quotient)
            .withColumn("seat_no", F.when(F.col("k").isNotNull(), F.row_number().over(order))))


def quotient_table(units: DataFrame, by: Sequence[str] = ("contest_id",), unit: str = "party",
                   votes: str = "votes", seats: str = "total_seats",
                   method: Column | str = "seat_method",
                   first_divisor: Column | str | float | None = None) -> DataFrame:
    """Every unit's quotients with their rank in the group.

    ``units`` holds one row per (by, unit) with ``votes`` and the group's seat
    count in column ``seats``.  ``method`` is a method name or a column of
    names; ``first_divisor`` optionally replaces d(1).  Returns
    (*by, unit, k, quotient, seat_no) with one row per unit and k = 1..N.
    """
    q = _quotient_rows(units, by, unit, votes, seats, method, first_divisor)
    return (q.filter(F.col("k").isNotNull())
            .select(*by, unit, F.col("k").cast("int").alias("k"), "quotient",
                    F.col("seat_no").cast("int").alias("seat_no")))


def _with_sure_seats(units: DataFrame, by: list[str], votes: str, seats: str, first_divisor: Column) -> DataFrame:
    """``units`` with ``_sure``, seats won in any case, and their sum per group, ``_all_sure``.

    The k-th divisor lies between k - 1 and k. With V votes, N seats and L units, at most
    N quotients therefore reach V / (N - L), and a unit with v votes has at least v (N - L) / V - 1 of them. One
    seat fewer is taken, so that rounding cannot matter; at most 3 L seats are left to be ranked for.
    """
    group = Window.partitionBy(*by)
    spare = F.col(seats) - F.count(F.lit(1)).over(group)
    least = F.floor(F.try_divide(F.col(votes).cast("double") * spare, F.sum(votes).over(group))) - 1
    sure = F.when((spare > 0) & first_divisor.isNull(), F.greatest(F.coalesce(least, F.lit(0)), F.lit(0))).otherwise(0)
    return units.withColumn("_sure", sure.cast("int")).withColumn("_all_sure", F.sum("_sure").over(group).cast("int"))


def apportion(units: DataFrame, by: Sequence[str] = ("contest_id",), unit: str = "party",
              votes: str = "votes", seats: str = "total_seats",
              method: Column | str = "seat_method",
              first_divisor: Column | str | float | None = None,
              out: str = "seats") -> DataFrame:
    """``units`` with a new column ``out``: the whole seats each unit wins.

    Seats sum to N in every group where some unit has votes.  A group's rows grow
    with its units, not with its seats, so a whole election can be one group.  The per-unit
    count reuses the group's window partitioning, so it adds a sort but no
    shuffle.
    """
    fixed = F.col(first_divisor) if isinstance(first_divisor, str) else first_divisor
    units = _with_sure_seats(units, list(by), votes, seats, fixed if isinstance(fixed, Column) else F.lit(fixed))
    q = _quotient_rows(units, by, unit, votes, seats, method, first_divisor, sure="_sure")
    won = (F.col("seat_no") <= F.col(seats) - F.col("_all_sure")) & (F.col(votes) > 0)
    per_unit = Window.partitionBy(*by, unit)
    return (q.withColumn(out, (F.col("_sure") + F.count_if(F.coalesce(won, F.lit(False))).over(per_unit)).cast("long"))
            .filter(F.col("k").isNull() | (F.col("k") == F.col("_sure") + 1))
            .drop("_group_votes", "k", "_d", "_raw", "quotient", "seat_no", "_sure", "_all_sure"))


def marginal_seats(units: DataFrame, by: Sequence[str] = ("contest_id",), unit: str = "party",
                   votes: str = "votes", seats: str = "total_seats",
                   method: Column | str = "seat_method",
                   first_divisor: Column | str | float | None = None) -> DataFrame:
    """Who won the last and the second-last seat, and with which quotient.

    One row per unit: (*by, unit, last_seat, second_last_seat, last_quotient,
    second_last_quotient).  The flags are NULL for the whole group when there
    is no such seat (N = 0, resp. N < 2); the quotients are per group, in
    share units, and may be +infinity.
    """
    q = _quotient_rows(units, by, unit, votes, seats, method, first_divisor)
    n = F.col(seats)
    group = Window.partitionBy(*by)
    is_last = F.coalesce(F.col("seat_no") == n, F.lit(False))
    is_second = F.coalesce(F.col("seat_no") == n - 1, F.lit(False))
    per_unit = Window.partitionBy(*by, unit)
    return (q
            .withColumn("last_seat", F.when(n >= 1, F.bool_or(is_last).over(per_unit)))
            .withColumn("second_last_seat", F.when(n >= 2, F.bool_or(is_second).over(per_unit)))
            .withColumn("last_quotient", F.max(F.when(is_last, F.col("quotient"))).over(group))
            .withColumn("second_last_quotient", F.max(F.when(is_second, F.col("quotient"))).over(group))
            .filter(F.col("k").isNull() | (F.col("k") == 1))
            .select(*by, unit, "last_seat", "second_last_seat", "last_quotient",
                    "second_last_quotient"))


def _fewest_votes_to_outrank(d: Column, target: Column, target_unit: Column, unit: Column) -> Column:
    """Fewest votes T >= 1 whose quotient T / d outranks the quotient ``target``.

    The comparison is the one the apportionment makes: a larger quotient
    first, an equal one to the unit first in byte order.  A NULL target (no
    rival quotient, or a rival without votes over a zero divisor) is beaten by
    one vote.  NULL when no count can win: a finite divisor against an infinite
    rival, or an infinite tie the rival wins.
    """
    wins_tie = unit < target_unit

    def beats(t: Column) -> Column:
        q = t.cast("double") / d
        return (q > target) | ((q == target) & wins_tie)

    near = F.floor(target * d).cast("long")
    search = F.lit(None).cast("long")
    for step in (2, 1, 0, -1):
        t = F.greatest(near + F.lit(step), F.lit(1).cast("long"))
        search = F.when(beats(t), t).otherwise(search)
    return (F.when(target.isNull(), F.lit(1).cast("long"))
            .when(d == 0, F.when((target != INF) | wins_tie, F.lit(1).cast("long")))
            .when(target == INF, F.lit(None).cast("long"))
            .otherwise(search))


def seat_margins(units: DataFrame, by: Sequence[str] = ("contest_id",), unit: str = "party",
                 votes: str = "votes", seats: str = "total_seats",
                 method: Column | str = "seat_method",
                 first_divisor: Column | str | float | None = None) -> DataFrame:
    """How far each unit is from winning one more seat and from losing one.

    With every other unit's votes and the set of units held fixed, a unit
    holding s seats wins seat s + 1 as soon as its quotient votes / d(s + 1)
    outranks the weakest winning quotient of the other units, and keeps its s
    seats while votes / d(s) still outranks their strongest losing quotient.
    Both rivals come from windows over the group's ranked quotients (the
    weakest winning quotient and its unit, the weakest winning quotient of
    any other unit, and likewise for losing ones), so no unit is paired with
    every other and the plan needs no join or shuffle beyond the ranking.

    Returns (*by, unit, votes, seats, votes_to_gain, gain_from, votes_spare,
    lose_to): the fewest extra votes that win one more seat and the unit whose
    seat that takes (NULL when the unit holds all seats or none can be won),
    and the most votes the unit can lose while keeping all its seats and the
    unit that would take one (NULL spare when it holds none; NULL rival when
    no unit with votes would take it).  In a group where no unit holds a seat
    yet, one vote wins a seat.  Ranking is on raw votes / d(k) with the
    apportionment's tie rules, so re-apportioning with the changed count gives
    at least one seat more, and losing one vote beyond the spare gives fewer
    seats.
    """
    by = list(by)
    q = _quotient_rows(units, by, unit, votes, seats, method, first_divisor)
    n, seat_no, u = F.col(seats), F.col("seat_no"), F.col(unit)
    won = F.coalesce((seat_no <= n) & (F.col(votes) > 0), F.lit(False))
    per_unit = Window.partitionBy(*by, unit)
    group = Window.partitionBy(*by)

    def at_seat(rank: str, value: Column) -> Column:
        """``value`` of the quotient row holding seat rank ``rank`` (one per group)."""
        return F.max(F.when(seat_no == F.col(rank), value)).over(group)

    # The weakest winning quotient and its unit, and the weakest winning quotient
    # of any other unit; the strongest losing quotient and its unit, and the
    # strongest losing quotient of any other unit.
    q = (q.withColumn("_won", won)
         .withColumn("_s", F.count_if(won).over(per_unit))
         .withColumn("_top_won", F.max(F.when(won, seat_no)).over(group))
         .withColumn("_top_lost", F.min(F.when(~won, seat_no)).over(group))
         .withColumn("_last_unit", at_seat("_top_won", u))
         .withColumn("_next_unit", at_seat("_top_lost", u))
         .withColumn("_second_won", F.max(F.when(won & (u != F.col("_last_unit")), seat_no)).over(group))
         .withColumn("_second_lost", F.min(F.when(~won & (u != F.col("_next_unit")), seat_no))
                     .over(group))
         .withColumn("_q_top_won", at_seat("_top_won", F.col("_raw")))
         .withColumn("_q_second_won", at_seat("_second_won", F.col("_raw")))
         .withColumn("_u_second_won", at_seat("_second_won", u))
         .withColumn("_q_top_lost", at_seat("_top_lost", F.col("_raw")))
         .withColumn("_q_second_lost", at_seat("_second_lost", F.col("_raw")))
         .withColumn("_u_second_lost", at_seat("_second_lost", u)))
    group_values = ("_last_unit", "_next_unit", "_q_top_won", "_q_second_won", "_u_second_won",
                    "_q_top_lost", "_q_second_lost", "_u_second_lost")
    joined = (q.groupBy(*by, unit)
              .agg(F.first(votes).cast("long").alias("votes"),
                   F.first(seats).alias("_n"),
                   F.first("_s").cast("long").alias("seats"),
                   F.max(F.when(F.col("k") == F.col("_s") + 1, F.col("_d"))).alias("_d_gain"),
                   F.max(F.when(F.col("k") == F.col("_s"), F.col("_d"))).alias("_d_keep"),
                   *[F.first(c).alias(c) for c in group_values]))
    is_last = F.coalesce(u == F.col("_last_unit"), F.lit(False))
    is_next = F.coalesce(u == F.col("_next_unit"), F.lit(False))
    joined = (joined
              .withColumn("_gain_q", F.when(is_last, F.col("_q_second_won")).otherwise(F.col("_q_top_won")))
              .withColumn("gain_from", F.when(is_last, F.col("_u_second_won"))
                          .otherwise(F.col("_last_unit")))
              .withColumn("_keep_q", F.when(is_next, F.col("_q_second_lost"))
                          .otherwise(F.col("_q_top_lost")))
              .withColumn("lose_to", F.when(is_next, F.col("_u_second_lost"))
                          .otherwise(F.col("_next_unit"))))
    # Without a winning rival (no unit holds a seat yet) any quotient with votes wins.
    to_gain = F.when(F.col("seats") < F.col("_n"),
                     _fewest_votes_to_outrank(F.col("_d_gain"), F.col("_gain_q"),
                                              F.col("gain_from"), u) - F.col("votes"))
    spare = F.when(F.col("seats") >= 1,
                   F.col("votes") - _fewest_votes_to_outrank(F.col("_d_keep"), F.col("_keep_q"),
                                                             F.col("lose_to"), u))
    return joined.select(*by, unit, "votes", "seats", to_gain.alias("votes_to_gain"),
                         F.when(to_gain.isNotNull(), F.col("gain_from")).alias("gain_from"),
                         spare.alias("votes_spare"),
                         F.when(spare.isNotNull() & (F.col("_keep_q") > 0), F.col("lose_to"))
                         .alias("lose_to"))
