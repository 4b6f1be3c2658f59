"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seatwise.session import cut_lineage
from seatwise.sources.tables import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents stored below ``base``."""
    return read_table(spark, base, "documents")


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def sample_ids(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """Up to ``per_group`` rows of (key, group) for each value of ``group``, the same on every run.

    Rows are taken in the order of a hash of their key. Large groups are first
    thinned to little more than the rows wanted, by the same order and before
    any shuffle, so the task that ranks a group reads few rows however large
    the group is. ``group`` must have few values (languages, classes), since
    their sizes are sent to every task.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    rows = rows.select(key, group).where(F.col(key).isNotNull() & F.col(group).isNotNull())
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    place = F.xxhash64(key) / F.lit(2.0**64) + 0.5
    enough = per_group + 10 * per_group**0.5 + 30    # ten standard deviations above the rows wanted
    return (rows.join(F.broadcast(sizes), group).where(place * F.col("_size") <= enough)
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= per_group).select(key, group))


def kept_by_worker(make, *args):
    """``make(*args)``, kept by the Python worker process from one task to the next.

    A worker keeps one object at a time, so what one operator has cached is
    freed when the next one starts. Task functions are shipped by value, so
    their own module's variables start afresh in every task.
    """
    store = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    name = repr((make.__qualname__, *args))
    if getattr(store, "name", None) != name:
        store.name = store.value = None
        store.name, store.value = name, make(*args)
    return store.value


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("sum(cast(xxhash64(b, a) as decimal(38, 0)))")).first())


def _towards_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every node's neighbours are linked to the smallest of them all.

    With ``both_ways`` each node considers all neighbours and hands on the larger
    ones; otherwise it considers, and hands on, only the smaller ones.
    """
    seen = edges.union(edges.select("b", "a")) if both_ways else edges
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    handed = seen.where("b > a") if both_ways else edges
    moved = handed.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached. Links are rewired
    towards each neighbourhood's minimum until nothing changes, which takes a
    number of steps logarithmic in the number of nodes; every step is a few
    joins and aggregations whose result is stored in the checkpoint folder.
    Only (a, b) pairs are moved, and no node's neighbours are gathered in one row.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while before[0]:
        edges = cut_lineage(_towards_minimum(_towards_minimum(edges, True), False))
        now = _signature(edges)
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())


def bounded_groups(rows: DataFrame, keys: list[str], member: str, most: int, keep_block: str = "_own") -> DataFrame:
    """Split groups of equal ``keys`` so that any two members still meet in a group of bounded size.

    A group of over ``most`` rows is dealt into blocks by a hash of ``member``,
    and each pair of blocks becomes a group of its own. Adds the columns
    ``block_a`` and ``block_b``; with the keys they name the new groups, of
    about twice ``most`` rows at the largest. Groups of one row are dropped,
    since their row can meet no other. A row's own block stays in the column
    ``keep_block`` if that is given.
    """
    sizes = (rows.groupBy(*keys).count().where("count > 1")
             .select(*keys, F.ceil(F.col("count") / most).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (rows.join(sizes, keys).withColumn(keep_block, own)
            .withColumn("block_a", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("block_b", F.greatest("block_a", keep_block))
            .withColumn("block_a", F.least("block_a", keep_block)).drop("_own", "_blocks"))
