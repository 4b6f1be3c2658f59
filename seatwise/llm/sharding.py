"""Deal documents into shards of near-equal bytes without parting equal texts.

Best-fit decreasing: groups of equal texts, largest first, each go to the shard
whose remaining capacity fits them most tightly. Shards are kept in a balanced
tree ordered by remaining capacity. Groups below a small size are first bundled
by a hash of their text, so the number of items to place is bounded however
many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seatwise.llm.common import documents
from seatwise.session import cut_lineage

ROW_BYTES = 16         # counted for every row besides its text
BUNDLES = 256          # small groups are bundled to about 1/BUNDLES of a shard
SLOT_ROWS = 50_000     # rows numbered by one task at a time


class CapacityTree:
    """Bins ordered by remaining capacity: a search tree of two levels whose leaves are split when full."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.highest: list[tuple[int, int]] = [(0, 0)]

    def add(self, room: int, shard: int) -> None:
        at = min(bisect_left(self.highest, (room, shard)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.highest[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.highest[at] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin (room, shard) of least room that still holds ``size``."""
        at = bisect_left(self.highest, (size, -1))
        if at == len(self.leaves) or not self.leaves[at]:
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[at] = leaf[-1]
        elif len(self.leaves) > 1:
            del self.leaves[at], self.highest[at]
        else:
            self.highest[at] = (0, 0)
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item, with as few shards of ``capacity`` as best fit needs.

    An item larger than the capacity gets a shard of its own.
    """
    tree, shards, opened = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, opened = (max(capacity, sizes[i]), opened), opened + 1
        shards[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return shards


def least_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """A capacity within a ten-thousandth of the least that needs at most ``shards`` shards, and the shards."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0), 1)
    high, placed = low, best_fit_decreasing(sizes, low)
    while max(placed, default=0) >= shards:
        low, high = high, high + max(1, high // 100)
        placed = best_fit_decreasing(sizes, high)
    while high - low > max(1, high // 10_000):
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried, default=0) < shards:
            high, placed = middle, tried
        else:
            low = middle
    return high, placed


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, none empty while there are enough items and their sizes as even as best fit makes them.

    An item above a fair share of what is left gets a shard of its own, so it
    does not raise the capacity of the others. If few large items then need fewer shards,
    the fullest shards are halved into the empty ones.
    """
    order, alone, left = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)), 0, sum(sizes)
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > left:
        left, alone = left - sizes[order[alone]], alone + 1
    placed = dict(zip(order, range(alone)))
    _, rest = least_capacity([sizes[i] for i in order[alone:]], shards - alone)
    placed |= {i: alone + shard for i, shard in zip(order[alone:], rest)}
    held = {}
    for i in order:
        held.setdefault(placed[i], []).append(i)
    for empty in range(alone + max(rest, default=-1) + 1, shards):
        parted = [shard for shard, items in held.items() if len(items) > 1]
        if not parted:
            break
        fullest, halves = max(parted, key=lambda shard: sum(sizes[i] for i in held[shard])), ([], [])
        for i in held[fullest]:
            min(halves, key=lambda half: sum(sizes[j] for j in half)).append(i)
        held[fullest], held[empty] = halves
        placed |= dict.fromkeys(halves[1], empty)
    return [placed[i] for i in range(len(sizes))]


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """One row (key, size, text_crc32, shard, slot) per document, shards holding near-equal bytes.

    ``size`` is the text's UTF-8 bytes plus 16. Rows of equal text, null texts
    among them, share a shard; only a group that alone exceeds a fair
    share of all bytes is dealt into parts of about an eighth of it. ``slot`` numbers a shard's
    rows from 0 without gaps. Other columns of ``docs`` are not read, and a
    table without rows gives none.
    """
    rows = cut_lineage(docs.select(
        F.col(key).alias("key"), (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same")))
    groups = ["same", "text_crc32"]
    total = rows.agg(F.sum("size"), F.count("*")).first()
    fair = max(1, (total[0] or 0) // shards)
    large = (rows.groupBy(*groups).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair // BUNDLES)
             .select(*(F.col(c).alias(f"_{c}") for c in groups),
                     F.when(F.col("bytes") > fair, F.ceil(F.col("bytes") * 8 / fair)).otherwise(1).alias("parts")))
    same_group = F.col("same").eqNullSafe(F.col("_same")) & F.col("text_crc32").eqNullSafe(F.col("_text_crc32"))
    # Few groups exceed the bundle size: together they hold all bytes at most, so shards x BUNDLES groups.
    item = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("same"), F.lit(shards * BUNDLES))).otherwise(
        F.xxhash64("same", "text_crc32", F.pmod(F.xxhash64("key"), F.col("parts"))))
    rows = rows.join(F.broadcast(large), same_group, "left").select("key", "size", "text_crc32", item.alias("item"))
    items = rows.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = even_shards([i["size"] for i in items], shards)
    homes = rows.sparkSession.createDataFrame([(i["item"], s) for i, s in zip(items, placed)], "item long, shard int")
    rows = cut_lineage(rows.join(F.broadcast(homes), "item").drop("item"))
    return number_slots(rows, -(-total[1] // (shards * SLOT_ROWS)) or 1)


def number_slots(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` (key, text_crc32, shard, ...) with ``slot``, gapless from 0 in each shard.

    Every shard is numbered in ``parts`` parts, each starting where the one before ends.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "text_crc32"))
    return (rows.withColumn("within", within - 1).join(starts, ["shard", "part"])
            .withColumn("slot", F.col("first") + F.col("within")).drop("part", "first", "within"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return assign_shards(documents(spark, base), 40).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
