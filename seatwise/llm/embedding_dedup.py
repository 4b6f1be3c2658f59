"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random directions. A pair collides in a
direction if one lies in the window centred at the other. Close vectors collide
in most directions, so only pairs with enough collisions are compared in full;
the window and the count are calibrated so that hardly any close pair is lost.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.llm.common import bounded_groups, components
from seatwise.session import cut_lineage
from seatwise.sources.tables import read_table

DIRECTIONS = 24
LOST = 0.002          # share of pairs just close enough that the collision count may miss
GROUP_ROWS = 4000     # larger groups of one label are split into blocks that meet pairwise
CHUNK = 256


def calibrated_count(cosine: float, width: float) -> int:
    """The largest collision count that all but ``LOST`` of the pairs with this cosine reach.

    The projections of two unit vectors differ by a normal variable whose
    deviation is their distance.
    """
    hit = erf(width / (sqrt(2 - 2 * cosine) * sqrt(2))) if cosine < 1 else 1.0
    below = 0.0
    for count in range(DIRECTIONS + 1):
        below += comb(DIRECTIONS, count) * hit ** count * (1 - hit) ** (DIRECTIONS - count)
        if below > LOST:
            return count
    return DIRECTIONS


def close_pairs(vectors: np.ndarray, cosine: float):
    """Yield (rows, matrix) where matrix[i, j] says if vector rows[i] and vector j reach ``cosine``.

    ``vectors`` are double-precision rows that are neither null nor zero.
    """
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = 1.5 * sqrt(max(2 - 2 * cosine, 1e-9))
    needed = calibrated_count(cosine, width)
    directions = np.random.default_rng(5).normal(size=(units.shape[1], DIRECTIONS))
    places = (units @ directions).T.astype(np.float32)
    order = np.argsort(places[0], kind="stable")
    first = places[0][order]
    for start in range(0, len(units), CHUNK):
        rows = order[start:start + CHUNK]                         # neighbours in the first direction
        reach = float(width) * 3
        low, high = np.searchsorted(first, [places[0][rows[0]] - reach, places[0][rows[-1]] + reach])
        others = order[low:high]
        hits = np.zeros((len(rows), len(others)), np.int8)
        for place in places:
            hits += np.abs(place[rows][:, None] - place[others][None, :]) <= width
        i, j = np.nonzero(hits >= needed)
        near = np.zeros((len(rows), len(units)), bool)
        for k in range(0, len(i), 100_000):
            a, b = i[k:k + 100_000], others[j[k:k + 100_000]]
            near[a, b] = np.einsum("nd,nd->n", units[rows[a]], units[b]) >= cosine
        yield rows, near


def _links(cosine: float):
    def find(key: tuple, table: pa.Table) -> pa.Table:
        """Link counts of a group's vectors, and links enough to connect those that belong together."""
        block_a, block_b = key[-2].as_py(), key[-1].as_py()
        ids = table.column("id").to_numpy()
        copies, own = table.column("copies").to_numpy(), table.column("own").to_numpy()
        vectors = np.array(table.column("vector").to_pylist(), np.float64)
        linked, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for rows, near in close_pairs(vectors, cosine):
            near[np.arange(len(rows)), rows] = False
            if block_a != block_b:                                # pairs within a block count in its own group
                near &= own[rows][:, None] != own[None, :]
            linked[rows] += near @ copies
            for row, line in zip(rows, near):
                if line.any():
                    joined = np.unique(np.append(group[line], group[row]))
                    if len(joined) > 1:
                        group[np.isin(group, joined)] = joined[0]
        some = linked > 0
        return pa.table({"a": ids[some], "b": ids[group[some]], "links": linked[some]})
    return find


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row (key, n_links, component_id, kept) per vector.

    Two vectors of equal, non-null label are linked if their cosine in double
    precision is at least ``cosine``. Null, empty and zero vectors, and those with null
    or non-finite components, link with nothing. ``component_id`` is the smallest key
    reachable by links and ``kept`` marks the row that has it. Equal vectors are compared once. Other columns are
    not read.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    rows = cut_lineage(rows.withColumn("same", F.when(usable, F.xxhash64("label", "vector"))))
    distinct = cut_lineage(rows.where("same is not null").groupBy("same", "label").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("length", F.size("vector")))
    groups = bounded_groups(distinct, ["label", "length"], "id", GROUP_ROWS, keep_block="own")
    found = cut_lineage(groups.groupBy("label", "length", "block_a", "block_b").applyInArrow(
        _links(cosine), "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    linked = components(found.select("a", "b")).withColumnRenamed("node", "id")
    firsts = (distinct.select("same", "copies", "id").join(counts, "id", "left").join(linked, "id", "left")
              .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("first")))
    return (rows.select("id", "same").join(firsts, "same", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("first", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine reaches 0.98."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
