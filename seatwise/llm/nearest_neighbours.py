"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

Every vector is turned by a fixed random rotation and kept as one bit for each
rotated coordinate, with a scalar that corrects for what the bits leave out.
From these an inner product can be estimated together with a bound on the
error; only vectors whose estimate may still reach a query's nearest ones are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seatwise.session import cut_lineage
from seatwise.sources.tables import read_table

BITS_PER_VALUE = 8       # rotated coordinates, and so bits, for each of a vector's values
DEVIATIONS = 3.0         # width of the error bound; an estimate exceeds it about once in 400 times
VECTOR_BLOCK = 4_000     # about as many different vectors meet ...
QUERY_BLOCK = 8_000      # ... about as many queries in one task
SEED = 42


@cache
def rotation(values: int) -> np.ndarray:
    """The first ``values`` columns of a random rotation, which turn a vector into its coordinates there."""
    normal = np.random.default_rng(SEED).standard_normal((values * BITS_PER_VALUE, values))
    return np.linalg.qr(normal)[0].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, scale and error bound of each vector.

    A query's inner product with a vector is about ``scale`` times that of the
    turned query with the vector's signs; the error stays below the bound times the query's
    length.
    """
    turned = vectors.astype(np.float32) @ rotation(vectors.shape[1]).T
    length = np.linalg.norm(vectors, axis=1)
    bits = turned.shape[1]
    along = np.abs(turned).sum(axis=1, dtype=np.float64) / (length * bits**0.5)   # cosine of vector and signs
    bound = DEVIATIONS * length * np.sqrt(np.maximum(0, 1 - along**2)) / along / max(1, bits - 1)**0.5
    return np.packbits(turned > 0, axis=1), length / (along * bits**0.5), bound


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
            bits, scale, bound = encode(vectors)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(scale), pa.array(bound)],
                [*rows.schema.names, "bits", "scale", "bound"])


def nearest_of_block(queries: np.ndarray, vectors: np.ndarray, bits: np.ndarray, scale: np.ndarray, bound: np.ndarray,
                     most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the vectors, by position, that may be among its ``most`` nearest, and their inner products.

    The best estimates are compared exactly first. Whatever may still beat the
    last of them by its estimate and bound is compared as well.
    """
    signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
    signs *= scale[:, None].astype(np.float32)
    most = min(most, len(vectors))
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        guesses = block.astype(np.float32) @ rotation(queries.shape[1]).T @ signs.T
        best = np.argpartition(-guesses, most - 1, axis=1)[:, :most]
        margins = np.linalg.norm(block, axis=1)[:, None] * bound
        for query, guess, first, margin in zip(block, guesses, best, margins):
            bar = (vectors[first] @ query).min()
            near = np.flatnonzero(guess + margin >= bar)
            near = np.union1d(near, first)
            products = vectors[near] @ query
            kept = products >= np.partition(products, -most)[-most]
            yield near[kept], products[kept]


def _search(most: int):
    def search(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": "int64", "vec_id": "int64"})
        matrix = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        bits = np.frombuffer(b"".join(vectors["bits"]), np.uint8).reshape(len(matrix), -1)
        members, found = vectors["members"].to_numpy(), []
        nearest = nearest_of_block(asked, matrix, bits, vectors["scale"].to_numpy(), vectors["bound"].to_numpy(), most + 1)
        for query_id, (near, products) in zip(queries["query_id"].to_numpy(), nearest):
            ids = np.concatenate([members[i] for i in near])
            scores = np.repeat(products, [len(members[i]) for i in near])
            others = ids != query_id
            ids, scores = ids[others], scores[others]
            order = np.lexsort((ids, -scores))[:most]
            found.append((np.full(len(order), query_id), ids[order], scores[order]))
        query_ids, ids, scores = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"query_id": query_ids, "vec_id": ids, "score": scores})
    return search


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows whose vector has a direction: not null, not all zero, every value a finite number."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` rows of ``vectors`` (vec_id, embedding) with the largest inner product with each of ``queries``.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    id; a query never finds its own id, and vectors of another length don't
    meet. Null vectors, zero vectors and those with a missing or infinite value take
    no part. Rows given twice count once; the ids of ``queries`` must differ. Every query meets every different vector in blocks of bounded
    size, so the work is the product of both. Equal vectors are
    compared once: of each only the ``most`` + 1 smallest ids can be among the nearest.
    """
    rows = usable(vectors)
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    different = cut_lineage(
        rows.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= most + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("members"))
        .mapInArrow(_encoded, "vector array<float>, members array<long>, bits binary, scale double, bound double"))
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "vector")
    blocks = lambda df, size: max(1, -(-df.count() // size))
    vector_blocks, query_blocks = blocks(different, VECTOR_BLOCK), blocks(asked, QUERY_BLOCK)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = [F.size("vector").alias("length"), "vector_block", "query_block"]
    left = different.withColumn("vector_block", F.pmod(F.xxhash64("members"), F.lit(vector_blocks))).withColumn(
        "query_block", each(query_blocks))
    right = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn(
        "vector_block", each(vector_blocks))
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(_search(most), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
