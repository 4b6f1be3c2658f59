"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint. Fingerprints are grouped by parts they
have in common, every fingerprint carries a table of its Hamming distances to
fixed reference fingerprints (pivots), and a pair whose tables differ by more
than the allowed distance in any place is discarded before its bits are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from seatwise.llm.common import bounded_groups, components, documents, free_name
from seatwise.session import cut_lineage

SEED = 42
CHUNK = 100_000       # shingles whose bits are counted at once
PIVOTS = 16
GROUP_ROWS = 20_000   # larger groups are split into blocks that meet pairwise


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a whole text, as an unsigned 64-bit number.

    A-Z are lower-cased and words are parted by ASCII white space. A text with
    fewer words than a shingle has one shingle of them all; without words, null
    included, the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle, len(words))
    spans = range(len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(spans), CHUNK):
        part = spans[i:i + CHUNK]
        starts, stops = ends[part[0]:part[-1] + 1], ends[part[0] + size:part[-1] + size + 1]
        hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts, stops)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))
    return compute


def pivot_distances(prints: np.ndarray) -> np.ndarray:
    """Hamming distances (fingerprints, PIVOTS) to fixed random reference fingerprints."""
    pivots = np.random.default_rng(11).integers(0, 2**64, PIVOTS, np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)


def spanning_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``most_bits`` bits that connect all fingerprints connected by such links.

    Every fingerprint reached is compared with those not reached yet, so the
    links form a forest: fewer of them than fingerprints, however many pairs are close.
    """
    table, rest, reached, links = pivot_distances(prints), np.arange(len(prints)), [], []
    while len(rest):
        if not reached:
            reached.append(rest[0])
            rest = rest[1:]
        at = reached.pop()
        possible = np.abs(table[rest] - table[at]).max(axis=1, initial=0) <= most_bits
        near = possible.copy()
        near[possible] = np.bitwise_count(prints[rest[possible]] ^ prints[at]) <= most_bits
        links += [(at, other) for other in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return links


def _group_links(most_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each run of rows with equal group columns; rows come sorted by group."""
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                       for i in range(batch.num_columns)])
                held = new if held is None else np.concatenate([held, new])
            if held is None or not len(held):
                continue
            starts = np.flatnonzero(np.r_[True, (held[1:, :-1] != held[:-1, :-1]).any(axis=1)])
            stops = np.r_[starts[1:], len(held)]
            if batch is not None:  # the last group may go on in the next batch
                starts, stops, kept = starts[:-1], stops[:-1], held[starts[-1]:]
            else:
                kept = None
            a, b = [], []
            for i, j in zip(starts, stops):
                if j - i > 1:
                    prints = held[i:j, -1]
                    for x, y in spanning_links(prints.view(np.uint64), most_bits):
                        a.append(prints[x])
                        b.append(prints[y])
            held = kept
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return link


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) connecting distinct fingerprints ``fingerprint`` that differ in few bits.

    The 64 bits are cut into ``most_bits`` + 2 parts. Two fingerprints that
    differ in at most ``most_bits`` bits agree in at least two whole parts, so
    they meet in the group of those two parts.
    """
    cuts = [64 * i // (most_bits + 2) for i in range(most_bits + 3)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [p | q for p, q in combinations(parts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))
    rows = prints.select(F.explode(keys).alias("k"), "fingerprint").select("k.part", "k.bits", "fingerprint")
    groups = ["part", "bits", "block_a", "block_b"]
    return (bounded_groups(rows, ["part", "bits"], "fingerprint", GROUP_ROWS)
            .select(*groups, "fingerprint").repartition(*groups).sortWithinPartitions(*groups)
            .mapInArrow(_group_links(most_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int, most_bits: int, key: str = "doc_id") -> DataFrame:
    """One row (key, fingerprint, component_id) per document.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest key reachable by links. Null and
    empty texts have fingerprint 0 and link like any other. Other columns of
    ``docs`` are not read; a table without rows gives none.
    """
    rows = cut_lineage(docs.select(F.col(key).alias("key"), _fingerprints(shingle)("text").alias("fingerprint")))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("key").alias("least")))
    linked = components(fingerprint_links(prints.select("fingerprint"), most_bits))
    roots = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    firsts = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    named = roots.join(firsts, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, most_bits: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest key.

    All columns stay. Rows whose key is null are kept, and rows that repeat a
    key stay together.
    """
    name = free_name(docs, "copy_key")
    copies = near_duplicates(docs.where(F.col(key).isNotNull()), shingle, most_bits, key).where(
        F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(copies, docs[key] == copies[name], "left_anti")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of near duplicates."""
    found = near_duplicates(documents(spark, base), shingle=3, most_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
