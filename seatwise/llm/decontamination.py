"""Find benchmark items, quoted or paraphrased, in documents.

Texts are reduced to the words that occur in the benchmark. A randomised
singular value decomposition of the corpus's TF-IDF passages, summed over all
tasks, gives each word a latent vector. A stretch of a document is taken for a
leak of an item if it holds enough of the item's answer words (its rarest
ones), lies close to the item in latent space, and shares most of the item's
words in the same order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from seatwise.llm.common import documents, free_name
from seatwise.session import cut_lineage
from seatwise.sources.tables import read_table

WORD = re.compile(r"\w+")
PASSAGE = 32            # words in a passage of the TF-IDF matrix
LATENT = 24
BLOCK_ITEMS = 20_000    # benchmark items searched for in one go; more are taken in turn
ROWS = 4096             # passages handled at once
MATCH = "array<struct<item_id: long, start: long, cosine: double, in_order: double>>"


@arrow_udf(ArrayType(StringType()))
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(WORD.findall(text.as_py().lower()))) for text in texts], pa.list_(pa.string()))


def _encoder(number: dict[str, int], kind: str):
    """Each word's number, 0 for words outside the benchmark, padded with 0 to whole passages."""
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get = number.get
        for texts in batches:
            out = []
            for text in texts:
                ids = np.array([get(w, 0) for w in WORD.findall((text.as_py() or "").lower())], kind)
                out.append(np.pad(ids, (0, -len(ids) % PASSAGE)).tobytes())
            yield pa.array(out, pa.binary())
    return encode


def _passages(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            joined = b"".join(x for x in batch.column(0).slice(start, 200).to_pylist() if x)
            rows = np.frombuffer(joined, kind).reshape(-1, PASSAGE)
            for i in range(0, len(rows), ROWS):
                yield rows[i:i + ROWS]


def passage_counts(texts: DataFrame, words: int, kind: str) -> tuple[np.ndarray, int]:
    """The number of passages that hold each word, and of all passages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(words + 1, np.int64)
        for rows in _passages(batches, kind):
            ordered = np.sort(rows, axis=1)
            new = np.ones(ordered.shape, bool)
            new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
            found += np.bincount(ordered[new & (ordered > 0)], minlength=words + 1)
            found[0] += len(rows)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["word", "n"])

    out = np.zeros(words + 1, np.int64)
    for row in texts.select("ids").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out, int(out[0])


def latent_words(texts: DataFrame, weight: np.ndarray, kind: str, seed: int = 3) -> np.ndarray:
    """Latent vectors of all words, scaled by their weight, from one pass over all passages.

    With A the passages' TF-IDF matrix and R a random matrix, the tasks sum
    A'(A R); its Nystroem factor has nearly the same leading singular vectors as A.
    """
    words, width = len(weight), LATENT + 8
    start = np.linalg.qr(np.random.default_rng(seed).normal(size=(max(words, width), width)))[0][:words]
    given = (start * weight[:, None]).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((words, width))
        for rows in _passages(batches, kind):
            at, place = np.nonzero(rows)
            held = rows[at, place]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
            if not len(at):
                continue
            sums = np.repeat(np.add.reduceat(given[held], first, axis=0), np.diff(np.r_[first, len(at)]), axis=0)
            for j in range(width):
                total[:, j] += np.bincount(held, weights=sums[:, j], minlength=words)
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], ["word", "sums"])

    parts = texts.select("ids").mapInArrow(multiply, "word long, sums array<double>")
    product = np.zeros((words, width))
    for row in parts.groupBy("word").agg(*(F.sum(F.col("sums")[j]) for j in range(width))).collect():
        product[row[0]] = row[1:]
    product *= weight[:, None]
    core = start.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(), 0) * 1e-9
    if not kept.any():
        return np.zeros((words, LATENT), np.float32)
    left, _, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return (left[:, :LATENT] * weight[:, None]).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of word numbers; 0 matches nothing."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        if word:
            places[word] = places.get(word, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b.tolist():
        if match := places.get(word, 0):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


@dataclass
class Benchmark:
    """Items as word numbers, with their latent vectors and answer words."""

    ids: list[int]
    items: list[np.ndarray]
    latent: np.ndarray                 # of words
    answers: list[np.ndarray]          # each item's answer words
    holders: dict[int, list[int]]      # the items that have an answer word
    is_answer: np.ndarray
    cosine: float
    in_order: float

    def matches(self, words: np.ndarray) -> list[dict]:
        """The items found in one document, each with its best stretch."""
        places = np.flatnonzero(self.is_answer[words])
        near: dict[int, list[int]] = {}
        for place in places.tolist():
            for item in self.holders[int(words[place])]:
                near.setdefault(item, []).append(place)
        found = []
        for item, held in near.items():
            needed = -(-len(self.answers[item]) // 2)
            if len(held) >= needed and len(set(words[held].tolist())) >= needed:
                if best := self._best(words, item, np.array(held), needed):
                    found.append(best)
        return found

    def _best(self, words: np.ndarray, item: int, held: np.ndarray, needed: int) -> dict | None:
        own = self.items[item]
        size, best = len(own), None
        reach, done = size + size // 2, -1
        target = self.latent[own].sum(axis=0)
        for k, place in enumerate(held.tolist()):
            if place < done:
                continue
            close = words[held[k:np.searchsorted(held, place + reach)]]
            if len(close) < needed or len(np.unique(close)) < needed:
                continue
            low = max(0, place - size)
            stretch = words[low:place + reach]
            sums = np.concatenate([np.zeros((1, self.latent.shape[1])), self.latent[stretch].cumsum(axis=0)])
            starts = np.arange(0, max(1, len(stretch) - size + 1), max(1, size // 8))
            seen = sums[np.minimum(starts + size, len(stretch))] - sums[starts]
            norms = np.linalg.norm(seen, axis=1) * np.linalg.norm(target)
            cosine = float(np.max(np.divide(seen @ target, norms, out=np.zeros(len(seen)), where=norms > 0)))
            if cosine < self.cosine:
                continue
            shared = common_subsequence(own, stretch) / size
            if shared >= self.in_order:
                done = place + reach
                if best is None or shared > best["in_order"]:
                    best = {"item_id": self.ids[item], "start": low, "cosine": cosine, "in_order": shared}
        return best


def _matcher(benchmark: Benchmark, kind: str):
    @arrow_udf(MATCH)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()),
                                     ("cosine", pa.float64()), ("in_order", pa.float64())]))
        for texts in batches:
            yield pa.array([benchmark.matches(np.frombuffer(t.as_py(), kind)) for t in texts], fields)
    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", cosine: float = 0.6,
               in_order: float = 0.65) -> DataFrame:
    """One row (key, item_id, start, cosine, in_order) per document and benchmark item found in it.

    ``start`` is the word at which the stretch searched begins, ``in_order`` the
    share of the item's words that the stretch repeats in their order.
    ``benchmark`` has item_id and text; items without a word are never found, nor
    is anything in null or empty texts. Word weights and the latent space are those of the whole
    benchmark. Its items are then searched for in blocks of about 20,000, so that the tasks hold
    no more of them at once; results do not depend on the blocks. Other columns are not read.
    """
    items = cut_lineage(benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct())
    known = sorted(r[0] for r in items.select(F.explode(_words("text"))).distinct().collect())
    number = {w: i + 1 for i, w in enumerate(known)}
    kind = "<u2" if len(number) < 2**16 else "<u4"
    texts = cut_lineage(docs.select(F.col(key).alias("key"), _encoder(number, kind)("text").alias("ids")))
    counts, passages = passage_counts(texts, len(number), kind)
    weight = np.log((1 + passages) / (1 + counts)) + 0.1
    weight[0] = 0
    latent = latent_words(texts, weight, kind)
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    parts = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        match = _matcher(_block(rows, number, weight, latent, cosine, in_order), kind)
        parts.append(texts.select("key", F.explode(match("ids")).alias("m")))
    return reduce(DataFrame.union, parts).select(F.col("key").alias(key), "m.item_id", "m.start", "m.cosine", "m.in_order")


def _block(rows: list, number: dict[str, int], weight: np.ndarray, latent: np.ndarray, cosine: float,
           in_order: float) -> Benchmark:
    """The items of ``rows``, ready to be searched for."""
    split = ((r.item_id, [number[w] for w in WORD.findall(r.text.lower())]) for r in rows)
    known = [(item, np.array(words)) for item, words in split if words]
    answers, holders, is_answer = [], {}, np.zeros(len(weight), bool)
    for i, (_, own) in enumerate(known):
        distinct = np.unique(own)
        rarest = distinct[np.argsort(-weight[distinct], kind="stable")][:max(2, min(10, len(distinct) // 3))]
        answers.append(rarest)
        is_answer[rarest] = True
        for word in rarest.tolist():
            holders.setdefault(word, []).append(i)
    return Benchmark([i for i, _ in known], [w for _, w in known], latent, answers, holders, is_answer, cosine, in_order)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found; rows with a null key stay."""
    name = free_name(docs, "leaked_key")
    leaked = find_leaks(docs.where(F.col(key).isNotNull()), benchmark, key).select(F.col(key).alias(name)).distinct()
    return docs.join(leaked, docs[key] == leaked[name], "left_anti")


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(documents(spark, base), read_table(spark, base, "benchmark"))
