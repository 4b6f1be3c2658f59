"""Phrases whose words stand together more often than chance, mined by prefix-free parsing.

Texts are cut into chunks wherever the hash of two neighbouring words says so,
which happens at the same places in every copy of a passage. Repeated passages thus give equal
chunks, and phrases are counted in each distinct chunk once, weighed by how often
it occurs. A chunk ends with the first words of the next one, so no phrase is
lost at a cut; phrases that start there are left to the next chunk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from seatwise.llm.common import documents
from seatwise.session import cut_lineage

LONGEST = 5                    # words of a phrase
CHUNK_WORDS = 32               # a chunk starts at one word in this many
SLICE_BYTES = 8 * 1024 * 1024  # text worked on at a time
FILTER_BITS = 1 << 25          # bits of the filter of frequent pairs, a power of two; a full one only costs time
PROBES = 4
# Lower-cases A-Z and leaves two separators: a newline between pieces, a blank between words.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t",
                        b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


class Words:
    """The words of several texts, as arrays with one entry per word."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([b"", *texts, b""])
        signs = np.frombuffer(self.data, np.uint8)
        breaks, tabs = signs == 10, signs == 9
        held = ~(breaks | tabs | (signs == 32))
        edges = np.flatnonzero(held[1:] != held[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        encoded = pa.BinaryArray.from_buffers(pa.binary(), len(self.starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(signs[held])]).dictionary_encode()
        self.ids, self.distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.starts]
        opens = np.cumsum(np.fromiter((0, *map(len, texts)), np.int64) + 1)[:-1]
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, opens), append=len(self.starts)))
        # A tab marks where the words of the next chunk begin.
        tabs, marks = np.flatnonzero(tabs), np.full(len(texts), len(signs))
        marks[np.searchsorted(opens, tabs, "right") - 1] = tabs
        self.own = self.starts < marks[self.text]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple]]]:
    """The rows of all batches after their first column, which names their language; about SLICE_BYTES at a time."""
    rows, size = {}, 0
    for batch in batches:
        for lang, text, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            rows.setdefault(lang, []).append((text.encode(), *rest))
            size += len(text)
            if size >= SLICE_BYTES:
                yield from rows.items()
                rows, size = {}, 0
    yield from rows.items()


def _then(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases made one word longer."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ word
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _parse(chunk_words: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _slices(batches):
            words = Words([text.translate(SIGNS) for text, in rows])
            many = len(words.ids)
            if not many:
                continue
            hashes = np.fromiter(map(crc32, words.distinct), np.uint64)[words.ids]
            opens = _then(np.append(np.uint64(0), hashes[:-1]), hashes) % np.uint64(chunk_words) == 0
            opens |= np.diff(words.text, prepend=-1) != 0
            first = np.flatnonzero(opens)
            after = np.append(first[1:], many)
            # The next words of the same piece, as many as a phrase can reach.
            reach = np.minimum(np.searchsorted(words.piece, words.piece[after - 1], "right"), after + LONGEST - 1)
            chunks = [words.data[a:b] + b"\t" + words.data[c:d] if d > b else words.data[a:b] for a, b, c, d in zip(
                words.starts[first].tolist(), words.ends[after - 1].tolist(),
                words.starts[np.minimum(after, many - 1)].tolist(), words.ends[reach - 1].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(chunks), pa.string()),
                                              pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "chunk"])
    return parse


def distinct_chunks(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(lang, chunk, times): the distinct chunks of all texts and how often each occurs."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(_parse(chunk_words), "lang string, chunk string")
            .groupBy("lang", "chunk").agg(F.count("*").alias("times")))


def _probes(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The places of each key in a filter of ``bits`` bits, a power of two."""
    hashes = _then(keys.view(np.uint64), np.uint64(0))
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield (hashes + np.uint64(probe) * step) & np.uint64(bits - 1)


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold."""
    found = np.ones(len(keys), bool)
    for at in _probes(keys, len(bits) * 64):
        found &= (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found


def filter_of(frequent: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of the column ``head``, as ``bits`` / 64 words; its size does not depend on the rows."""
    @arrow_udf("array<long>")
    def places(keys: pa.Array) -> pa.Array:
        at = np.stack([*_probes(keys.to_numpy(zero_copy_only=False).astype(np.int64), bits)], 1)
        return pa.FixedSizeListArray.from_arrays(pa.array(at.astype(np.int64).ravel()), PROBES).cast(pa.list_(pa.int64()))

    words = (frequent.select(F.explode(places("head")).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("set")).toArrow())
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
    return table


class Vocabulary:
    """The frequent words of all languages, numbered from 1 on; 0 stands for every other word.

    Equal words of two languages are different words.
    """

    def __init__(self, words: pa.Table):
        words = words.sort_by("lang")
        self.langs = pa.array(words["lang"].to_pylist(), pa.string())
        self.words = pa.array(words["phrase"].to_pylist(), pa.string())
        sizes = Counter(self.langs.to_pylist())
        self.ranges = dict(zip(sizes, zip(accumulate(sizes.values(), initial=0), sizes.values())))

    def numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        first, size = self.ranges.get(lang, (0, 0))
        at = pc.index_in(pa.array(words, pa.binary()), self.words.slice(first, size).cast(pa.binary()))
        return pc.fill_null(pc.add(at.cast(pa.int64()), first + 1), 0).to_numpy()


class Chunks:
    """Chunks of one language, whose phrases count as often as their chunk occurs."""

    def __init__(self, rows: list[tuple[bytes, int]]):
        chunks, times = zip(*rows)
        self.words = Words(chunks)
        self.times = np.array(times, np.int64)[self.words.text]

    def begins(self, n: int) -> np.ndarray:
        """Positions of the chunks' own words that begin a phrase of ``n`` words."""
        piece, last = self.words.piece, max(0, len(self.words.piece) - n + 1)
        return np.flatnonzero(self.words.own[:last] & (piece[:last] == piece[n - 1:]))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; the empty word counts them all."""
    for lang, rows in _slices(batches):
        chunks = Chunks(rows)
        own, distinct = chunks.begins(1), chunks.words.distinct
        counts = np.bincount(chunks.words.ids[own], chunks.times[own], len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(distinct) + 1), pa.string()), pa.array([b"", *distinct], pa.binary()).cast(pa.string()),
             pa.array(np.append(counts.sum(), counts))], ["lang", "phrase", "count"])


def _pairs(vocabulary: Vocabulary):
    """Counts of pairs of frequent words; a pair's ``head`` holds the numbers of both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _slices(batches):
            chunks = Chunks(rows)
            ids, at = vocabulary.numbers(lang, chunks.words.distinct)[chunks.words.ids], chunks.begins(2)
            at = at[(ids[at] > 0) & (ids[at + 1] > 0)]
            heads, times = ids[at] << 32 | ids[at + 1], chunks.times[at]
            if (times == 1).all():
                heads, counts = np.unique(heads, return_counts=True)
            else:
                heads, number = np.unique(heads, return_inverse=True)
                counts = np.bincount(number, times, len(heads)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(heads), pa.array(counts)], ["head", "count"])
    return count


def _longer(vocabulary: Vocabulary, frequent: np.ndarray):
    """Phrases of three words or more that hold frequent pairs only, one row for each place where one stands."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _slices(batches):
            chunks = Chunks(rows)
            ids = np.append(vocabulary.numbers(lang, chunks.words.distinct)[chunks.words.ids], np.zeros(LONGEST, np.int64))
            heads = ids[:-1] << 32 | ids[1:]
            pairs = (ids[:-1] > 0) & (ids[1:] > 0)
            pairs[pairs] = _held(frequent, heads[pairs])
            for n in range(3, LONGEST + 1):
                at = chunks.begins(n)
                for step in range(n - 1):
                    at = at[pairs[at + step]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[at]), pa.array(heads[at + 2] if n > 3 else ids[at + 2] << 32),
                     pa.array(ids[at + 4] if n > 4 else np.zeros(len(at), np.int64)), pa.array(chunks.times[at])],
                    ["head", "middle", "last", "count"])
    return find


def _spelled(vocabulary: Vocabulary):
    """Phrases as text instead of the numbers of their words."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, middle, last = (batch[c].to_numpy() for c in ("head", "middle", "last"))
            ids = np.stack([head >> 32, head & 0xFFFFFFFF, middle >> 32, middle & 0xFFFFFFFF, last])
            words = [vocabulary.words.take(pa.array(i - 1, mask=i == 0)) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [vocabulary.langs.take(pa.array(ids[0] - 1)), pc.binary_join_element_wise(*words, " ", null_handling="skip"),
                 pa.array((ids > 0).sum(0).astype(np.int32)), batch["count"]], ["lang", "phrase", "words", "count"])
    return spell


def count_phrases(chunks: DataFrame, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact counts (lang, phrase, words, count) of phrases of 1 to 5 words with ``least`` or more.

    The empty phrase of 0 words counts all words of the language. A phrase is
    only as frequent as its rarest word and pair of words. Words are therefore
    counted first, then pairs of frequent words, then longer phrases of
    frequent pairs. From the second step on words are numbers, so phrases are
    told apart exactly, and only frequent ones are written out as text. The
    frequent words are sent to every task, and a filter of the frequent pairs,
    which can only let a rare phrase through to be counted.
    """
    frequent = lambda rows, *key: rows.groupBy(*key).agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    words = cut_lineage(frequent(chunks.mapInArrow(_words, "lang string, phrase string, count long"), "lang", "phrase"))
    vocabulary = Vocabulary(words.toArrow())
    pairs = cut_lineage(frequent(chunks.mapInArrow(_pairs(vocabulary), "head long, count long"), "head"))
    longer = frequent(chunks.mapInArrow(_longer(vocabulary, filter_of(pairs, filter_bits)),
                                        "head long, middle long, last long, count long"), "head", "middle", "last")
    none = F.lit(0).cast("long")
    return (words.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(1).alias("words"), "count")
            .union(pairs.select("head", none.alias("middle"), none.alias("last"), "count").union(longer)
                   .mapInArrow(_spelled(vocabulary), "lang string, phrase string, words int, count long")))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: (lang, phrase, a, l, r, n, score).

    The score of a cut is the whole part of 1000 a n / (l r), for a phrase seen
    a times whose parts are seen l and r times among n words; the lowest score
    counts, the earliest cut of equal ones. Phrases that always stand inside the
    same longer phrase are left out. Products may have up to 38 digits.
    """
    # One row per language, so it fits every task however large the corpus is.
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    part = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("count").alias("seen"))
    parts = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    cuts = (phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"),
                                              F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("left", joined(F.lit(1), F.col("k")))
            .withColumn("right", joined(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(part.select("lang", F.col("part").alias("left"), F.col("seen").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("seen").alias("r")), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * ({exact('a')} * {exact('n')})) div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase inside one of equal count two words longer also lies in one of equal count between them.
    inside = (phrases.where("words > 2").select("lang", "count", F.explode(F.array(
        joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    return (weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_collocations(docs: DataFrame, least: int = 100, most: int = 2000, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``most`` highest scores of each language of ``docs`` (lang, text), with their rank from 1.

    Pieces end at ``. , ; : ! ?`` and line ends, words at blanks and tabs; A-Z
    are lower-cased. Null texts are empty, and null languages count as ``und``.
    Equal scores rank by count, then phrase. A table without phrases gives no rows.
    """
    phrases = cut_lineage(count_phrases(cut_lineage(distinct_chunks(docs, chunk_words)), least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(phrases).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, among those seen 100 times or more."""
    return mine_collocations(documents(spark, base)).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
