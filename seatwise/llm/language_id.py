"""Language identification with a bidirectional recurrent network over bytes.

A small gated recurrent network reads the bytes of a text in both directions
and gives every byte position a probability for each language; a document's
probabilities are the mean over all its positions. The network starts afresh at
each white-space separated word, so a word's positions get the same
probabilities wherever it stands, and each task runs the network once for every
distinct word it meets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from seatwise.llm.common import documents, fold, free_name, kept_by_worker, sample_ids

HIDDEN = 16
SEGMENT = 48        # longer words are read in segments of so many bytes
UNDETERMINED = "und"
RESULT = "struct<lang_pred: string, score: double>"
MOST_CACHED = 400_000   # words whose sums a worker keeps


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _new_weights(languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def normal(*shape, scale):
        return rng.normal(0, scale, shape).astype(np.float32)

    net = {"out": normal(2 * HIDDEN, languages, scale=0.2), "bias": np.zeros(languages, np.float32)}
    for way in ("forward", "backward"):
        net[f"{way}_in"] = normal(256, 3 * HIDDEN, scale=0.3)
        net[f"{way}_gates"] = normal(HIDDEN, 2 * HIDDEN, scale=0.25)
        net[f"{way}_state"] = normal(HIDDEN, HIDDEN, scale=0.25)
    return net


def _read(net: dict, way: str, words: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States (words, positions, HIDDEN) of one direction; with ``keep``, also what training needs."""
    n, length = words.shape
    state, states, steps = np.zeros((n, HIDDEN), np.float32), np.empty((n, length, HIDDEN), np.float32), []
    for at in range(length) if way == "forward" else reversed(range(length)):
        given = net[f"{way}_in"][words[:, at]]
        gates = _sigmoid(given[:, :2 * HIDDEN] + state @ net[f"{way}_gates"])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + (reset * state) @ net[f"{way}_state"])
        if keep:
            steps.append((at, state, update, reset, new))
        state = state + update * (new - state)
        states[:, at] = state
    return states, steps


def position_probabilities(net: dict, words: np.ndarray, keep: bool = False):
    """Each position's language probabilities for words of one length, given as (words, length) bytes."""
    ahead, back = _read(net, "forward", words, keep), _read(net, "backward", words, keep)
    states = np.concatenate([ahead[0], back[0]], axis=2)
    logits = states @ net["out"] + net["bias"]
    logits -= logits.max(axis=2, keepdims=True)
    odds = np.exp(logits)
    odds /= odds.sum(axis=2, keepdims=True)
    return (odds, states, ahead[1], back[1]) if keep else odds


def gradients(net: dict, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    odds, states, *steps = position_probabilities(net, words, keep=True)
    n, length, _ = odds.shape
    rows = np.arange(n)[:, None], np.arange(length)[None, :], labels[:, None]
    loss = float(-np.log(odds[rows] + 1e-9).mean())
    wrong = odds.copy()
    wrong[rows] -= 1
    wrong /= n * length
    out = {"out": np.einsum("nlh,nlk->hk", states, wrong), "bias": wrong.sum(axis=(0, 1))}
    above = wrong @ net["out"].T
    for way, part, own in (("forward", slice(0, HIDDEN), steps[0]), ("backward", slice(HIDDEN, None), steps[1])):
        into, gates_w, state_w = (np.zeros_like(net[f"{way}_{k}"]) for k in ("in", "gates", "state"))
        later = np.zeros((n, HIDDEN), np.float32)
        for at, state, update, reset, new in reversed(own):
            d = above[:, at, part] + later
            d_new = d * update * (1 - new * new)
            through = d_new @ net[f"{way}_state"].T
            d_gates = np.concatenate([d * (new - state) * update * (1 - update),
                                      through * state * reset * (1 - reset)], axis=1)
            state_w += (reset * state).T @ d_new
            gates_w += state.T @ d_gates
            np.add.at(into, words[:, at], np.concatenate([d_gates, d_new], axis=1))
            later = d * (1 - update) + through * reset + d_gates @ net[f"{way}_gates"].T
        out |= {f"{way}_in": into, f"{way}_gates": gates_w, f"{way}_state": state_w}
    return loss, out


def fit_network(texts: list[str], labels: list[int], languages: int, steps: int = 1500,
                batch: int = 256, seed: int = 7) -> dict[str, np.ndarray]:
    """Train the network on the words of labelled texts, languages in equal shares."""
    rng = np.random.default_rng(seed)
    net = _new_weights(languages, rng)
    by_length: dict[int, tuple[list[bytes], list[int]]] = {}
    for text, label in zip(texts, labels):
        for word in text.lower().split():
            for piece in _segments(word):
                words, own = by_length.setdefault(len(piece), ([], []))
                words.append(piece)
                own.append(label)
    pools = []
    for length, (words, own) in sorted(by_length.items()):
        data, own = np.frombuffer(b"".join(words), np.uint8).reshape(-1, length), np.array(own)
        pools.append((data, own, [np.flatnonzero(own == k) for k in range(languages)]))
    if not pools:
        return net
    share = np.array([len(p[0]) for p in pools], float)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        data, own, members = pools[rng.choice(len(pools), p=share / share.sum())]
        there = [m for m in members if len(m)]
        chosen = np.concatenate([rng.choice(m, max(1, batch // len(there))) for m in there])
        _, slope = gradients(net, data[chosen], own[chosen])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            net[k] = (net[k] - rate * first[k] / (1 - 0.9 ** step)
                      / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def _segments(word: str) -> list[bytes]:
    data = word.encode("utf-8", "replace")
    return [data[i:i + SEGMENT] for i in range(0, len(data), SEGMENT)]


def word_sums(net: dict, words: list[str], chunk: int = 8192) -> np.ndarray:
    """For each word the sum of its positions' probabilities, and last the number of positions."""
    out = np.zeros((len(words), len(net["bias"]) + 1), np.float32)
    by_length: dict[int, tuple[list[bytes], list[int]]] = {}
    for k, word in enumerate(words):
        for piece in _segments(word):
            pieces, owners = by_length.setdefault(len(piece), ([], []))
            pieces.append(piece)
            owners.append(k)
    for length, (pieces, owners) in by_length.items():
        for i in range(0, len(pieces), chunk):
            data = np.frombuffer(b"".join(pieces[i:i + chunk]), np.uint8).reshape(-1, length)
            sums = position_probabilities(net, data).sum(axis=1)
            np.add.at(out, owners[i:i + chunk], np.column_stack([sums, np.full(len(sums), length, np.float32)]))
    return out


class WordSums:
    """What ``word_sums`` gives for the words seen so far; ``of`` names the network."""

    def __init__(self, of: str):
        self.rows: dict[str, int] = {}
        self.sums: np.ndarray | None = None

    def learn(self, net: dict, texts: list[list[str] | None]) -> None:
        """Add the words of some split texts."""
        if len(self.rows) > MOST_CACHED:
            self.rows, self.sums = {}, None
        new = list(set().union(*(words for words in texts if words)) - self.rows.keys())
        if new:
            at, sums = len(self.rows), word_sums(net, new)
            self.rows.update(zip(new, range(at, at + len(new))))
            self.sums = sums if self.sums is None else np.concatenate([self.sums, sums])

    def total(self, words: list[str]) -> np.ndarray:
        """The sum over all words of a text."""
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return self.sums[rows].sum(axis=0, dtype=np.float64)


def _predictor(net: dict, languages: list[str]):
    name = hashlib.sha256(b"".join(net[k].tobytes() for k in sorted(net))).hexdigest()

    @arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = kept_by_worker(WordSums, name)
        for texts in batches:
            names, scores = [], []
            for start in range(0, len(texts), 500):
                parts = [t.lower().split() if t and languages and any(map(str.isalpha, t)) else None
                         for t in texts.slice(start, 500).to_pylist()]
                known.learn(net, parts)
                for words in parts:
                    if not words:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    total = known.total(words)
                    best = int(total[:-1].argmax())
                    names.append(languages[best])
                    scores.append(min(1.0, float(total[best] / total[-1])))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 300,
                       words_each: int = 150, steps: int = 1500) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the document's mean probability of that language.

    The network learns from ``labelled`` (doc_id, text, lang): an excerpt of
    ``words_each`` words from each of at most ``per_language`` documents per
    language. Every document of ``docs`` is read whole. Texts that are null, empty or hold no letter
    get ``und`` and 0, and so does every text if nothing is labelled. Of equally
    likely languages the first in the alphabet is taken. Columns of
    ``docs`` named ``lang_pred`` or ``score`` are replaced; others stay.
    """
    chosen = F.broadcast(sample_ids(labelled, "doc_id", "lang", per_language))
    words = F.split(F.trim("text"), r"\s+")
    start = F.lit(1) + F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(words) - words_each, F.lit(1)))
    rows = (labelled.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
            .groupBy("doc_id", "lang")
            .agg(F.min(F.left(F.array_join(F.slice(words, start.cast("int"), words_each), " "),
                              F.lit(20 * words_each))).alias("excerpt"))
            .orderBy("doc_id", "lang").collect())
    languages = sorted({r.lang for r in rows})
    net = fit_network([r.excerpt for r in rows], [languages.index(r.lang) for r in rows], len(languages), steps)
    found = free_name(docs, "_language")
    return docs.withColumn(found, _predictor(net, languages)("text")).withColumns(
        {"lang_pred": F.col(found)["lang_pred"], "score": F.col(found)["score"]}).drop(found)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, base)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
