"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

Words and word stems that set toxic documents apart from clean ones form the
lexicon. A Levenshtein automaton is intersected with the lexicon's trie, so
misspelled terms are found as well, and the words around a hit tell quoted
terms from abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from seatwise.llm.common import documents, fold, sample_ids
from seatwise.session import cut_lineage
from seatwise.sources.tables import read_table

WORD = re.compile(r"[\w@$]+")
JAVA_WORD = r"([\p{L}\p{N}_@$]+)"    # the same words for Spark, whose \w is ASCII only
MARKS = '"“”„«»'
TOKEN = re.compile(rf"[\w@$]+|[{MARKS}]")
WINDOW = 6
REPORTING = frozenset("word words term called said says quote quoted wrote wort begriff sagte schrieb zitat "
                      "mot terme citation palabra término dijo escribió cita".split())
ADDRESS = frozenset("you your youre du dein deine ihr tu toi ton vous tú eres usted".split())
BASE_SCORE = 0.01
PER_CLASS = 4000      # labelled documents of each class to learn from
MOST_CACHED = 1_000_000


class LexiconAutomaton:
    """Finds the lexicon term nearest to a word.

    ``terms`` maps a term to (weight, is_stem). A stem matches, without errors,
    every word that begins with it; it may end in ``*``, so that a word of the
    same letters can stand beside it. Other terms allow one edit from five letters
    and two from nine. The automaton's states are sets of
    (trie node, errors so far); they are built when a word first needs them.
    """

    def __init__(self, terms: dict[str, tuple[float, bool]]):
        self.children: list[dict[str, int]] = [{}]
        self.stems: dict[int, float] = {}
        self.words: dict[int, tuple[float, int]] = {}
        self.allowed = [0]
        for term, (weight, is_stem) in terms.items():
            edits = 0 if is_stem else (len(term) >= 5) + (len(term) >= 9)
            node = 0
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            if is_stem:
                self.stems[node] = weight
            else:
                self.words[node] = weight, edits
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.accepted: dict[frozenset, tuple[float, int] | None] = {}
        self.start = self._with_deletions({(0, 0)})

    def _with_deletions(self, states: set[tuple[int, int]]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            node, errors = todo.pop()
            for child in self.children[node].values():
                if errors < self.allowed[child] and (child, errors + 1) not in seen:
                    seen.add((child, errors + 1))
                    todo.append((child, errors + 1))
        return frozenset(seen)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, errors in states:
            match = self.children[node].get(letter)
            if match is not None and errors <= self.allowed[match]:
                after.add((match, errors))
            if errors < self.allowed[node]:
                after.add((node, errors + 1))
                after.update((child, errors + 1) for child in self.children[node].values()
                             if errors < self.allowed[child])
        return self._with_deletions(after)

    def _best(self, states: frozenset, stems: bool) -> tuple[float, int] | None:
        hits = [(0, -self.stems[node]) for node, errors in states if node in self.stems and not errors]
        if not stems:
            hits += [(errors, -self.words[node][0]) for node, errors in states
                     if node in self.words and errors <= self.words[node][1]]
        return (-min(hits)[1], min(hits)[0]) if hits else None

    def match(self, word: str) -> tuple[float, int] | None:
        """(weight, errors) of the nearest term, or None."""
        states, stem = self.start, None
        for letter in word:
            steps = self.steps.setdefault(states, {})
            if letter not in steps:
                steps[letter] = self._step(states, letter)
            states = steps[letter]
            if not states:
                return stem
            if states not in self.accepted:
                self.accepted[states] = self._best(states, stems=True)
            stem = self.accepted[states] or stem
        whole = self._best(states, stems=False)
        return min((m for m in (whole, stem) if m), key=lambda m: (m[1], -m[0]), default=None)


def context_factor(tokens: list[str], at: int) -> float:
    """How far the words around position ``at`` leave its term as abuse, from 0.4 (quoted) to 1."""
    before, after = tokens[max(0, at - WINDOW):at], tokens[at + 1:at + 1 + WINDOW]
    near = {*before, *after}
    if near & ADDRESS:
        return 1.0
    quoted = any(t in MARKS for t in before[-3:]) and any(t in MARKS for t in after[:3])
    return (0.5 if quoted else 1.0) * (0.8 if near & REPORTING else 1.0)


def text_score(text: str, hits: dict[str, tuple[float, int]], per_error: float = 0.85) -> float:
    """Chance that at least one hit of the text is abuse.

    Each error lowers a hit, and more so for terms of low weight, which clean words resemble more often.
    """
    tokens = TOKEN.findall(text)
    clean = 1 - BASE_SCORE
    for at, token in enumerate(tokens):
        if token in hits:
            weight, errors = hits[token]
            clean *= 1 - weight * (weight * per_error) ** errors * context_factor(tokens, at)
    return 1 - clean


def _scorer(terms: dict[str, tuple[float, bool]], harmless: frozenset[str]):
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, seen, hits = LexiconAutomaton(terms), set(harmless), {}
        for texts in batches:
            out = []
            for text in texts:
                text = (text.as_py() or "").lower()
                words = set(WORD.findall(text))
                for word in words - seen:
                    if found := automaton.match(word):
                        hits[word] = found
                seen |= words
                out.append(BASE_SCORE if words.isdisjoint(hits) else text_score(text, hits))
            if len(seen) > MOST_CACHED:
                automaton, seen, hits = LexiconAutomaton(terms), set(harmless), {}
            yield pa.array(out, pa.float64())
    return score


def _misspelt(terms: dict[str, tuple[float, bool]]):
    @arrow_udf("boolean")
    def misspelt(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(terms)
        for words in batches:
            yield pa.array([bool((m := automaton.match(w)) and m[1]) for w in words.to_pylist()], pa.bool_())
    return misspelt


def learn_lexicon(texts: DataFrame, per_toxic: float, per_clean: float, most_terms: int = 20_000
                  ) -> tuple[dict[str, tuple[float, bool]], frozenset[str]]:
    """Terms with their weights, and clean words that only look like a misspelt term.

    ``texts`` (text, toxic) are the sampled texts to learn from; each toxic one
    stands for ``per_toxic`` documents and each clean one for ``per_clean``. A
    word or stem (first four to six letters of several words) enters if its
    texts are toxic more often than chance allows among all words seen. Its
    weight is the smoothed share of toxic documents among those it stands for,
    so it does not depend on how large a sample was drawn. At most
    ``most_terms`` terms enter, the most telling ones first.
    """
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, frozenset()
    drawn = toxic / (toxic + clean)
    prior = toxic * per_toxic / (toxic * per_toxic + clean * per_clean)
    rows = texts.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(JAVA_WORD)))
                        .alias("words"))
    counts = F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    words = cut_lineage(rows.select("toxic", F.explode("words").alias("term")).groupBy("term").agg(*counts))
    # Only beginnings of several words of toxic documents can be stems; these are counted by document.
    likely = (words.where("t > 0").select("term", "t", "c", F.explode(F.sequence(F.lit(4), F.lit(6))).alias("n"))
              .where(F.length("term") > F.col("n")).groupBy(F.left("term", F.col("n")).alias("term"))
              .agg(F.count("*").alias("forms"), F.sum("t").alias("t"), F.sum("c").alias("c"))
              .where((F.col("forms") >= 5) & (F.col("t") > F.col("c") * toxic / clean)).select("term"))
    begins = F.array_distinct(F.flatten(F.transform(F.filter("words", lambda w: F.length(w) > 4), lambda w: F.array(
        F.left(w, F.lit(4)), F.left(w, F.lit(5)), F.left(w, F.lit(6))))))
    stems = (rows.select("toxic", F.explode(begins).alias("term")).join(likely, "term", "left_semi")
             .groupBy("term").agg(*counts))
    bar = log2(max(2, words.count())) - 2
    share = F.col("t") / (F.col("t") + F.col("c"))
    stands_toxic, stands_clean = F.col("t") * per_toxic, F.col("c") * per_clean
    true_share = stands_toxic / (stands_toxic + stands_clean)
    surprise = (F.when(F.col("t") > 0, F.col("t") * F.log2(share / drawn)).otherwise(0.0)
                + F.when(F.col("c") > 0, F.col("c") * F.log2((1 - share) / (1 - drawn))).otherwise(0.0))
    # Smoothed by two texts of the usual mix, each standing for as many documents as a sampled one does.
    usual = 2 * (toxic * per_toxic + clean * per_clean) / (toxic + clean)
    weight = (stands_toxic + usual * prior) / (stands_toxic + stands_clean + usual)
    found = (words.withColumn("stem", F.lit(False)).union(stems.withColumn("stem", F.lit(True)))
             .where((share > drawn) & (true_share > 0.5) & (surprise >= bar))
             .select("term", "stem", weight.alias("weight"), surprise.alias("surprise"))
             .orderBy(F.desc("surprise"), "term", "stem").limit(most_terms).collect())
    # A stem stands for longer stems and lends its weight to its words, which stay: only they are found when misspelt.
    starts = {r.term: r.weight for r in found if r.stem}
    cover = lambda term, below: next((starts[term[:n]] for n in range(4, below) if term[:n] in starts), None)
    terms = {r.term + "*": (r.weight, True) for r in found if r.stem and cover(r.term, len(r.term)) is None}
    terms |= {r.term: (cover(r.term, min(7, len(r.term) + 1)) or r.weight, False) for r in found if not r.stem}
    harmless = words.where((F.col("c") > 0) & (true_share < 0.5)).where(_misspelt(terms)("term"))
    return terms, frozenset(r.term for r in harmless.select("term").collect())


def calibration(rows: list[tuple[float, int, float]], most_steps: int = 100) -> tuple[float, float]:
    """Slope and intercept that turn the evidence of (evidence, toxic, weight) rows into a probability.

    Logistic regression with a weak pull towards (1, -2). Each Newton step is
    halved until it lowers the loss, so the fit cannot run away.
    """
    data, start = np.array(rows, float).reshape(-1, 3), np.array([1.0, -2.0])
    design, label = np.column_stack([data[:, 0], np.ones(len(data))]), data[:, 1]
    weight = data[:, 2] / max(data[:, 2].mean(), 1e-12) if len(data) else data[:, 2]

    def loss(fit):
        odds = design @ fit
        return weight @ (np.logaddexp(0, odds) - label * odds) + 0.05 * ((fit - start) ** 2).sum()

    fit = start
    for _ in range(most_steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ fit, -500, 500)))
        slope = design.T @ (weight * (chance - label)) + 0.1 * (fit - start)
        step = np.linalg.solve((design * (weight * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and loss(fit - step) > loss(fit):
            step = step / 2
        fit = fit - step
        if np.abs(step).max() <= 1e-9:
            break
    return max(0.1, float(fit[0])), float(fit[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, column: str = "score",
                   per_class: int = PER_CLASS) -> DataFrame:
    """``docs`` with the toxicity of each whole text in ``column``, from 0 to 1.

    The lexicon is learned from up to ``per_class`` documents of each class in
    ``labelled`` (doc_id, text) and ``labels`` (doc_id, toxic), and so is the
    probability that goes with the hits of a text. Equal texts of a class count
    once, and each class is weighed by its true size. Texts without a hit, null
    and empty ones included, share the lowest score, and equal texts have equal
    scores; without labels of both classes all texts do. Text without spaces
    is one word. A column of that name is replaced; other columns stay.
    """
    classes = labels.where(F.col("toxic").isin(0, 1))
    sizes = {r.toxic: r["count"] for r in classes.groupBy("toxic").count().collect()}
    sample = cut_lineage(sample_ids(classes, "doc_id", "toxic", per_class))
    texts = cut_lineage(labelled.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                        .select("text", "toxic").distinct())
    drawn = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    stands = {c: sizes.get(c, 0) / max(1, drawn.get(c, 0)) for c in (0, 1)}
    terms, harmless = learn_lexicon(texts, stands[1], stands[0])
    scorer = _scorer(terms, harmless)
    evidence = -F.log(1.0 - F.least(scorer("text"), F.lit(1 - 1e-6)))
    scored = texts.select(evidence.alias("evidence"), "toxic").collect() if terms else []
    slope, start = calibration([(r.evidence, r.toxic, stands[r.toxic]) for r in scored])
    return docs.withColumn(column, 1 / (1 + F.exp(-(slope * evidence + start))))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labelled ones."""
    docs, labels = documents(spark, base), read_table(spark, base, "labels")
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    return (score_toxicity(docs, docs, known)
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
