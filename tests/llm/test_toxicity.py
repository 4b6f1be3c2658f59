import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm.toxicity import (LexiconAutomaton, calibration, context_factor, document_toxicity, learn_lexicon,
                                   score_toxicity)
from tests.llm.conftest import ENGLISH, sentence, table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abc", k=n))
    terms = {word(rng.randint(3, 10)): (0.9, False) for _ in range(12)}
    automaton = LexiconAutomaton(terms)
    for _ in range(2000):
        tried = word(rng.randint(1, 11))
        reach = [d for t in terms if (d := edits(tried, t)) <= (len(t) >= 5) + (len(t) >= 9)]
        found = automaton.match(tried)
        assert (found[1] if found else None) == min(reach, default=None), tried


def test_stems_match_any_ending():
    automaton = LexiconAutomaton({"grubl": (0.8, True)})
    assert automaton.match("grublheit") == (0.8, 0)
    assert automaton.match("grobl") is None


def test_rare_terms_are_found_misspelt():
    assert LexiconAutomaton({"blorgface": (0.6, False)}).match("bl0rgfase") == (0.6, 2)


def test_words_stand_beside_their_stem():
    automaton = LexiconAutomaton({"grubl*": (0.8, True), "grubl": (0.9, False)})
    assert automaton.match("grublheit") == (0.8, 0) and automaton.match("grubl") == (0.9, 0)
    assert automaton.match("gr0bl") == (0.9, 1)


def test_quotation_weakens_a_hit():
    assert context_factor('he wrote " blorg " once'.split(), 3) < 0.5
    assert context_factor("you are a blorg".split(), 3) == 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up insults "blorgface" and "snarkwit" mark the toxic texts."""
    texts = [sentence(ENGLISH, i, 20) + (f" {('blorgface', 'snarkwit')[i % 2]} " if i % 4 < 2 else " ") + "end"
             for i in range(80)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(80)], "doc_id long, toxic int")
    return docs, labels


def test_misspelt_terms_are_found(spark, labelled):
    new = table(spark, ["you blorgfase there", "green stones and people", "a snarkwit", None, ""])
    scores = [r.score for r in score_toxicity(new, *labelled).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and scores[2] > 0.5
    assert scores[1] == scores[3] == scores[4] < 0.3


def test_learned_stems_keep_misspelt_words(spark):
    """Five forms of the made-up insult "snarkwit" form a stem; its words are still found when misspelt."""
    forms = ["snarkwit", "snarkwits", "snarkwitty", "snarkwitism", "snarkwitness"]
    texts = [sentence(ENGLISH, i, 20) + (f" {forms[i // 2 % 5]} " if i % 2 else " ") + "end" for i in range(400)]
    terms, _ = learn_lexicon(spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, toxic int"), 1, 1)
    assert any(is_stem for _, is_stem in terms.values())
    automaton = LexiconAutomaton(terms)
    assert automaton.match("snarkwitling")[1] == 0 and automaton.match("sn4rkwit")[1] == 1


def test_words_of_any_alphabet_are_learned(spark):
    """Made-up insults in Cyrillic, Greek, Arabic and Chinese letters."""
    insults = ["блоргун", "σναρκωτης", "بلورغون", "笨蛋"]
    texts = [sentence(ENGLISH, i, 20) + (f" {insults[i // 2 % 4]} " if i % 2 else " ") + "end" for i in range(240)]
    terms, _ = learn_lexicon(spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, toxic int"), 1, 1)
    assert set(insults) <= set(terms)


def test_calibration_never_runs_away():
    """Evidence that parts the classes almost fully made plain Newton steps jump between extremes."""
    rows = [(0.01, 0, 9.0)] * 4000 + [(13.8, 1, 1.0)] * 4000 + [(13.8, 0, 9.0)] * 3 + [(0.01, 1, 1.0)] * 3
    slope, start = calibration(rows)
    chance = lambda x: 1 / (1 + np.exp(-(slope * x + start)))
    assert chance(13.8) > 0.9 and chance(0.01) < 0.01


def test_large_corpora_with_copies_are_scored(spark):
    """Over 4,000 documents of each class, a third of them copies; "blorgface" and "snarkwit" are made-up insults."""
    insult = lambda i: f" {('blorgface', 'snarkwit')[i % 3 % 2]} " if i % 2 else " "
    texts = [sentence(ENGLISH, i if i % 3 else i % 2, 12) + insult(i if i % 3 else i % 2) + "end" for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9000)], "doc_id long, toxic int")
    scored = score_toxicity(docs, docs, labels).groupBy(F.col("doc_id") % 2).agg(F.min("score"), F.max("score")).collect()
    clean, toxic = sorted(tuple(r) for r in scored)
    assert clean[2] < 0.5 < toxic[1]


def test_held_out_documents_are_scored_well(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = document_toxicity(spark, base)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    counts = {tuple(r)[:2]: r["count"] for r in scored.where("held_out").join(
        spark.read.parquet(f"{base}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_odd_rows(labelled, odd_documents, no_documents):
    assert score_toxicity(odd_documents, *labelled).where("score < 0.5").count() == odd_documents.count()
    assert score_toxicity(no_documents, *labelled).count() == 0
    assert score_toxicity(odd_documents, no_documents, labelled[1]).count() == odd_documents.count()
