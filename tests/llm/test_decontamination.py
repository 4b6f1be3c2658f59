import random

import numpy as np

from seatwise.llm import decontamination
from seatwise.llm.decontamination import common_subsequence, drop_leaked, find_leaks
from tests.llm.conftest import sentence, table

# Made-up words: a few common ones and many rare ones.
WORDS = "the of and to in is that".split() * 30 + [f"w{i}" for i in range(900)]


def test_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(100):
        a, b = rng.integers(0, 6, rng.integers(1, 15)), rng.integers(0, 6, rng.integers(1, 15))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y and x else max(best[i, j + 1], best[i + 1, j])
        assert common_subsequence(a, b) == best[-1, -1]


def leaky_documents(spark):
    """60 documents, every third with a quoted or paraphrased item, and the benchmark of 12 items."""
    rng = random.Random(5)
    items = [sentence(WORDS, 1000 + i, 25 + i) for i in range(12)]
    texts = []
    for i in range(60):
        leak = items[i % 12].split() if i % 3 == 0 else []
        if i % 6 == 3:  # a paraphrase: some words replaced, some added
            leak = [w if rng.random() > 0.12 else "other" for w in leak]
            leak.insert(9, "indeed")
        texts.append(" ".join([sentence(WORDS, i, 150), *leak, sentence(WORDS, 500 + i, 90)]))
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "?")], "item_id long, text string")
    return table(spark, texts), bench


def test_quotes_and_paraphrases_are_found(spark):
    docs, bench = leaky_documents(spark)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == {(i, i % 12) for i in range(0, 60, 3)}
    assert {r.doc_id for r in drop_leaked(docs, bench).collect()} == {i for i in range(60) if i % 3}


def test_the_size_of_blocks_changes_no_result(spark, monkeypatch):
    docs, bench = leaky_documents(spark)
    whole = sorted(find_leaks(docs, bench).collect())
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 4)
    parted = sorted(find_leaks(docs, bench).collect())
    assert len(whole) == 20 and [r[:3] for r in parted] == [r[:3] for r in whole]
    np.testing.assert_allclose([r[3:] for r in parted], [r[3:] for r in whole], rtol=1e-4)


def test_odd_rows(spark, odd_documents, no_documents):
    bench = spark.createDataFrame([(1, "entirely different words stand here")], "item_id long, text string")
    assert find_leaks(odd_documents, bench).count() == 0
    assert drop_leaked(odd_documents, bench).count() == odd_documents.count()
    assert find_leaks(no_documents, bench).count() == 0
    assert find_leaks(odd_documents, bench.where("item_id > 1")).count() == 0
