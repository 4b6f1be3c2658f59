import os

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import language_id as own
from tests.llm.conftest import ENGLISH, GERMAN, sentence, table


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net = {k: v.astype(np.float64) for k, v in own._new_weights(3, rng).items()}
    words, labels = rng.integers(0, 256, (5, 4)), np.array([0, 1, 2, 1, 0])
    _, slopes = own.gradients(net, words, labels)
    for name, at in [("forward_gates", (2, 3)), ("backward_state", (1, 1)), ("out", (4, 1)),
                     ("forward_in", (int(words[0, 1]), 5)), ("backward_in", (int(words[2, 2]), 40))]:
        losses = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in net.items()}
            moved[name][at] += step
            losses.append(own.gradients(moved, words, labels)[0])
        assert abs((losses[0] - losses[1]) / 2e-2 - slopes[name][at]) < 2e-4


def test_held_out_texts_are_recognised(spark):
    labelled = (table(spark, [sentence(ENGLISH, i) for i in range(40)])
                .union(table(spark, [sentence(GERMAN, i) for i in range(40)], 100).replace("en", "de", subset=["lang"])))
    new = table(spark, [sentence(ENGLISH, 900), sentence(GERMAN, 901), "?! 12² ½ ①", None, ""]).withColumn(
        "_language", F.lit("stays"))
    found = own.identify_languages(new, labelled, steps=300).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert found[0].score > 0.6 and found[2].score == 0 and found[0]["_language"] == "stays"


def test_held_out_documents_are_recognised(spark, data_root):
    found = own.document_languages(spark, os.path.join(data_root, "sf0.1"))
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("lang is not null")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()
    assert right[0] > 0.98


def test_odd_rows(spark, odd_documents, no_documents):
    found = own.identify_languages(odd_documents, odd_documents, steps=20)
    assert found.count() == odd_documents.count()
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {1, 2, 3, 9}
    assert own.identify_languages(no_documents, odd_documents, steps=5).count() == 0
    assert {r.lang_pred for r in own.identify_languages(odd_documents, no_documents).collect()} == {"und"}
