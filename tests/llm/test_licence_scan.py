from pyspark.sql import functions as F

from seatwise.llm.licence_scan import scan_licences, train
from tests.llm.conftest import ENGLISH, sentence, table


def test_notices_are_found_and_named(spark, odd_documents):
    texts = [sentence(ENGLISH, i) for i in range(60)]
    texts[3] += "\nReleased under the MIT License.\nthe end"
    texts[7] = "This work is licensed under the GNU General Public License, version 3."
    texts[9] += "\nPermission is hereby granted, free of charge, to anyone obtaining a copy of this software and manual."
    texts[11] += "\nThe released prisoners walked under the green stones."
    texts[12] += "\nRedistribution and use in source and binary forms, with or without changes, are permitted."
    docs = table(spark, texts).union(odd_documents.selectExpr("doc_id + 100", "text", "lang", "source", "n_chars", "score",
                                                              "component_id"))
    found = {(r.doc_id, r.paragraph, r.family) for r in scan_licences(docs).collect()}
    assert found == {(3, 1, "MIT"), (7, 0, "GPL"), (9, 1, "MIT"), (12, 1, "BSD")}


def test_no_documents(no_documents):
    assert scan_licences(no_documents).count() == 0


def test_common_words_are_counted_in_the_whole_corpus(spark):
    notices = {"MIT": ["warranty of zircon quality is granted to owners"]}
    texts = spark.range(6000).selectExpr("id as doc_id", "concat('house ', id, ' has windows') as text")
    first = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(4000).withColumn("old", F.lit(True)).select("doc_id", "old")
    docs = texts.join(first, "doc_id", "left").selectExpr("doc_id", "if(old, text, concat(text, ' and zircon')) as text")
    assert "zircon" not in train(docs, notices).words
