import corpus_pipeline
from tests.llm.conftest import ENGLISH, GERMAN, sentence, table


def test_stages_take_effect_one_after_another(spark, tmp_path):
    """Made-up documents of which each stage but the last drops or changes some."""
    item = sentence([f"q{i}" for i in range(500)], 1, 30)
    texts = ([sentence(ENGLISH, i, 60) for i in range(30)] + ["123 456", None] + [sentence(ENGLISH, 3, 60)]
             + [f"{sentence(ENGLISH, 77, 50)} {item} {sentence(ENGLISH, 78, 50)}"])
    english = table(spark, texts)
    german = table(spark, [sentence(GERMAN, i, 60) for i in range(30)], 100).replace("en", "de", subset=["lang"])
    english.union(german).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(30), *range(100, 130)}
