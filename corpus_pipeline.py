"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base), works on all documents the one before it
kept, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` stores every stage's result below the shared folder
named by ``spark.checkpoint.dir`` and reads it back, so that a lost executor
never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.llm import decontamination, language_id, line_dedup, packing, simhash
from seatwise.llm.common import documents, free_name
from seatwise.session import run_dir
from seatwise.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts in no recognisable language: null, without a letter, or below 0.4 for every language."""
    kept = free_name(docs, "_kept")
    named = language_id.identify_languages(docs.withColumn(kept, F.struct(*docs.columns)), docs)
    return named.where((F.col("lang_pred") != language_id.UNDETERMINED)
                       & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(f"{kept}.*")


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that stand on ten or more sources (long ones: three), and count the characters again."""
    kept = line_dedup.remove_boilerplate(docs, counter=None)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document of the smallest id of each group whose fingerprints differ in three bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, most_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the documents into training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", remove_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents stored below ``base`` and return the packed sequences."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, base)
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
