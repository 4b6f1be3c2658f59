"""Find licence notices in documents and name their licence family.

A logistic regression over word n-grams sorts every paragraph into a licence
family or the unknown class. It is trained on the wording of known notices and
on paragraphs of the corpus, and the probability a family needs is set from
corpus paragraphs it has not seen. A prediction counts once the paragraph also
agrees with one of that family's notices word for word in most places.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.llm.common import documents
from seatwise.llm.licence_templates import TEMPLATES
from seatwise.session import cut_lineage

UNKNOWN = "unknown"
COMMON = 0.005        # share of corpus paragraphs from which a notice's word tells nothing


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def with_pairs(rows: DataFrame) -> DataFrame:
    """``rows`` (words) with the neighbouring ``pairs`` of words."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)


def template_agreement(pairs: Column, template: Column) -> Column:
    """Share of the shorter text's distinct word pairs that the other has too; 0 without any pair."""
    smaller = F.least(F.size(F.array_distinct(pairs)), F.size(F.array_distinct(template)))
    return F.when(smaller > 0, F.size(F.array_intersect(pairs, template)) / smaller).otherwise(0.0)


def _notices(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    listed = F.explode(F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("notice"))
                                 for family, texts in sorted(templates.items()) for text in texts)))
    return spark.range(1).select(listed.alias("t")).select("t.family", _words(F.col("t.notice")).alias("words"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every non-blank line of every document: doc_id, paragraph (from 0), content and words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "content"))
    return lines.where(F.trim("content") != "").withColumn("words", _words(F.col("content")))


class LicenceModel:
    """Telling words, n-gram counter, fitted regression, family names and the probability they need."""

    def __init__(self, words: list[str], grams, regression, families: list[str], bar: float):
        self.words, self.grams, self.regression, self.families, self.bar = words, grams, regression, families, bar

    def predict(self, rows: DataFrame) -> DataFrame:
        """The rows (words) placed in a family, with ``pairs``, ``family`` and ``probability``.

        Every feature holds a telling word, so rows without one are unknown.
        """
        rows = with_pairs(rows.where(F.arrays_overlap("words", F.array(*map(F.lit, self.words)))))
        scored = self.regression.transform(self.grams.transform(rows.withColumn("grams", F.concat("words", "pairs"))))
        odds = F.slice(vector_to_array("probability"), 2, len(self.families))
        best = F.array_max(F.transform(odds, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
        return (scored.withColumn("best", best).drop("grams", "features", "rawPrediction", "prediction", "probability")
                .withColumns({"probability": F.col("best.p"), "family": F.element_at(
                    F.array(*map(F.lit, self.families[1:])), F.col("best.i") + 1)}).drop("best"))


def _found(grams: str, known: list[str]) -> Column:
    """The distinct ``known`` words or pairs in an array column."""
    return F.array_distinct(F.filter(grams, lambda g: g.isin(known)))


def _unlike(lines: DataFrame, notices: list) -> DataFrame:
    """The paragraphs (words, pairs) that share at most a quarter of their word pairs with any notice."""
    pairs = sorted({p for n in notices for p in n.pairs})
    return with_pairs(lines.select("words")).where(F.size(_found("pairs", pairs)) <= F.size("pairs") / 4)


def common_words(docs: DataFrame, notices: list) -> set[str]:
    """The notices' words that stand in many different paragraphs of the corpus and so tell nothing."""
    named = sorted({w for n in notices for w in n.words if w})
    shown = _unlike(paragraphs(docs), notices).select(F.xxhash64("words").alias("id"), _found("words", named).alias("shown")).distinct()
    # Each paragraph adds one empty word, whose count is the number of paragraphs.
    counts = {r.w: r["count"] for r in shown.select(F.explode(F.concat(F.array(F.lit("")), "shown")).alias("w"))
              .groupBy("w").count().collect()}
    return {w for w, count in counts.items() if w and count > COMMON * counts[""]}


def train(docs: DataFrame, templates: dict[str, list[str]]) -> LicenceModel:
    """Fit the classifier to ``templates`` and all paragraphs of ``docs``.

    Families are learned from all stretches of four or more words of their
    notices. The unknown class is learned from the corpus paragraphs that share few
    word pairs with any notice, equal ones counting once; a quarter of them is held out, and a family
    needs a higher probability than 99.9 % of those reach. Paragraphs with the same
    known words and pairs are one weighted example, so few rows stand for the whole corpus.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted(templates)]
    notices = with_pairs(_notices(spark, templates)).collect()
    common = common_words(docs, notices)
    telling = sorted({w for n in notices for w in n.words if w} - common)
    vocabulary = sorted({g for n in notices for g in (*n.words, *n.pairs) if set(g.split(" ")) - common - {""}})
    grams = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features", minTF=1.0, binary=True)
    stretches = {(n.family, tuple(n.words[i:i + size])) for n in notices for i in range(max(1, len(n.words) - 3))
                 for size in (4, 6, 9, 14, len(n.words))}
    known = spark.createDataFrame([(f, list(w)) for f, w in sorted(stretches)] + [(UNKNOWN, [""])],
                                  "family string, words array<string>").coalesce(1)
    unlike = (_unlike(paragraphs(docs).where(F.arrays_overlap("words", F.array(*map(F.lit, telling)))), notices)
              .withColumn("grams", F.concat("words", "pairs"))
              .select(F.xxhash64("words").alias("id"), F.array_sort(_found("grams", vocabulary)).alias("grams")).distinct()
              .groupBy(F.pmod("id", F.lit(4)).alias("part"), "grams").count())
    rows = (with_pairs(known).select("family", F.concat("words", "pairs").alias("grams"), F.lit(0).cast("long").alias("part"),
                                     F.lit(1).cast("long").alias("count"))
            .union(unlike.select(F.lit(UNKNOWN), "grams", "part", "count")))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = cut_lineage(grams.transform(rows).select("features", "part", "count", label.alias("label")))
    learned = rows.where("part < 3")
    sizes = {r.label: r.size for r in learned.groupBy("label").agg(F.sum("count").alias("size")).collect()}
    weight = F.lit(1.0)
    for at, size in sizes.items():
        weight = F.when(F.col("label") == at, F.col("count") * ((5000 if at == 0 else 1000) / size)).otherwise(weight)
    regression = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, weightCol="weight").fit(
        learned.withColumn("weight", weight))
    # Rounded, so that the percentile keeps few different values however many paragraphs are held out.
    best = F.round(F.array_max(F.slice(vector_to_array("probability"), 2, len(families))), 4)
    reached = regression.transform(rows.where("part = 3")).agg(F.percentile(best, 0.999, F.col("count"))).first()[0]
    return LicenceModel(telling, grams, regression, families, max(0.5, min(reached or 0.0, 0.95)))


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, agreement: float = 0.6) -> DataFrame:
    """One row for each paragraph with a licence notice.

    Columns: doc_id, paragraph (line number from 0), family, probability,
    agreement with the nearest notice of that family, and content. Null and
    empty texts have no paragraph. Only ``doc_id`` and ``text`` are read.
    """
    model = train(docs, templates)
    notices = with_pairs(_notices(docs.sparkSession, templates)).groupBy("family").agg(
        F.collect_list("pairs").alias("notices"))
    nearest = F.array_max(F.transform("notices", lambda n: template_agreement(F.col("pairs"), n)))
    return (model.predict(paragraphs(docs)).where(F.col("probability") >= model.bar)
            .join(F.broadcast(notices), "family").withColumn("agreement", nearest)
            .where(F.col("agreement") >= agreement)
            .select("doc_id", "paragraph", "family", "probability", "agreement", "content"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licences(documents(spark, base))
