"""Primary-archive classifier: predict a paper's archive (the part of its
primary tag before the first '.') from its title and abstract, to tag
records whose categories are missing.

A Spark ML pipeline: word tokens (the same word rule as search), hashed
term frequencies, IDF weights scaled to unit length and complement naive
Bayes, which copes with archives of very different sizes. Training is a
distributed aggregation of per-class term weights, so it scales with the
number of papers; the model holds one weight row per archive. Papers are
split into training and held-out sets by a hash of the paper id, so the
split is stable across runs and partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text

#: Number of hashed term features.
NUM_FEATURES = 1 << 16
#: One paper in this many (by id hash) is held out for evaluation.
HOLDOUT_EVERY = 5


def labelled_text(normalized: DataFrame) -> DataFrame:
    """(src_order, id, doc, archive) of normalised papers; archive is null
    when the paper has no tags."""
    archive = F.when(F.col("primary_category") != "", text.archive("primary_category"))
    return normalized.select(
        "src_order", F.col("arxiv_id").alias("id"),
        F.concat_ws(" ", "title", "abstract").alias("doc"), archive.alias("archive"))


def holdout_flag(id_col: str = "id") -> "F.Column":
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_EVERY)) == 0


def build_pipeline(smoothing: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="archive", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="doc", outputCol="words", pattern=text.WORD_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="complement"),
    ])


@dataclass
class ArchiveClassifier:
    model: PipelineModel

    @property
    def labels(self) -> list[str]:
        return list(self.model.stages[0].labels)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``predicted_archive`` and ``confidence`` (class probability).

        The label indexer is left out, so papers without an archive, or with
        one never seen in training, are scored like any other.
        """
        scorer = PipelineModel(stages=self.model.stages[1:])
        scored = scorer.transform(docs)
        to_name = IndexToString(inputCol="prediction", outputCol="predicted_archive",
                                labels=self.labels)
        out = to_name.transform(scored)
        return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def train(labelled: DataFrame) -> ArchiveClassifier:
    """Fit on labelled papers outside the held-out set."""
    training = labelled.filter(F.col("archive").isNotNull() & ~holdout_flag())
    return ArchiveClassifier(build_pipeline().fit(training))


def classify_archives(normalized_all: DataFrame) -> DataFrame:
    """Predictions for held-out labelled papers (to measure accuracy) and
    for papers without tags (to tag them).

    Columns: src_order, id, split ('held_out' or 'untagged'),
    actual_archive, predicted_archive, confidence.
    """
    return classify_archives_docs(labelled_text(normalized_all))


def classify_archives_docs(docs: DataFrame) -> DataFrame:
    """``classify_archives`` over (src_order, id, doc, archive) rows."""
    clf = train(docs)
    held = docs.filter(F.col("archive").isNotNull() & holdout_flag()).withColumn("split", F.lit("held_out"))
    untagged = docs.filter(F.col("archive").isNull()).withColumn("split", F.lit("untagged"))
    targets = held.unionByName(untagged).withColumn("actual_archive", F.col("archive"))
    predicted = clf.predict(targets)
    return predicted.select("src_order", "id", "split", "actual_archive", "predicted_archive",
                            F.col("confidence").cast("double"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy on the held-out split, next to always guessing the most
    frequent held-out archive. Columns: n, accuracy, majority_accuracy."""
    held = predictions.filter(F.col("split") == "held_out")
    per_archive = held.groupBy("actual_archive").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted_archive") == F.col("actual_archive")).cast("long")).alias("hits"))
    return per_archive.agg(
        F.sum("n").alias("n"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_accuracy"))


def accuracy_after(docs: DataFrame, cutoff) -> DataFrame:
    """How well archives of later papers are predicted from earlier ones.

    ``docs`` has ``doc``, ``archive`` (null for untagged papers, which are left
    out) and ``submitted``. The classifier learns from papers submitted before
    ``cutoff`` and predicts all others. One row per archive found on any paper:
    papers, predicted, correct, precision, recall and the overall accuracy; a
    share of nothing is null. Without earlier papers nothing is predicted.
    """
    labelled = docs.filter(F.col("archive").isNotNull())
    early = F.col("submitted") < F.lit(cutoff)
    training, held_out = labelled.filter(early), labelled.filter(~early)
    if training.isEmpty():
        predicted = held_out.withColumn("predicted_archive", F.lit(None).cast("string"))
    else:
        predicted = ArchiveClassifier(build_pipeline().fit(training)).predict(held_out)
    hit = F.coalesce(F.col("predicted_archive") == F.col("archive"), F.lit(False)).cast("long")
    none = F.lit(0).cast("long")
    # Each prediction counts once for its true and once for its predicted archive.
    sides = predicted.select(F.inline(F.array(
        F.struct("archive", F.lit(1).cast("long").alias("papers"), none.alias("predicted"), hit.alias("correct")),
        F.struct(F.col("predicted_archive").alias("archive"), none.alias("papers"),
                 F.lit(1).cast("long").alias("predicted"), none.alias("correct")))))
    known = training.select("archive", none.alias("papers"), none.alias("predicted"), none.alias("correct"))
    counts = sides.unionByName(known).filter(F.col("archive").isNotNull()).groupBy("archive").agg(
        *[F.sum(c).alias(c) for c in ("papers", "predicted", "correct")])
    # One row per archive: a short list, whatever the number of papers.
    overall = Window.partitionBy()
    return counts.select(
        "archive", "papers", "predicted", "correct",
        F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "papers").alias("recall"),
        F.try_divide(F.sum("correct").over(overall), F.sum("papers").over(overall)).alias("accuracy"))
