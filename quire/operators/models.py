"""MLlib models over book terms: clusters, topics and a language classifier.

Features are built JVM-side from the fitted TF-IDF vocabulary:
``CountVectorizerModel.from_vocabulary`` maps each book's terms to counts,
``ElementwiseProduct`` applies the IDF weights and ``Normalizer`` scales to
unit length, which reproduces the relational TF-IDF vectors as MLlib
vectors.  The vocabulary is capped (10,000 terms by default), so handing it
to the model builders is bounded.  Topics and the language classifier count
all terms, hashed into buckets, so they need no vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANGUAGE_LABELS = ("ENGLISH", "FRENCH", "GERMAN", "SPANISH")
TERM_BUCKETS = 1 << 18


def _vocabulary(model: DataFrame) -> tuple[list[str], list[float]]:
    rows = model.select("term", "term_index", "idf").orderBy("term_index").collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def tfidf_features(docs: DataFrame, model: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Add ``counts`` and unit ``features`` vectors under a fitted vocabulary model."""
    vocab, idf = _vocabulary(model)
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol=terms_col, outputCol="counts")
    weighted = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="counts",
                                  outputCol="weighted")
    unit = Normalizer(p=2.0, inputCol="weighted", outputCol="features")
    return unit.transform(weighted.transform(counts.transform(docs))).drop("weighted")


def kmeans_clusters(features: DataFrame, k: int = 4, seed: int = 11,
                    max_iter: int = 30) -> DataFrame:
    """(file_path, cluster, distance): k-means on unit TF-IDF vectors (cosine geometry)."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    out = model.transform(features)
    centers = model.clusterCenters()
    spark = features.sparkSession
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                "cluster int, center array<double>")
    arr = out.select("file_path", F.col("cluster").cast("int"),
                     vector_to_array("features").alias("v")).join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.aggregate(F.arrays_zip("v", "center"), F.lit(0.0),
                              lambda acc, p: acc + (p["v"] - p["center"]) * (p["v"] - p["center"])))
    return arr.select("file_path", "cluster", dist.alias("distance"))


def hashed_counts(docs: DataFrame, terms_col: str = "terms", buckets: int = TERM_BUCKETS) -> DataFrame:
    """Replace the terms by ``counts``, the sparse counts of all terms, hashed into ``buckets``."""
    return HashingTF(inputCol=terms_col, outputCol="counts", numFeatures=buckets).transform(docs).drop(terms_col)


def topic_mixtures(features: DataFrame, k: int = 4, seed: int = 13, max_iter: int = 20) -> DataFrame:
    """(file_path, topic, weight): LDA on term counts."""
    lda = LDA(k=k, seed=seed, maxIter=max_iter, featuresCol="counts", optimizer="online")
    mix = lda.fit(features).transform(features).select(
        "file_path", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight"))
    return mix.select("file_path", F.col("topic").cast("int"), "weight")


def train_language_classifier(labelled: DataFrame, terms_col: str = "terms",
                              buckets: int = TERM_BUCKETS) -> PipelineModel:
    """Multinomial naive Bayes on the counts of all terms, hashed into ``buckets``;
    labels indexed from ``label``."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index"),
        HashingTF(inputCol=terms_col, outputCol="counts", numFeatures=buckets),
        NaiveBayes(featuresCol="counts", labelCol="label_index", modelType="multinomial",
                   smoothing=1.0),
    ])
    fitted = pipeline.fit(labelled)
    labels = fitted.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return PipelineModel(stages=fitted.stages + [to_label])


def accuracy(predictions: DataFrame) -> float | None:
    row = predictions.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()
    return None if row is None else row[0]
