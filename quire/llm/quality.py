"""Document quality by hierarchical empirical Bayes over hosts and paths.

A classifier gives each text the probability of being good from what it looks
like alone.  Where a document comes from adds evidence: a host's mean is shrunk
towards the global mean and a path's mean towards its host's, the more the
fewer documents they have.  How strongly follows from the corpus itself: the
spread between hosts (or between the paths of a host) against the spread within
them.  A document's own probability is left out of its site's means, so it
doesn't count twice.  All statistics are grouped sums over all documents,
combined before each shuffle.

Defined cases: a null text is empty; a document without a host gets the global
prior and one without a path its host's; repeated rows count each; without
labels of both kinds the classifier is undecided (0.5) about every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.samples import held_out, sampled_rows
from quire.llm.texts import NON_SPACE, slices, utf8, word_hashes
from quire.session import materialize

SAMPLE_DOCUMENTS = 2000
_WEAKEST, _STRONGEST = 1.0, 1e6
_KINDS = np.full(256, 4, np.uint8)  # 0 lower case, 1 upper case, 2 digit, 3 space, 4 symbol, 5 other characters
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[[9, 10, 11, 12, 13, 32]], _KINDS[128:] = 0, 1, 2, 3, 5


def text_features(texts: pa.Array) -> np.ndarray:
    """What each text looks like: character mix, sentence marks, word length, repetition, size."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mix = np.bincount(owner * 6 + _KINDS[data], minlength=6 * len(sizes)).reshape(-1, 6)
    marks = np.bincount(owner[(data == 46) | (data == 44)], minlength=len(sizes))
    words, bounds = word_hashes(texts, NON_SPACE)
    n = np.diff(bounds)
    word_owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words, word_owner))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (word_owner[1:] != word_owner[:-1])
    distinct = np.bincount(word_owner[new], minlength=len(n))
    same = np.zeros(len(words), bool)  # equals the word before
    same[1:] = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    repeats = np.bincount(word_owner[same], minlength=len(n))
    chars, count = np.maximum(sizes, 1), np.maximum(n, 1)
    shares = mix[:, [1, 2, 3, 4, 5]] / chars[:, None]
    symbols = (mix[:, 4] - marks) / count
    return np.column_stack([shares, np.minimum(symbols, 3), np.minimum(symbols, 0.2), marks / count,
                            np.minimum(sizes / count, 20) / 10, distinct / np.sqrt(count) / 10, distinct / count,
                            repeats / count, np.log1p(n) / 10, n == 0])


def fit_classifier(sample: list[tuple[str, int]]) -> np.ndarray | None:
    """Logistic regression on labelled texts (1: good); None without both labels."""
    return fit_weights(text_features(pa.array([t for t, _ in sample], pa.string())), [label for _, label in sample])


def fit_weights(features: np.ndarray, labels: list[int]) -> np.ndarray | None:
    """``fit_classifier`` on the features of the texts."""
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return None
    x = np.column_stack([features, np.ones(len(y))])
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return float((weight * (np.logaddexp(0, x @ w) - y * (x @ w))).sum() + 0.05 * (w @ w))

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)),
                               x.T @ (weight * (y - p)) - 0.1 * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return w


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Weights from the labelled documents; whole texts are read where they lie and only their features collected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch({"features": pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64())),
                                   "label": part.column("label")})

    sample = sampled_rows(docs, labels, "quality", SAMPLE_DOCUMENTS)
    found = sample.select("text", F.col("label").cast("int").alias("label"), "rank").repartition("rank").mapInArrow(
        run, "features array<double>, label int").orderBy("label", "features").collect()
    return fit_weights(np.array([r.features for r in found]), [r.label for r in found])


def classify(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """The documents without their text, with ``evidence``, the classifier's probability of good text.

    A column that the documents have under this name is replaced.
    """
    kept = [f for f in docs.schema if f.name not in ("text", "evidence")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if weights is None:
                p = np.full(part.num_rows, 0.5)
            else:
                z = text_features(part.column("text")) @ weights[:-1] + weights[-1]
                p = 1 / (1 + np.exp(-np.clip(z, -6, 6)))
            yield pa.record_batch({**{f.name: part.column(f.name) for f in kept}, "evidence": pa.array(p)})

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (docs.select(*[f"`{f.name}`" for f in kept], F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"{names}, evidence double"))


def _strength(groups: DataFrame) -> float:
    """How many documents a group's prior is worth: variance within groups over variance between them.

    ``groups`` has n, total and squares (of the evidence) and prior_mean.
    """
    mean = F.col("total") / F.col("n")
    row = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("squares") - F.col("n") * mean * mean).alias("within"),
        F.sum(F.col("n") * (mean - F.col("prior_mean")) ** 2).alias("between")).first()
    if not row.n or row.n <= row.groups:
        return _STRONGEST
    within = max(row.within / (row.n - row.groups), 1e-12)
    spread = (row.between - (row.groups - 1) * within) / max(row.n - row.n2 / row.n, 1.0)
    return float(np.clip(within / spread, _WEAKEST, _STRONGEST)) if spread > 0 else _STRONGEST


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def combine_evidence(scored: DataFrame) -> DataFrame:
    """Add host_mean, path_mean and score to documents with host, path and evidence.

    ``score`` is the classifier's evidence with the prior odds of the
    document's path in place of the global ones.
    """
    scored = materialize(scored, "quality")
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"),
            F.sum(F.col("evidence") * F.col("evidence")).alias("squares")]
    overall = scored.agg(F.avg("evidence")).first()[0]
    overall = 0.5 if overall is None else overall
    paths = materialize(scored.filter("host IS NOT NULL").groupBy("host", "path").agg(*sums), "quality")
    hosts = materialize(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]), "quality")
    host_strength = _strength(hosts.withColumn("prior_mean", F.lit(overall)))
    shrunk = (F.col("total") + host_strength * overall) / (F.col("n") + host_strength)
    path_strength = _strength(paths.filter("path IS NOT NULL").join(
        hosts.select("host", shrunk.alias("prior_mean")), "host"))

    own = F.col("evidence")
    host_mean = F.coalesce((F.col("host_total") - own + host_strength * overall)
                           / (F.col("host_n") - 1 + host_strength), F.lit(overall))
    path_mean = F.coalesce((F.col("path_total") - own + path_strength * F.col("host_mean"))
                           / (F.col("path_n") - 1 + path_strength), F.col("host_mean"))
    sites = paths.filter("path IS NOT NULL").select(
        "host", "path", F.col("n").alias("path_n"), F.col("total").alias("path_total"))
    log_odds = _logit(own) + _logit(F.col("path_mean")) - _logit(F.lit(overall))
    return (scored.join(hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total")),
                        "host", "left")
            .join(sites, ["host", "path"], "left")
            .withColumn("host_mean", host_mean).withColumn("path_mean", path_mean)
            .withColumn("score", 1 / (1 + F.exp(-log_odds)))
            .drop("host_n", "host_total", "path_n", "path_total"))


def url_site(url: Column) -> tuple[Column, Column]:
    """Host and first path segment of a URL, null where it has none."""
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    path = F.nullif(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://[^/?#]*/([^/?#]+)", 1), F.lit(""))
    return host, path


def document_quality(spark, tables_dir: str) -> DataFrame:
    """doc_id, held_out, evidence, host_mean, path_mean, score and good (score of 0.5 or more) of every document.

    The table's source stands for the host and the language section of a
    source for the path.  Learned from four fifths of the labels.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out())
    weights = learn_quality(docs, labels)
    sites = docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return combine_evidence(classify(sites, weights)).select(
        "doc_id", held_out().alias("held_out"), "evidence", "host_mean", "path_mean", "score",
        (F.col("score") >= 0.5).alias("good"))
