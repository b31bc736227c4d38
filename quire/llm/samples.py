"""Bounded samples of labelled documents for fitting models, and the fold that models never see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept for measuring accuracy (one in five)."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def sampled_rows(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, text, label, rank): whole texts of at most ``per_label`` documents of each label.

    ``labels`` has doc_id and the label; those with the smallest hash of doc_id
    are taken.  Only their few ids are sent to the scan of ``docs``.  Rows without
    a label or text are passed over.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).filter("label IS NOT NULL")
    share = F.lit(1.0)
    for value, n in rows.groupBy("label").count().collect():
        if n > 4 * per_label:
            share = F.when(F.col("label") == F.lit(value), F.lit(2.0 * per_label / n)).otherwise(share)
    few = (rows.withColumn("order", F.xxhash64("doc_id", F.lit(17)))
           .filter(F.col("order") / 2.0**64 + 0.5 <= share))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id"))
    picked = few.withColumn("rank", rank).filter(F.col("rank") <= per_label)
    return docs.filter("text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(picked), "doc_id")


def bounded_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
                   characters: int | None = None, total: int | None = None) -> list[tuple[str, object]]:
    """(text, label) pairs of at most ``per_label`` documents of each label.

    The sample of ``sampled_rows``, bounded whatever the tables hold: each text is
    cut to its first ``characters`` characters, or whole texts are taken until
    those of a label have ``total`` characters.
    """
    found = sampled_rows(docs, labels, label, per_label)
    if characters is not None:
        found = found.withColumn("text", F.substring("text", 1, characters))
    if total is not None:
        before = Window.partitionBy("label").orderBy("rank", "text").rowsBetween(Window.unboundedPreceding, -1)
        found = (found.withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
                 .filter(F.col("before") < total))
    found = found.orderBy("label", "rank", "text")
    return [(r.text, r.label) for r in found.collect()]
