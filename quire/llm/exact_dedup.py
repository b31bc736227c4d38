"""Exact de-duplication that no group of copies can overload.

Copies are combined three times, each time comparing the full text and not
only its digest: inside each task (Spark's partial aggregation), among the
rows of one digest and salt, and among the salt winners of one digest.  A
group that holds a third of all rows is thereby spread over ``salts`` tasks
and arrives at the last step as at most ``salts`` rows.

Documents then look up their group by digest and salt.  Should different
texts ever share a digest, their documents are looked up by the text as well.

Defined cases: a null text equals an empty one; texts are equal only when
identical, byte for byte; repeated rows are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

SALTS = 16


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def group_copies(docs: DataFrame, salts: int = SALTS, digest=_digest) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size and text_sha256.

    ``keep_id`` is the largest doc_id among the documents with the same text.
    ``docs`` needs doc_id and text; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", digest(F.col("text")).alias("digest"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt")))
    salted = (rows.groupBy("digest", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = materialize(
        salted.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
             F.collect_set("salt").alias("salts"))
        .drop("text"), "copies")
    shared = groups.groupBy("digest").count().filter("count > 1").select("digest")
    targets = groups.select("digest", F.explode("salts").alias("salt"), "keep_id", "group_size")
    narrow = rows.select("doc_id", "digest", "salt", F.sha2("text", 256).alias("text_sha256"))
    if shared.isEmpty():
        linked = narrow.join(targets, ["digest", "salt"])
    else:
        kept = (groups.join(shared, "digest", "left_semi").select("keep_id", "group_size")
                .join(rows.select(F.col("doc_id").alias("keep_id"), "text", "digest"), "keep_id")
                .dropDuplicates(["keep_id"]))
        doubtful = (rows.join(kept, ["digest", "text"])
                    .select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
        linked = (narrow.join(shared, "digest", "left_anti").join(targets, ["digest", "salt"])
                  .select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(doubtful))
    return linked.select("doc_id", "keep_id", "group_size", "text_sha256")


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The document with the largest doc_id of each text, with all its columns.

    Rows that share a doc_id but not their text are different documents.
    """
    groups = materialize(group_copies(docs, salts), "copies")

    def same(rows: DataFrame, some: DataFrame):
        text = F.coalesce(rows["text"].cast("string"), F.lit(""))
        return (rows["doc_id"] == some["doc_id"]) & (F.sha2(text, 256) == some["text_sha256"])

    dropped = groups.filter("doc_id <> keep_id").select("doc_id", "text_sha256")
    kept = docs.join(dropped, same(docs, dropped), "left_anti")
    repeated = (groups.filter("doc_id = keep_id").groupBy("doc_id", "text_sha256").count().filter("count > 1")
                .select("doc_id", "text_sha256"))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same(kept, repeated), "left_anti").unionByName(
        kept.join(repeated, same(kept, repeated), "left_semi")
        .withColumn("text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "text"]))


def exact_copies(spark, tables_dir: str) -> DataFrame:
    """The group of copies of every document, and whether the document stays."""
    groups = group_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size",
                         (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
