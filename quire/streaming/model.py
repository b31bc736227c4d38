"""A TF-IDF model that follows the corpus while books are delivered, replaced and deleted.

For every version of a book its term counts are stored once.  A micro-batch
looks up which versions it replaces, takes their terms out of the corpus totals
and adds those of the new ones; the model is then the vocabulary of the totals.
No batch reads the texts or the terms of books that it doesn't touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.tfidf import DEFAULT_MIN_DF, DEFAULT_VOCAB_SIZE, cap_vocabulary, idf_weights, term_counts
from quire.plans.corpus_jobs import CORPUS_UPSERT_SQL
from quire.plans.similarity_jobs import TFIDF_MODEL_SQL
from quire.session import scratch_path
from quire.sources.tables import book_files
from quire.streaming import state
from quire.streaming.jobs import (WINNER_SCHEMA, as_versions, corpus_state, each_once, path_bucket, replaced_versions,
                                  run_to_end, start_stream, table_stream)

# A version of a book is named by its delivery; -1 stands for the starting table.
_TERMS = "file_path string, version bigint, term string, tf bigint, bucket int"
_TOTALS = "term string, total_count bigint, doc_freq bigint"
_BOOKS = "n bigint"
_MODEL = "term string, term_index int, total_count bigint, doc_freq bigint, idf double"


def _version() -> Column:
    return F.coalesce("arrival_id", F.lit(-1).cast("long")).alias("version")


def _versions_terms(versions: DataFrame) -> DataFrame:
    """Term counts of versions with their texts; a deleted book has none."""
    named = versions.filter(~F.col("is_delete")).select(F.struct("file_path", _version()).alias("id"), "text")
    return term_counts(named, "id").select("id.*", "term", "tf").withColumn("bucket", path_bucket())


def _totals(signed: DataFrame) -> DataFrame:
    return (signed.groupBy("term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_freq").alias("doc_freq"))
            .filter(F.col("doc_freq") > 0))


def follow_corpus(arrivals: DataFrame, files: DataFrame, root: str, checkpoint: str,
                  vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: float = DEFAULT_MIN_DF, trigger: str | None = None):
    """Keep the model of ``files`` and all deliveries so far; read it with ``current_model``.

    Tables below ``root``: ``start`` and ``log`` (versions, without texts),
    ``terms`` (their term counts), ``totals``, ``books`` and ``model`` (one
    version per micro-batch; version 0 is the starting table's).  Repeated and
    invalid deliveries and versions older than a path's present one change nothing.
    """
    spark = arrivals.sparkSession

    def save_model(totals: DataFrame, books: int, number: int) -> None:
        state.commit(totals, f"{root}/totals", number)
        saved = state.snapshot_before(spark, f"{root}/totals", number + 1, totals.schema)
        state.commit(idf_weights(cap_vocabulary(saved, books, vocab_size, min_df), books).coalesce(1),
                     f"{root}/model", number)

    def begin() -> None:
        if state.is_committed(spark, f"{root}/model", 0):
            return
        start = corpus_state(files)
        state.commit(start.drop("text"), f"{root}/start", 0, "bucket")
        state.commit(_versions_terms(start), f"{root}/terms", 0, "bucket")
        state.commit(files.agg(F.count(F.lit(1)).alias("n")), f"{root}/books", 0)
        terms = state.read_log(spark, f"{root}/terms", _TERMS)
        save_model(terms.groupBy("term").agg(F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")),
                   state.latest_snapshot(spark, f"{root}/books", _BOOKS).first()[0], 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        batch = batch.persist()
        try:
            if batch.isEmpty() or state.is_committed(spark, f"{root}/model", number):
                return
            incoming = as_versions(batch)
            start = state.latest_snapshot(spark, f"{root}/start", WINNER_SCHEMA)
            before, after = replaced_versions(number, incoming.drop("text"), start, f"{root}/log")
            changed = (after.select("file_path", "bucket", _version(), F.when(F.col("is_delete"), 0).otherwise(1).alias("live"))
                       .join(before.select("file_path", _version().alias("old"),
                                           F.when(F.col("is_delete"), 0).otherwise(1).alias("lived")), "file_path", "left")
                       .filter(~F.col("version").eqNullSafe(F.col("old"))).persist())
            state.commit(_versions_terms(incoming), f"{root}/terms", number, "bucket")
            signs = changed.select("file_path", F.explode(F.array(
                F.struct(F.col("version"), F.lit(1).alias("sign")),
                F.struct(F.col("old").alias("version"), F.lit(-1).alias("sign")))).alias("v")).select("file_path", "v.*")
            buckets = [r[0] for r in changed.select("bucket").distinct().collect()]
            terms = state.read_log_before(spark, f"{root}/terms", number + 1, _TERMS).filter(F.col("bucket").isin(buckets))
            signed = terms.join(signs, ["file_path", "version"]).select(
                "term", (F.col("tf") * F.col("sign")).alias("total_count"), F.col("sign").cast("long").alias("doc_freq"))
            grown = changed.agg(F.coalesce(F.sum(F.col("live") - F.coalesce("lived", F.lit(0))), F.lit(0))).first()[0]
            books = state.snapshot_before(spark, f"{root}/books", number, _BOOKS).first()[0] + grown
            state.commit(incoming.drop("text"), f"{root}/log", number, "bucket")
            state.commit(spark.createDataFrame([(books,)], _BOOKS), f"{root}/books", number)
            save_model(_totals(state.snapshot_before(spark, f"{root}/totals", number, _TOTALS).unionByName(signed)),
                       books, number)
            changed.unpersist()
        finally:
            batch.unpersist()

    begin()
    return start_stream(each_once(arrivals), handle, checkpoint, "append", trigger)


def current_model(spark: SparkSession, root: str) -> DataFrame:
    """The model after the last micro-batch: term, term_index, total_count, doc_freq, idf."""
    return state.latest_snapshot(spark, f"{root}/model", _MODEL)


def streaming_tfidf_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "tfidf-model")
    run_to_end(follow_corpus(table_stream(spark, tables_dir, "book_arrivals"), book_files(spark, tables_dir),
                             f"{work}/model", f"{work}/checkpoint"))
    return current_model(spark, f"{work}/model")


# The final result in DuckDB SQL: the model fitted on the corpus after all deliveries.
STREAMING_TFIDF_MODEL_SQL = f"""
WITH corpus AS MATERIALIZED ({CORPUS_UPSERT_SQL}), fitted AS (
{TFIDF_MODEL_SQL.replace("FROM book_files", "FROM corpus")})
SELECT * FROM fitted
"""
