"""Which version of every book the corpus held at which time, from the table and its delivery log."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.corpus import delivery_problem, normalized_action, text_digest
from quire.session import materialize

BEFORE_ALL_DAYS = -10**9  # earlier than the day of any timestamp


def _held(version: Column) -> Column:
    """What the corpus shows of a version: its text and time, or NULL once it is deleted."""
    return F.when(~version["is_delete"], F.struct(version["digest"], version["modified_at"]))


def corpus_history(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(file_path, text, modified_at, valid_from, valid_to): one row per unbroken span of a version.

    ``valid_from`` is the arrival that began the span (NULL: held before any
    delivery) and ``valid_to`` the one that ended it (NULL: still held).  Versions
    compete as in ``corpus_upsert``, so late older ones and repeats begin no span.

    Versions are compared by digests.  Those of a path are put in order day by
    day, each day starting from the best version of the days before, so a path
    that is delivered all the time is shared by many tasks.  Texts are fetched last,
    for versions that were held.
    """
    def version(src: int, arrived: Column, arrival: Column, is_delete: Column) -> Column:
        return F.struct("modified_at", F.lit(src).alias("src"), arrived.alias("arrived_at"),
                        arrival.alias("arrival_id"), is_delete.alias("is_delete"),
                        F.when(~is_delete, text_digest()).alias("digest")).alias("version")

    delivered = materialize(
        arrivals.filter(delivery_problem().isNull())
        .select("file_path", "arrived_at", version(1, F.col("arrived_at"), F.col("arrival_id"),
                                                   normalized_action() == "delete"))
        .groupBy("file_path", "arrived_at").agg(F.max("version").alias("version"))
        .withColumn("day", F.floor(F.unix_micros("arrived_at") / 86_400_000_000)), "delivered-versions")
    first = (files.join(delivered.select("file_path").distinct(), "file_path", "left_semi")
             .select("file_path", F.lit(None).cast("timestamp").alias("arrived_at"),
                     version(0, F.lit(None).cast("timestamp"), F.lit(None).cast("long"), F.lit(False)),
                     F.lit(BEFORE_ALL_DAYS).cast("long").alias("day")))
    versions = materialize(delivered.unionByName(first), "versions")

    days = versions.groupBy("file_path", "day").agg(F.max("version").alias("best"))
    earlier_days = Window.partitionBy("file_path").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("file_path", "day").orderBy("arrived_at")
    placed = versions.join(days.select("file_path", "day", F.max("best").over(earlier_days).alias("inherited")),
                           ["file_path", "day"])
    before = F.greatest("inherited", F.max("version").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    now, last = F.col("version"), F.col("before")
    changes = materialize(
        placed.withColumn("before", before).filter(last.isNull() | (now > last))
        .filter(~_held(now).eqNullSafe(_held(last))).select("file_path", "day", "arrived_at", "version"), "changes")

    next_day = (changes.groupBy("file_path", "day").agg(F.min("arrived_at").alias("begins"))
                .select("file_path", "day", F.lead("begins").over(Window.partitionBy("file_path").orderBy("day"))
                        .alias("next_day")))
    spans = materialize(
        changes.join(next_day, ["file_path", "day"])
        .withColumn("valid_to", F.coalesce(F.lead("arrived_at").over(in_day), "next_day"))
        .filter(~F.col("version.is_delete"))
        .select("file_path", "version.arrival_id", F.col("arrived_at").alias("valid_from"), "valid_to"), "spans")

    columns = ["file_path", "text", "modified_at", "valid_from", "valid_to"]
    ended = spans.filter("arrival_id IS NULL").drop("arrival_id")
    held_first = files.select("file_path", "text", "modified_at").join(ended, "file_path", "left")
    begun = spans.filter("arrival_id IS NOT NULL").drop("file_path")
    texts = (arrivals.join(begun, "arrival_id", "left_semi").select("arrival_id", "file_path", "text", "modified_at")
             .dropDuplicates(["arrival_id"]))
    return held_first.select(columns).unionByName(texts.join(begun, "arrival_id").select(columns))


def corpus_as_of(history: DataFrame, time: datetime.datetime) -> DataFrame:
    """(file_path, text, modified_at) of the books that the corpus held at ``time``."""
    at = F.lit(time)
    return history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "file_path", "text", "modified_at")
