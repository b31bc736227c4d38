"""Repair of words in which a wrong encoding lost characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

LOST = "\ufffd"  # the mark that decoders put in place of a lost character


def lost_character_repair(books: DataFrame) -> DataFrame:
    """(word, n, suggestion, n_suggestion) for every distinct word with lost characters.

    The suggestion is the most frequent undamaged word with the same letters and
    some non-ASCII letter at each lost place; ties go to the smaller word.

    Only words with a non-ASCII character matter, so only they are counted.
    Undamaged words lose their letters at the places where damaged words of the
    same shape did, and the two meet as equal strings.  So words written wholly
    in another script, which all have one shape, are not compared with each other.
    """
    found = F.regexp_extract_all("text", F.lit(rf"[\p{{L}}{LOST}]+"), F.lit(0))
    words = materialize(
        books.select(F.explode(F.filter(found, lambda w: w.rlike(r"[^\x00-\x7F]"))).alias("word"))
        .groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("shape", F.regexp_replace("word", r"[\p{L}&&[^\x00-\x7F]]", LOST)), "non-ascii-words")
    letters = F.split("word", "")
    damaged = words.filter(F.col("word").contains(LOST))
    places = damaged.select("shape", F.transform(letters, lambda c: c == LOST).alias("lost")).distinct()
    as_damaged = F.array_join(F.zip_with(letters, "lost", lambda c, lost: F.when(lost, LOST).otherwise(c)), "")
    best = (words.filter(~F.col("word").contains(LOST)).join(places, "shape")
            .groupBy(as_damaged.alias("damaged")).agg(F.min(F.struct((-F.col("n")).alias("less"), "word")).alias("best")))
    return damaged.join(best.withColumnRenamed("damaged", "word"), "word", "left").select(
        "word", "n", F.col("best.word").alias("suggestion"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("n_suggestion"))
