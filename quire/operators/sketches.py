"""Bounded-memory summaries: distinct words, frequent words and quantiles.

* ``approx_distinct_words`` uses Spark's HyperLogLog++ aggregate.
* ``approx_top_words`` uses Spark's frequent-items sketch, with the token total
  from the same aggregate.
* ``approx_quantiles`` uses Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_tokens


def approx_distinct_words(lines: DataFrame, text_col: str = "text",
                          rsd: float = 0.01) -> DataFrame:
    """One row: distinct_words (HyperLogLog estimate, relative sd ``rsd``) and exact tokens."""
    words = lines.select(F.explode(clean_tokens(text_col)).alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"),
        F.count(F.lit(1)).cast("long").alias("tokens"),
    )


def approx_top_words(lines: DataFrame, text_col: str = "text", support: float = 0.001,
                     error: float = 0.0005) -> DataFrame:
    """(word, n_estimate) for the frequent clean words, in one bounded-memory pass.

    With ``T`` tokens: every word with ``n >= support * T`` is reported, no
    word with ``n < error * T`` is, and each estimate is within ``error * T``
    of the true count.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    slack = min(error, support - error) / 2
    threshold = support - slack
    words = lines.select(F.explode(clean_tokens(text_col)).alias("word"))
    # At most 1 / threshold words can reach the threshold.  An item's error is
    # at most 3.5 / tracked of all tokens, far below the slack.
    most, tracked = int(1 / (threshold - slack / 2)) + 1, int(16 / slack)
    found = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top"))
            .filter(F.col("count") >= F.col("total") * threshold)
            .select(F.col("item").alias("word"), F.col("count").alias("n_estimate")))


def approx_quantiles(values: DataFrame, col: str, probabilities=(0.5, 0.9, 0.99, 1.0),
                     accuracy: int = 10000) -> DataFrame:
    """(p, value) rows: Greenwald-Khanna quantiles, rank error at most 1/accuracy.

    ``p = 1.0`` is answered with the exact maximum.
    """
    probs = [float(p) for p in probabilities]
    inner = [p for p in probs if p < 1.0]
    agg = values.agg(
        F.percentile_approx(F.col(col), inner or [0.5], accuracy).alias("q"),
        F.max(F.col(col)).alias("mx"),
    )
    rows = [F.struct(F.lit(p).alias("p"),
                     (F.col("mx") if p >= 1.0 else F.col("q")[inner.index(p)]).alias("value"))
            for p in probs]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.p", F.col("r.value").cast("long").alias("value"))
