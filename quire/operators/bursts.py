"""Words that suddenly appear in many more books: a two-state automaton over the release years."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import body_terms


def best_stretches(gains: np.ndarray, price: float) -> np.ndarray:
    """For each row the years to mark so that their gains, less ``price`` per unbroken stretch, are largest.

    Of equally good choices the one with the fewest years is taken.
    """
    rows, years = gains.shape
    calm, burst = np.zeros((rows, 2)), np.full((rows, 2), -np.inf)  # (value, minus the marked years)
    stayed, entered = np.zeros((years, rows), bool), np.zeros((years, rows), bool)

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a[:, 0] > b[:, 0] + 1e-12) | ((np.abs(a[:, 0] - b[:, 0]) <= 1e-12) & (a[:, 1] > b[:, 1]))

    for year in range(years):
        start = calm - np.array([price, 0])
        entered[year] = ~better(burst, start)
        stayed[year] = ~better(burst, calm)
        calm, burst = (np.where(stayed[year][:, None], calm, burst),
                       np.where(entered[year][:, None], start, burst) + np.stack([gains[:, year], -np.ones(rows)], axis=1))
    marked = np.zeros((rows, years), bool)
    inside = better(burst, calm)
    for year in range(years - 1, -1, -1):
        marked[:, year] = inside
        inside = np.where(inside, ~entered[year], ~stayed[year])
    return marked


def term_bursts(books: DataFrame) -> DataFrame:
    """(term, first_year, last_year, strength) of every burst.

    ``books`` has text and release_year; rows without a year are left out.  In a
    burst a term is expected in twice its usual share of books.  Terms whose
    best years together could not pay for one burst are dropped before the
    automaton runs.
    """
    dated = books.filter(F.col("release_year").isNotNull())
    per_year = {r[0]: r[1] for r in dated.groupBy("release_year").count().collect()}  # years have four digits
    years, sizes = sorted(per_year), np.array([per_year[y] for y in sorted(per_year)], float)
    total, price = sizes.sum(), float(np.log(max(1, len(years))))
    place = F.array_position(F.array(*[F.lit(y) for y in years]).cast("array<int>"), F.col("release_year"))
    counts = (dated.select(place.cast("int").alias("place"), F.explode(F.array_distinct(body_terms("text"))).alias("term"))
              .groupBy("term", "place").agg(F.count(F.lit(1)).cast("double").alias("r")))
    per_term = (counts.groupBy("term").agg(F.sum("r").alias("n"), F.collect_list("place").alias("places"),
                                           F.collect_list("r").alias("counts"))
                .filter((F.col("n") < total / 2) & (F.col("n") * float(np.log(2)) > price)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            r = np.zeros((len(pdf), len(years)))
            row = np.repeat(np.arange(len(pdf)), pdf["places"].str.len())
            r[row, np.concatenate([*pdf["places"], np.zeros(0, int)]).astype(int) - 1] = np.concatenate([*pdf["counts"], []])
            p = (pdf["n"].to_numpy() / total)[:, None]
            gains = r * np.log(2) + (sizes - r) * (np.log1p(-2 * p) - np.log1p(-p))
            marked = np.pad(best_stretches(gains, price), ((0, 0), (1, 1))).astype(int)
            row, first = np.nonzero(np.diff(marked) == 1)
            last = np.nonzero(np.diff(marked) == -1)[1] - 1
            sums = np.pad(np.cumsum(gains, axis=1), ((0, 0), (1, 0)))
            yield pd.DataFrame({"term": pdf["term"].to_numpy()[row], "first_year": np.array(years, int)[first],
                                "last_year": np.array(years, int)[last], "strength": sums[row, last + 1] - sums[row, first]})

    return per_term.mapInPandas(run, "term string, first_year int, last_year int, strength double")
