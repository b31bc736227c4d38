"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that is at least two periods and ``least_words`` long and that no
neighbouring word extends.  Runs are found with an enhanced suffix array over
the words of each text:

1. Prefix doubling sorts the suffixes and keeps the ranks of every doubling, from
   which common prefixes and equal stretches of any length are read off.
2. Each boundary of the array belongs to one interval of suffixes that share
   exactly ``depth`` words.  A square of period ``depth`` that can't be rotated
   to the right starts at suffixes i and i + depth in different children of the
   interval, so it is enough to look up i + depth and i - depth for the suffixes
   of all children but the largest.
3. Each square is rotated to the left as far as it goes; squares that reach the
   same stretch are one run, and their smallest period is its period.

A run of a very short period also holds squares of a multiple of it that is
still at most half as long, so intervals of few words are never visited.

A text is worked on in one task; the memory it needs is about 4 bytes per word
for every doubling of the longest repeat in it.

Defined cases: a null text, a text without words and a text without repeats
have no runs; upper and lower case differ; repeated rows get a result each;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import NON_SPACE, slices, span_hashes, utf8, word_spans

LEAST_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_ranks(words: np.ndarray, text_of: np.ndarray, text_end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the suffixes, each text's among themselves, and the ranks after every doubling.

    ``ranks[k][i] == ranks[k][j]`` exactly if 2**k words from i and from j on are
    equal and belong to the same text.  Ranks have one more entry, for the end.
    """
    codes, distinct = pd.factorize(words)
    key = text_of * max(1, len(distinct)) + codes
    order = np.argsort(key, kind="stable")
    rank = np.full(len(words) + 1, -1, np.int32)
    _number(rank, order, key[order][:, None], np.arange(len(order)))
    levels, size = [rank.copy()], 1
    tied = _tied(rank, order, np.arange(len(order)))
    while len(tied):
        at = order[tied]
        ahead = np.where(at + size < text_end[at], rank[np.minimum(at + size, len(words))], -1)
        new = np.argsort(rank[at].astype(np.int64) * (len(words) + 2) + ahead + 1, kind="stable")
        order[tied] = at[new]
        keys = np.stack([rank[at], ahead], axis=1)[new]
        _number(rank, order[tied], keys, tied)
        tied = _tied(rank, order, tied)
        levels.append(rank.copy())
        size *= 2
    return order, levels


def _number(rank: np.ndarray, at: np.ndarray, keys: np.ndarray, places: np.ndarray) -> None:
    """Rank sorted suffixes by the place where their group of equal keys begins."""
    first = np.ones(len(at), bool)
    first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    rank[at] = places[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]


def _tied(rank: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places whose suffix shares its rank with another one."""
    ranks = rank[order[places]]
    same = ranks[1:] == ranks[:-1]
    tied = np.zeros(len(places), bool)
    tied[1:] |= same
    tied[:-1] |= same
    return places[tied]


def _nearest_lower(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each entry the closest earlier one that is lower (or equal); entry 0 must be the lowest."""
    at = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.arange(1, len(values))
    while True:
        found, own = values[at[open_]], values[open_]
        open_ = open_[(found > own) if or_equal else (found >= own)]
        open_ = open_[at[open_] > 0]
        if not len(open_):
            return at
        at[open_] = at[at[open_]]


def branching_squares(order: np.ndarray, levels: list[np.ndarray], least_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares of at least ``least_depth`` words a half that can't rotate to the right."""
    a, b = order[:-1], order[1:]
    likely = np.flatnonzero(levels[min(len(levels), least_depth.bit_length()) - 1][a]
                            == levels[min(len(levels), least_depth.bit_length()) - 1][b])
    a, b = a[likely].copy(), b[likely].copy()
    common = np.zeros(len(likely), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = np.where(levels[k][a] == levels[k][b], 1 << k, 0)
        common += step
        a += step
        b += step
    likely, common = likely[common >= least_depth], common[common >= least_depth]
    if not len(likely):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    # Only suffixes next to a deep enough boundary matter; boundary p lies before suffix p.
    depth_before = np.zeros(len(order) + 1, np.int64)
    depth_before[likely + 1] = common
    kept = np.flatnonzero((depth_before[:-1] > 0) | (depth_before[1:] > 0))
    suffixes = order[kept]
    place = np.full(int(order.max()) + 2, -1, np.int64)
    place[suffixes] = np.arange(len(suffixes))
    depth = np.append(depth_before[kept], 0)
    size = len(depth)

    low = _nearest_lower(depth, False)
    left = _nearest_lower(depth, True)
    high = size - 1 - _nearest_lower(depth[::-1], False)[::-1]
    right = size - 1 - _nearest_lower(depth[::-1], True)[::-1]
    inner = np.flatnonzero(depth)
    last = inner[depth[right[inner]] < depth[inner]]  # the interval's last boundary has a child on its right too
    start = np.concatenate([left[inner], last])
    stop = np.concatenate([inner, right[last]])
    owner = np.concatenate([inner, last])

    interval = low[owner] * size + high[owner]
    by_size = np.lexsort((stop - start, interval))
    smaller = by_size[:-1][interval[by_size[:-1]] == interval[by_size[1:]]]  # all but each interval's largest child
    start, stop, owner = start[smaller], stop[smaller], owner[smaller]
    count = stop - start
    child = np.repeat(np.arange(len(smaller)), count)
    member = np.arange(len(child)) - np.repeat(np.cumsum(count) - count, count) + start[child]
    first, period = suffixes[member], depth[owner][child]
    starts, periods = [], []
    for shift in (period, -period):
        other = first + shift
        met = place[np.clip(other, -1, len(place) - 1)]
        met[(other < 0) | (other >= len(place))] = -1
        square = ((met >= low[owner][child]) & (met < high[owner][child])
                  & ((met < start[child]) | (met >= stop[child])) & (met >= 0))
        starts.append(np.minimum(first, other)[square])
        periods.append(period[square])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, offsets: np.ndarray, least_words: int = LEAST_WORDS) -> pd.DataFrame:
    """text, start, length and period of all runs, in this order; text ``i`` owns
    ``words[offsets[i]:offsets[i + 1]]``, and starts count from its first word."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order, levels = suffix_ranks(words, text_of, offsets[1:][text_of])
    least_depth = least_words // 4 + 1
    at, period = branching_squares(order, levels, least_depth)
    end = at + 2 * period
    begin = offsets[:-1][text_of[at]]
    for k in range(len(levels) - 1, -1, -1):
        back = at - (1 << k)
        rotates = back >= begin
        rotates &= levels[k][np.maximum(back, 0)] == levels[k][np.maximum(back, 0) + period]
        at = np.where(rotates, back, at)
    runs = pd.DataFrame({"at": at, "end": end, "period": period})
    runs = runs[runs["end"] - runs["at"] >= least_words].groupby(["at", "end"], as_index=False)["period"].min()
    at, period = runs["at"].to_numpy(), runs["period"].to_numpy().copy()
    for shorter in range(least_depth - 1, 0, -1):
        could = np.flatnonzero((period % shorter == 0) & (period < 2 * least_depth))
        fits = np.ones(len(could), bool)
        for i in range(2 * least_depth - shorter):
            inside = i + shorter < period[could]
            fits &= ~inside | (words[at[could] + i * inside] == words[at[could] + (i + shorter) * inside])
        period[could[fits]] = shorter
    out = pd.DataFrame({"text": text_of[at], "start": at - offsets[:-1][text_of[at]],
                        "length": runs["end"].to_numpy() - at, "period": period})
    return out.sort_values(["text", "start", "period"], ignore_index=True)


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               kept: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets))[kept]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    chosen = np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)
    followed = ends[kept][:-1][text_of[1:] == text_of[:-1]]  # a space stands after all but a text's last word
    chosen[followed] = True
    data = data.copy()
    data[followed] = 32
    lengths = np.concatenate([[0], np.cumsum(chosen)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(lengths[offsets].astype(np.int64)),
                                            pa.py_buffer(data[chosen]))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, runs (array of start, length, period, by start then period) and collapsed text.

    ``collapsed`` holds the words of the text joined by single spaces, without
    those that a run repeats: everything in a run after its first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            starts, ends = word_spans(data, offsets, NON_SPACE)
            word_offsets = np.searchsorted(starts, offsets)
            runs = find_runs(span_hashes(data, starts, ends, fold_case=False), word_offsets, least_words)
            repeated = np.zeros(len(starts) + 1, np.int64)
            first = word_offsets[runs["text"].to_numpy()] + runs["start"].to_numpy()
            np.add.at(repeated, first + runs["period"].to_numpy(), 1)
            np.add.at(repeated, first + runs["length"].to_numpy(), -1)
            kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
            bounds = np.searchsorted(runs["text"].to_numpy(), np.arange(part.num_rows + 1))
            found = pa.StructArray.from_arrays([pa.array(runs[f.name].to_numpy()) for f in _RUN], fields=list(_RUN))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found),
                "collapsed": _collapsed(data, offsets, starts, ends, kept, word_offsets).cast(pa.string())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                             "collapsed string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per document: number of runs, its longest run (ties: the first, then the
    shortest period) and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
