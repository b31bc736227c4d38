"""Toxicity by a string-kernel support vector machine over the words of a text.

Two words are similar when they share subsequences of three characters;
characters in between cost weight but don't break the match, so "idxiot"
stays close to "idiot".  Characters other than letters inside a word are
passed over and letters standing alone are joined ("i-d.i*o t", "i d i o t").
Longer runs of letters are also read through a window that slides over them, so
an insult is found wherever it stands in them.
The kernel is approximated from landmark words (Nyström), on which a linear
support vector machine is trained.

Labels belong to whole texts, so training alternates: a toxic text is
represented by the words that look worst so far, also with a letter put inside,
a clean one by its words that come closest.  The text's score is a logistic function of its worst word.
Because the machine is linear it folds into one weight per subsequence, so
scoring a word needs no landmark.

Defined cases: a null text and one without letters get the score of a text
without any suspicious word; repeated rows get equal scores; without labels of
both kinds, or where toxic texts hold no words of their own, every score is 0.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.pretokens import code_points
from quire.llm.samples import bounded_sample, held_out
from quire.llm.texts import mix, slices, utf8

SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARACTERS = 6_000_000  # of all texts of a label
LANDMARKS = 300
DECAY = 0.8
REACH = 6
LONGEST_WORD = 20
WINDOW_LETTERS = 12
WINDOW_STEP = 2
DISGUISES = 3
_CODES = 32
_START, _BLANK = 1, 255
_ROUNDS = 4
_FLOOR = -1.5
_STEPS = [(a, b) for b in range(2, REACH) for a in range(1, b)]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of all subsequences, ``bias`` of a word, ``calibration`` of a text's score."""

    weights: np.ndarray
    bias: float
    calibration: tuple[float, float] | None


@functools.lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code of every code point: 2 to 27 for a-z, 28 to 31 for other letters, 255 for white space."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()[0]
            codes[point] = ord(low) - 95 if "a" <= low <= "z" else 28 + ord(low) % 4
        elif char.isspace():
            codes[point] = _BLANK
    return codes


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all words, each after a start mark, their offsets, and the text of each word."""
    data, offsets = utf8(texts)
    points, at = code_points(data)
    code = _letter_codes()[points]
    text_start = np.zeros(len(code) + 1, bool)
    text_start[np.searchsorted(at, offsets[:-1])] = True
    word = np.cumsum((code == _BLANK) | text_start[:-1])
    keep = (code != _BLANK) & (code != 0)
    code, word, owner = code[keep], word[keep], np.searchsorted(offsets, at[keep], side="right") - 1
    if not len(code):
        return code, np.zeros(1, np.int64), owner
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    single = np.diff(np.append(first, len(code))) == 1
    joined = np.zeros(len(first), bool)
    joined[1:] = single[1:] & single[:-1] & (owner[first[1:]] == owner[first[:-1]])
    first = first[~joined]
    starts, ends = _windows(first, np.append(first[1:], len(code)))
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.insert(code[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets[:-1], _START)
    return out, offsets + np.arange(len(offsets)), owner[starts]


def _windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of letters that can be words, and overlapping windows over longer ones."""
    long = ends - starts > LONGEST_WORD
    count = -(-(ends[long] - starts[long] - WINDOW_LETTERS) // WINDOW_STEP) + 1
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    last = np.repeat(ends[long] - WINDOW_LETTERS, count)
    slid = np.minimum(np.repeat(starts[long], count) + step * WINDOW_STEP, last)
    return (np.concatenate([starts[~long], slid]),
            np.concatenate([ends[~long], slid + WINDOW_LETTERS]))


def _subsequences(code: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per gap pattern: position of the first character, number of the subsequence, weight."""
    code = code.astype(np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code))
    for second, third in _STEPS:
        at = np.flatnonzero(left > third)
        yield at, (code[at] * _CODES + code[at + second]) * _CODES + code[at + third], DECAY ** (third - 2)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, by its number of characters alone."""
    total = sum(np.maximum(sizes - third, 0) * DECAY ** (2 * (third - 2)) for _, third in _STEPS)
    return np.sqrt(np.maximum(total, 1.0))


def _features(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dense normalised subsequence vectors of a few words."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), _CODES ** 3), np.float32)
    for at, number, weight in _subsequences(code, offsets):
        np.add.at(out, (owner[at], number), weight)
    return out / _norms(sizes)[:, None].astype(np.float32)


def _project(code: np.ndarray, offsets: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The words' vectors times ``project``, without building the vectors."""
    total = np.zeros((len(code), project.shape[1]))
    for at, number, weight in _subsequences(code, offsets):
        total[at] += project[number] * weight
    return np.add.reduceat(total, offsets[:-1]) / _norms(np.diff(offsets))[:, None]


def word_margins(code: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Signed distance of every word from the machine's boundary; positive is toxic."""
    total = np.zeros(len(code) + 1)
    for at, number, weight in _subsequences(code, offsets):
        total[at] += model.weights[number] * weight
    sums = np.add.reduceat(total, offsets[:-1]) if len(offsets) > 1 else np.zeros(0)
    return sums / _norms(np.diff(offsets)) + model.bias


def _keys(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit key of every word."""
    place = np.arange(len(code)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(mix(code.astype(np.uint64) + place.astype(np.uint64) * np.uint64(_CODES), 3), offsets[:-1])


def _select(code: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)[words]
    ends = np.cumsum(sizes)
    at = np.repeat(offsets[:-1][words] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return code[at], np.concatenate([[0], ends])


def _worst(margins: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The largest margin of each text, not below the floor."""
    out = np.full(n, _FLOOR)
    np.maximum.at(out, owner, margins)
    return out


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Toxicity of every text, from 0 to 1."""
    if model.calibration is None:
        return np.zeros(len(texts))
    code, offsets, owner = _words(texts)
    if len(owner):
        _, one, which = np.unique(_keys(code, offsets), return_index=True, return_inverse=True)
        margins = word_margins(*_select(code, offsets, one), model)[which]
    else:
        margins = np.zeros(0)
    slope, shift = model.calibration
    return 1 / (1 + np.exp(-(_worst(margins, owner, len(texts)) * slope + shift)))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last entry is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(15):
        active = y * (x @ w) < 1
        part = x[active] * weight[active][:, None]
        new = np.linalg.solve(part.T @ x[active] + ridge, part.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression with a small penalty, by Newton steps that are halved until they help."""
    x = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + 0.5 * (w @ w))

    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (y - p) - w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return float(w[0]), float(w[1])


def _disguised(code: np.ndarray, offsets: np.ndarray, words: np.ndarray, rng: np.random.Generator
               ) -> tuple[np.ndarray, np.ndarray]:
    """The given words, each ``DISGUISES`` times, with a random letter put inside."""
    code, offsets = _select(code, offsets, np.repeat(words, DISGUISES))
    sizes = np.diff(offsets)
    place = offsets[:-1] + 2 + (rng.random(len(sizes)) * np.maximum(sizes - 2, 1)).astype(np.int64)
    place = np.minimum(place, offsets[1:])
    return (np.insert(code, place, rng.integers(2, 28, len(place)).astype(code.dtype)),
            offsets + np.arange(len(offsets)))


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train on labelled texts (1: toxic)."""
    y = np.array([label for _, label in sample], float)
    code, offsets, owner = _words(pa.array([text for text, _ in sample], pa.string()))
    if y.min(initial=1) == y.max(initial=0) or not len(owner) or len(set(y)) < 2:
        return ToxicityModel(np.zeros(0), 0.0, None)
    _, one, which = np.unique(_keys(code, offsets), return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which, owner]), axis=1)
    toxic = y[pairs[1]] == 1
    seen = [np.bincount(pairs[0][t], minlength=len(one)) for t in (toxic, ~toxic)]
    rates = [(s + 0.5) / (t + 1) for s, t in zip(seen, (y.sum(), len(y) - y.sum()))]
    code, offsets = _select(code, offsets, one)

    order = np.argsort(-(rates[0] - rates[1]), kind="stable")
    rng = np.random.default_rng(1)
    landmarks = np.unique(np.concatenate([order[:LANDMARKS // 2], rng.permutation(len(one))[:LANDMARKS // 2]]))
    base = _features(*_select(code, offsets, landmarks)).astype(np.float64)
    values, vectors = np.linalg.eigh(base @ base.T)
    kept = values > 1e-6 * values.max()
    project = (base.T @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)

    def embed(words: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros((0, project.shape[1]))]
                              + [_project(*_select(code, offsets, words[i:i + 500]), project)
                                 for i in range(0, len(words), 500)])

    telling = rates[0] > 4 * rates[1]
    positive = np.flatnonzero((seen[0] >= 2) & telling)
    if not len(positive):  # too few texts for a word to come twice
        positive = np.flatnonzero(telling if telling.any() else rates[0] > rates[1])
    positive = positive[np.argsort(-seen[0][positive], kind="stable")][:1500]
    clean = np.flatnonzero(seen[1] > 0)
    if not len(positive) or not len(clean):
        return ToxicityModel(np.zeros(0), 0.0, None)
    negative = rng.permutation(clean)[:4000]
    for _ in range(_ROUNDS):
        known = seen[0][positive] / max(1, seen[0][positive].sum())
        x = np.concatenate([embed(positive), _project(*_disguised(code, offsets, positive, rng), project),
                            embed(negative)])
        label = np.repeat([1.0, -1.0], [(1 + DISGUISES) * len(positive), len(negative)])
        weight = np.concatenate([known, np.repeat(known / DISGUISES, DISGUISES),
                                 np.full(len(negative), 1 / max(1, len(negative)))])
        w = _machine(x, label, weight)
        model = ToxicityModel((project @ w[:-1]), float(w[-1]), None)
        margins = word_margins(code, offsets, model)
        worst = np.full(len(sample), -np.inf)
        np.maximum.at(worst, pairs[1], margins[pairs[0]])
        witness = (margins[pairs[0]] >= worst[pairs[1]] - 1e-9) & toxic & (margins[pairs[0]] > 0)
        positive = np.unique(pairs[0][witness])
        positive = positive[telling[positive]]
        closest = clean[np.argsort(-margins[clean], kind="stable")]
        closest = closest[~np.isin(closest, positive)][:2000]
        negative = np.unique(np.concatenate([negative[:4000], closest]))
        negative = negative[~np.isin(negative, positive)]
        if not len(positive):
            break
    top = _worst(margins[pairs[0]], pairs[1], len(sample))
    return ToxicityModel(model.weights, model.bias, _logistic(top, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = scores(part.column("text"), shared.value)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(found, pa.float64()),
                                   "predicted": pa.array(found >= 0.5).cast(pa.int32())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, score double, predicted int"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fold; reads their text and toxic."""
    return fit_toxicity(bounded_sample(docs, labels.filter(~held_out()), "toxic", SAMPLE_DOCUMENTS,
                                       total=SAMPLE_CHARACTERS))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
