"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton holds a bounded sample of its labelled
text.  A document is parsed greedily into phrases, each the longest run of
characters that occurs somewhere in the sample.  A text needs few, long
phrases of its own language.  Phrases also grow with the logarithm of the sample,
so their number is multiplied by it; divided by the text's length that estimates
the cross-entropy of text and language, and the lowest wins.

Only letters count: case is folded and everything between letters is one
space.  Whole texts are parsed, in pieces that run in step.

Defined cases: a null text and one without letters are undetermined ("und",
score 0); equal phrase counts go to the first language in alphabetical order;
documents without a language are not learned from; without any labelled text
every document is undetermined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.pretokens import code_points
from quire.llm.samples import bounded_sample, held_out
from quire.llm.texts import keep_rows, slices, utf8

SAMPLE_DOCUMENTS = 150
SAMPLE_CHARACTERS = 36_000  # of all texts of a language
UNDETERMINED = "und"
PIECE = 512
_COMMON = 128


@dataclass(frozen=True)
class Automaton:
    """Moves of one language's automaton: twice the next state, plus one if the letter starts a new phrase.

    ``near`` has them by state and letter code for the most common letters.  The
    others have few moves each: ``far`` has those that go on with a phrase, by
    ``keys`` (state times number of codes, plus code); ``again`` starts anew.
    """

    near: np.ndarray
    keys: np.ndarray
    far: np.ndarray
    again: np.ndarray

    def moves(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        common = self.near.shape[1]
        if common == len(self.again):
            return self.near[state, code]
        move = self.again[code]
        at = np.flatnonzero(code < common)
        move[at] = self.near[state[at], code[at]]
        at = np.flatnonzero(code >= common)
        key = state[at].astype(np.int64) * len(self.again) + code[at]
        place = np.searchsorted(self.keys, key)
        known = self.keys[place] == key
        move[at[known]] = self.far[place[known]]
        return move


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` maps code points to letter codes (0: no letter, 1: a letter no sample has, 2: space
    between words, then the samples' letters, common ones first)."""

    languages: tuple[str, ...]
    codes: np.ndarray
    automata: tuple[Automaton, ...]
    sizes: tuple[int, ...]  # letters of each language's sample


def _suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Next state by letter code, for every state of the automaton that accepts every substring of ``text``."""
    following: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in text.tolist():
        new = len(following)
        following.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            target = following[at][c]
            if longest[at] + 1 == longest[target]:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                longest.append(longest[at] + 1)
                while at >= 0 and following[at].get(c) == target:
                    following[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return following


def _automaton(text: np.ndarray, n_codes: int) -> Automaton:
    following = _suffix_automaton(text)
    state = np.repeat(np.arange(len(following)), [len(f) for f in following])
    code = np.array([c for f in following for c in f], np.int64)
    move = np.array([n * 2 for f in following for n in f.values()], np.int32)
    again = np.ones(n_codes, np.int32)
    again[code[state == 0]] = move[state == 0] + 1
    near = np.tile(again[:_COMMON], (len(following), 1))
    common = code < _COMMON
    near[state[common], code[common]] = move[common]
    keys = (state * n_codes + code)[~common]
    order = np.argsort(keys)
    return Automaton(near, np.append(keys[order], np.iinfo(np.int64).max), np.append(move[~common][order], 0), again)


def _letters(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, one space code between words, and the offsets of each text."""
    points, at = code_points(data)
    code = codes[points]
    gap = code == 0
    first = np.searchsorted(at, offsets)
    drop = gap.copy()
    drop[1:] &= gap[:-1]  # the first of several separators stays
    drop[first[:-1][np.diff(first) > 0]] |= gap[first[:-1][np.diff(first) > 0]]
    keep = ~drop
    code = np.where(gap, codes.dtype.type(2), code)[keep]
    return code, np.concatenate([[0], np.cumsum(keep)])[first]


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Automata of the labelled texts of every language, cut to about the same length."""
    by_language: dict[str, list[str]] = {}
    for text, language in sample:
        by_language.setdefault(str(language), []).append(text.lower())
    joined = {k: " ".join(v) for k, v in sorted(by_language.items())}
    seen = Counter(c for text in joined.values() for c in text if c.isalpha())
    number = {c: i + 3 for i, c in enumerate(sorted(seen, key=lambda c: (-seen[c], c)))}
    codes = np.zeros(0x110000, np.min_scalar_type(len(number) + 3))
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = number.get(char, 0) or number.get(char.lower(), 1)
    texts = {}
    for language, text in joined.items():
        data = np.frombuffer(text.encode(), np.uint8)
        texts[language] = _letters(data, np.array([0, len(data)]), codes)[0]
    texts = {k: t for k, t in texts.items() if len(t)}
    length = min(SAMPLE_CHARACTERS, int(np.median([len(t) for t in texts.values()]))) if texts else 0
    cut = [text[:length] for text in texts.values()]
    automata = tuple(_automaton(text, len(number) + 3) for text in cut)
    return LanguageModel(tuple(texts), codes, automata, tuple(map(len, cut)))


def phrase_counts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (row) needs in each language (column), and its letter codes' number."""
    code, offsets = _letters(*utf8(texts), model.codes)
    return _parse(code, offsets, model.automata), np.diff(offsets)


def _parse(code: np.ndarray, offsets: np.ndarray, automata: Sequence[Automaton]) -> np.ndarray:
    """Phrases begun after the first one, by text (row) and automaton (column)."""
    sizes = np.diff(offsets)
    parts = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), parts)
    start = offsets[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(start + PIECE, offsets[owner + 1]) - start
    order = np.argsort(-length, kind="stable")
    start, active = start[order], len(order) - np.cumsum(np.bincount(length, minlength=1))
    counts = np.zeros((len(sizes), len(automata)))
    for k, automaton in enumerate(automata):
        state, phrases = np.zeros(len(order), np.int32), np.zeros(len(order), np.int32)
        for step in range(len(active) - 1):
            n = active[step]
            move = automaton.moves(state[:n], code[start[:n] + step])
            phrases[:n] += move & 1
            state[:n] = move >> 1
        counts[:, k] = np.bincount(owner[order], phrases, len(sizes))
    return counts


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language of every text and how clearly it wins (0 to 1)."""
    counts, sizes = phrase_counts(texts, model)
    names = np.array([*model.languages, UNDETERMINED], object)
    if len(names) == 1:
        return np.full(len(sizes), UNDETERMINED, object), np.zeros(len(sizes))
    growth = np.log(np.array(model.sizes) + 1.0)
    counts = (counts + 1) * growth / growth.max()
    best = np.where(sizes == 0, len(names) - 1, counts.argmin(axis=1))
    score = 1 / np.exp(np.clip(counts.min(axis=1, keepdims=True) - counts, -50, 0)).sum(axis=1)
    return names[best], np.where(sizes == 0, 0.0, score)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1, how clearly the language wins) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            best, score = predict(part.column("text"), shared.value)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(best, pa.string()),
                                   "score": pa.array(score, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, lang_pred string, score double"))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from the labelled documents outside the held-out fold; reads text and lang."""
    labels = docs.select("doc_id", "lang").filter(~held_out())
    return fit_languages(bounded_sample(docs, labels, "lang", SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS,
                                        SAMPLE_CHARACTERS))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be determined, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))
    return keep_rows(docs, lambda texts: predict(texts, shared.value)[0] != UNDETERMINED)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, learn_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
