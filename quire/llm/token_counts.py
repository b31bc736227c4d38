"""Token counts of texts by a byte-level BPE tokenizer compiled to a finite-state transducer.

Byte-level BPE splits a text into pieces (``pretokens``) and merges bytes
within each piece.  A sequence of tokens is the encoding of its bytes exactly
when every two neighbours stay apart if encoded together, so the last token of
each prefix follows from the last tokens of earlier prefixes.  Only prefixes
after which a token may still go on matter.  That finite knowledge is a state
of a deterministic transducer over bytes; its transitions carry the change of
the token count.  States are compiled when a text first needs them.

A piece starts the machine anew, so the state map of a piece is constant and
maps compose by adding counts: a prefix sum over the pieces counts all texts.
Long pieces are cut into chunks that run in parallel from the state suggested
by the bytes before them; a scan over the chunks then runs again those whose
start differs from the end state of their predecessor.

Defined cases: a null text is empty and has no tokens; special tokens written
in a text count as one, as the tokenizers library treats them by default.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.pretokens import TokenizerSpec, pieces
from quire.llm.texts import slices, utf8

CHUNK = 256
WARM_UP = 64
MAX_STATES = 150_000
_SHIFT, _BIAS = 6, 32


def byte_alphabet() -> list[str]:
    """The printable character by which byte-level BPE files write each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Transducer:
    """Bytes to token counts; ``table[state, column]`` holds the next state and the count's change.

    Every byte value seen so far has a column of its own.
    """

    def __init__(self, tokenizer: str):
        letters = byte_alphabet()
        back = {c: b for b, c in enumerate(letters)}
        self.letters = letters
        self.tokens = {bytes(back[c] for c in token) for token in json.loads(tokenizer)["model"]["vocab"]
                       if all(c in back for c in token)}
        self.prefixes = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.model = Tokenizer.from_str(tokenizer).model
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.column = np.zeros(256, np.uint8)
        self.seen: list[int] = []
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states; the next texts compile theirs again."""
        self.states: dict[tuple, int] = {}
        self.known: list[tuple] = []
        self.table = np.full((1 << 12, max(64, len(self.seen))), -1, np.int32)
        self.number((b"", ((0, b"", 0),)))

    def columns(self, data: np.ndarray) -> np.ndarray:
        """The column of every byte."""
        new = np.setdiff1d(np.flatnonzero(np.bincount(data, minlength=256)), self.seen)
        if len(new):
            self.column[new] = np.arange(len(self.seen), len(self.seen) + len(new))
            self.seen += new.tolist()
            missing = len(self.seen) - self.table.shape[1]
            if missing > 0:
                self.table = np.pad(self.table, ((0, 0), (0, missing)), constant_values=-1)
        return self.column[data]

    def number(self, state: tuple) -> int:
        at = self.states.setdefault(state, len(self.known))
        if at == len(self.known):
            self.known.append(state)
            if at == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        return at

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE encodes the two tokens' bytes as just these two tokens."""
        pair = (left, right)
        if pair not in self.apart:
            found = self.model.tokenize("".join(self.letters[b] for b in left + right))
            self.apart[pair] = len(found) == 2 and found[0].offsets[1] == sum(
                len(self.letters[b].encode()) for b in left) and len(found[0].value) == len(left)
        return self.apart[pair]

    def compile(self, state: int, column: int) -> None:
        """Add one transition.  A state is the open end of a prefix and, for each length of an
        end that a token may still extend, the token before it and how many tokens follow that."""
        end, opens = self.known[state]
        end += bytes([self.seen[column]])
        for length, before, extra in opens:
            token = end[len(end) - length - 1:]
            if token in self.tokens and (not before or self.stay_apart(before, token)):
                change = 1 - extra
                break
        else:
            raise ValueError("the vocabulary does not cover every byte")
        live = [(0, token, 0)] + [(length + 1, before, extra + change) for length, before, extra in opens
                                  if end[len(end) - length - 1:] in self.prefixes]
        longest = live[-1][0]
        target = self.number((end[len(end) - longest:] if longest else b"", tuple(live)))
        self.table[state, column] = (target << _SHIFT) | (change + _BIAS)

    def run(self, columns: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            states: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """End state and token count of every span, all spans in step."""
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        at = starts[order]
        active = len(order) - np.concatenate([[0], np.cumsum(np.bincount(lengths))])
        state = np.zeros(len(order), np.int32) if states is None else states[order].astype(np.int32)
        count = np.zeros(len(order), np.int32)
        for step in range(len(active) - 2):
            n = active[step + 1]
            column = columns[at[:n] + step]
            move = self.table[state[:n], column]
            missing = np.flatnonzero(move < 0)
            if len(missing):
                for key in np.unique(state[missing].astype(np.int64) * 256 + column[missing]).tolist():
                    self.compile(key >> 8, key & 255)
                move = self.table[state[:n], column]
            state[:n] = move >> _SHIFT
            count[:n] += (move & ((1 << _SHIFT) - 1)) - _BIAS
        last, total = np.empty_like(state), np.empty_like(count)
        last[order], total[order] = state, count
        return last, total

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of every piece."""
        if len(self.known) > MAX_STATES:
            self.reset()
        columns = self.columns(data)
        long = np.flatnonzero(ends - starts > CHUNK)
        stops = ends.copy()
        stops[long] = starts[long]
        total = self.run(columns, starts, stops)[1].astype(np.int64)
        for i in long.tolist():
            total[i] = self._count_long(columns, int(starts[i]), int(ends[i]))
        return total

    def _count_long(self, columns: np.ndarray, start: int, end: int) -> int:
        begins = np.arange(start, end, CHUNK)
        stops = np.minimum(begins + CHUNK, end)
        assumed = self.run(columns, np.maximum(begins - WARM_UP, start), begins)[0]
        last, total = self.run(columns, begins, stops, assumed)
        while True:
            wrong = 1 + np.flatnonzero(assumed[1:] != last[:-1])
            if not len(wrong):
                return int(total.sum())
            assumed[wrong] = last[wrong - 1]
            last[wrong], total[wrong] = self.run(columns, begins[wrong], stops[wrong], assumed[wrong])


@functools.lru_cache(maxsize=1)
def _compiled(tokenizer: str) -> Transducer:
    return Transducer(tokenizer)


def token_totals(texts: pa.Array, spec: TokenizerSpec) -> np.ndarray:
    """Token count of every text."""
    data, offsets = utf8(texts)
    starts, owned, specials = pieces(data, offsets, spec)
    ends = np.append(starts[1:], len(data))
    if specials:
        ends[list(specials)] = starts[list(specials)]
    counts = _compiled(spec.text).count(data, starts, ends)
    counts[list(specials)] = 1
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[owned])


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenizerSpec.read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            n_tokens = token_totals(texts, shared.value)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(utf8(texts)[1]), pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()), "over_limit": pa.array(n_tokens > limit)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"))


def document_tokens(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every document with the byte-level BPE tokenizer of 50,257 ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
