"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

The words (pretokens) of all texts are split and counted in Spark, and each
distinct word is encoded once.  A word's position in a text then picks its ids
from that table.  The most frequent words, at most ``table_words``, are
broadcast; occurrences of the others are rare and are encoded where they
stand, once per slice of texts, so memory stays bounded for any vocabulary.
Decoding looks up the bytes of each id in the tokenizer's id-to-piece table.

Defined cases: a null text is empty and has no ids; special tokens written in
a text become their own id, as the tokenizers library treats them by default;
bytes that are no valid UTF-8 after decoding foreign ids become U+FFFD.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.pretokens import TokenizerSpec, pieces
from quire.llm.texts import slices, span_hashes, utf8
from quire.llm.token_counts import byte_alphabet
from quire.session import materialize

TABLE_WORDS = 300_000
GATHERED_WORDS = 300_000


class _Split(NamedTuple):
    """The distinct words of some texts and, for every place, the number of the word that stands there."""

    words: list[bytes]
    which: np.ndarray
    offsets: np.ndarray
    specials: dict[int, int]
    data: np.ndarray


def _split(texts: pa.Array, spec: TokenizerSpec, by_hash: bool = True) -> _Split:
    """Words are told apart by a 64-bit hash or, without ``by_hash``, by their bytes."""
    data, offsets = utf8(texts)
    starts, owned, specials = pieces(data, offsets, spec)
    ends = np.append(starts[1:], len(data))
    raw = data.tobytes()
    if by_hash:
        _, first, which = np.unique(span_hashes(data, starts, ends, fold_case=False),
                                    return_index=True, return_inverse=True)
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    else:
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(raw[a:b], len(numbers))
                          for a, b in zip(starts.tolist(), ends.tolist())], np.int64)
        words = list(numbers)
    return _Split(words, which, owned, specials, data)


def _gather(table: list, which: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ``table`` (lists or bytes) picked by ``which`` in a row, and their offsets."""
    sizes = np.fromiter(map(len, table), np.int64, len(table))
    flat = (np.frombuffer(b"".join(table), np.uint8) if dtype is np.uint8
            else np.fromiter(chain.from_iterable(table), dtype, sizes.sum()))
    return _pick(flat, np.concatenate([[0], np.cumsum(sizes)]), which)


def _pick(flat: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(bounds[which] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


@functools.lru_cache(maxsize=2)
def _tokenizer(text: str) -> Tokenizer:
    return Tokenizer.from_str(text)


@functools.lru_cache(maxsize=2)
def _ranked(text: str) -> tiktoken.Encoding | None:
    """The same encoder driven by ranks, which is several times faster; None if the file's
    merges can't be told from its ids (every token must encode to itself, ids in merge order)."""
    model = json.loads(text)["model"]
    ids = model["vocab"]
    ordered = all(ids[m if isinstance(m, str) else "".join(m)] == 256 + i for i, m in enumerate(model["merges"]))
    if not ordered or any(len(_tokenizer(text).model.tokenize(token)) != 1 for token in ids):
        return None
    back = {c: b for b, c in enumerate(byte_alphabet())}
    return tiktoken.Encoding("words", pat_str="[^\x00]+|\x00", special_tokens={},
                             mergeable_ranks={bytes(back[c] for c in token): i for token, i in ids.items()})


def encode_words(words: list[bytes], spec: TokenizerSpec) -> list[list[int]]:
    """Ids of words that are ordinary text."""
    ranked = _ranked(spec.text)
    if not words:
        return []
    if ranked is None or any(b"\x00" in w for w in words):
        model, letters = _tokenizer(spec.text).model, dict(enumerate(byte_alphabet()))
        return [[t.id for t in model.tokenize(w.decode("latin-1").translate(letters))] for w in words]
    end = ranked.encode_single_token(b"\x00")
    out: list[list[int]] = [[]]
    for i in ranked.encode_ordinary(b"\x00".join(words).decode()):
        if i == end:
            out.append([])
        else:
            out[-1].append(i)
    return out


def distinct_words(docs: DataFrame, spec) -> DataFrame:
    """word (binary) and n, its number of occurrences in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            found = _split(part.column("text"), spec.value)
            counts.update(dict(zip(found.words, np.bincount(found.which, minlength=len(found.words)).tolist())))
            if len(counts) > GATHERED_WORDS:
                yield _counted(counts)
                counts = Counter()
        yield _counted(counts)

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(list(counts), pa.binary()),
                            "n": pa.array(list(counts.values()), pa.int64())})


class WordTable:
    """Words and their ids: columns while it travels, a dict once a Python worker looks words up."""

    def __init__(self, columns: pa.Table):
        self.columns = columns

    @functools.cached_property
    def ids(self) -> dict[bytes, list[int]]:
        return dict(zip(self.columns["word"].to_pylist(), self.columns["ids"].to_pylist()))


def word_table(docs: DataFrame, spec, table_words: int = TABLE_WORDS) -> WordTable:
    """Ids of the most frequent words: all with more than the lowest number of
    occurrences that keeps the table within ``table_words``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.record_batch({"word": part.column("word"), "ids": pa.array(
                encode_words(part.column("word").to_pylist(), spec.value), pa.list_(pa.int32()))})

    words = materialize(distinct_words(docs, spec), "words")
    sizes = words.groupBy("n").count().orderBy(F.desc("n"))
    least, total = 0, 0
    for n, count in sizes.toLocalIterator():
        total += count
        if total > table_words:
            least = n
            break
    kept = words.filter(F.col("n") > least).select("word").mapInArrow(encode, "word binary, ids array<int>")
    return WordTable(kept.toArrow())


def encode(docs: DataFrame, tokenizer_path: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """The documents with ``ids``, the token ids of their text, in place of ``text`` and of their own ``ids``."""
    return _encoded(docs, TokenizerSpec.read(tokenizer_path), table_words,
                    "ids array<int>", lambda ids, offsets, _: _as_lists(ids, offsets))


def _as_lists(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))}


def encode_and_decode(docs: DataFrame, tokenizer_path: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """The documents with ``ids`` and ``n_tokens``; ``text`` is what the ids decode to.

    Columns that the documents have under these names are replaced.
    """
    def both(ids: np.ndarray, offsets: np.ndarray, spec: TokenizerSpec) -> dict[str, pa.Array]:
        return {"text": pa.array(_decode_texts(ids, offsets, spec.text), pa.string()),
                **_as_lists(ids, offsets), "n_tokens": pa.array(np.diff(offsets), pa.int64())}

    return _encoded(docs, TokenizerSpec.read(tokenizer_path), table_words,
                    "text string, ids array<int>, n_tokens bigint", both)


def _encode_texts(texts: pa.Array, spec: TokenizerSpec, known: dict[bytes, list[int]]
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the offsets of each text.

    Words are first told apart by hash.  The ids must spell the texts; should
    two words ever share a hash, they don't, and bytes are compared instead.
    """
    for by_hash in (True, False):
        found = _split(texts, spec, by_hash)
        rare = [w for w in found.words if w not in known]
        here = dict(zip(rare, encode_words(rare, spec)))
        table = [known.get(w) or here[w] for w in found.words]
        which = found.which
        for number, (place, special) in enumerate(found.specials.items()):
            which[place] = len(found.words) + number
            table.append([special])
        ids, bounds = _gather(table, which, np.int32)
        if np.array_equal(_pick(*piece_table(spec.text), ids)[0], found.data):
            break
    return ids, bounds[found.offsets]


def _encoded(docs: DataFrame, spec: TokenizerSpec, table_words: int, schema: str, finish) -> DataFrame:
    context = docs.sparkSession.sparkContext
    spec = context.broadcast(spec)
    table = context.broadcast(word_table(docs, spec, table_words))
    made = {"text", *(column.split()[0] for column in schema.split(", "))}
    kept = [f for f in docs.schema if f.name not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = _encode_texts(part.column("text"), spec.value, table.value.ids)
            yield pa.record_batch({**{f.name: part.column(f.name) for f in kept}, **finish(*ids, spec.value)})

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (docs.select(*[f"`{f.name}`" for f in kept], F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"{names}, {schema}"))


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(entries), np.uint8), np.concatenate([[0], np.cumsum([len(e) for e in entries])])


@functools.lru_cache(maxsize=2)
def piece_table(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all token ids in a row and the offsets of each id."""
    back = {c: bytes([b]) for b, c in enumerate(byte_alphabet())}
    spec = json.loads(text)
    found = {i: b"".join(back.get(c, c.encode()) for c in token) for token, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return _table([found.get(i, b"") for i in range(max(found) + 1)])


@functools.lru_cache(maxsize=2)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _table([b"%d," % i for i in range(n)])


def _spell(ids: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """The table's entries of each text's ids, joined."""
    data, bounds = _pick(*table, ids)
    raw, at = data.tobytes(), bounds[offsets].tolist()
    return [raw[a:b] for a, b in zip(at, at[1:])]


def _decode_texts(ids: np.ndarray, offsets: np.ndarray, text: str) -> list[str]:
    return [raw.decode("utf-8", "replace") for raw in _spell(ids, offsets, piece_table(text))]


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents with ``text``, the decoded ``ids``, in place of ``ids``."""
    spec = encoded.sparkSession.sparkContext.broadcast(TokenizerSpec.read(tokenizer_path))
    kept = [f for f in encoded.schema if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = part.column("ids").fill_null([])
            ids = np.asarray(rows.flatten(), np.int32)
            offsets = np.concatenate([[0], np.cumsum(rows.value_lengths())]).astype(np.int64)
            texts = _decode_texts(ids, offsets, spec.value.text)
            yield pa.record_batch({**{f.name: part.column(f.name) for f in kept}, "text": pa.array(texts, pa.string())})

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return encoded.select(*[f"`{f.name}`" for f in kept], "ids").mapInArrow(run, f"{names}, text string")


def round_trip(docs: DataFrame, tokenizer_path: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas) and
    decoded_sha256 (of the text that the ids decode to) of every document."""
    def digest(ids: np.ndarray, offsets: np.ndarray, spec: TokenizerSpec) -> dict[str, pa.Array]:
        names = _spell(ids, offsets, _decimals(len(piece_table(spec.text)[1]) - 1))
        texts = _decode_texts(ids, offsets, spec.text)
        return {"n_tokens": pa.array(np.diff(offsets), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(n[:-1]).hexdigest() for n in names], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())}

    return _encoded(docs.select("doc_id", "text"), TokenizerSpec.read(tokenizer_path), table_words,
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)


def encoded_documents(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encoding and decoding of every document with the byte-level BPE tokenizer of 50,257 ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
