"""Token counts, encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import bpe
from quire.llm.token_counts import count_tokens

PIECES = ["a", "th", "tion", "er", "The", " ", "  ", "\n", "\t", "\r\n", "1", "23", "!", "===", "é", "漢", "\U0001F600",
          "'", "'s", "'ll", "'RE", "<|endoftext|>", "<|endof", "\xa0", "　", "²", "́", "\x00", "aaaa", "ß"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "<|endoftext|>", "a" * 5000, "ab" * 3000, " " * 700, "=-" * 999 + "x" * 777, texts[3],
              "".join(rng.choice("abcdefgh") for _ in range(60_000)), "word " * 40_000]
    return list(enumerate(texts))


def test_counts(make_docs, path, rows):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    expected = [(i, len((t or "").encode()), len(e.ids), len(e.ids) > 1024) for (i, t), e in zip(rows, encoded)]
    assert sorted(map(tuple, count_tokens(make_docs(rows), path).collect())) == expected


@pytest.mark.parametrize("table_words", [bpe.TABLE_WORDS, 30])
def test_round_trip(make_docs, path, rows, table_words):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(back.encode()).hexdigest()))
    assert sorted(map(tuple, bpe.round_trip(make_docs(rows), path, table_words).collect())) == expected


def test_encoded_rows_keep_their_columns_and_decode_to_the_text(make_docs, path, rows):
    docs = make_docs(rows[-30:]).withColumn("n_tokens", F.lit("own column"))
    back = bpe.decode(bpe.encode(docs, path), path)
    assert set(back.columns) == set(docs.columns)
    assert {r.doc_id: (r.text, r.n_tokens) for r in back.collect()} == {
        i: (t or "", "own column") for i, t in rows[-30:]}


def test_no_documents(make_docs, path):
    assert count_tokens(make_docs([]), path).count() == 0
    assert bpe.round_trip(make_docs([]), path).count() == 0


def test_words_that_share_a_hash_are_told_apart(monkeypatch, path):
    monkeypatch.setattr(bpe, "span_hashes", lambda data, starts, ends, fold_case: ends - starts)
    spec = bpe.TokenizerSpec.read(path)
    texts = ["one two six", "ten<|endoftext|>", ""]
    ids, offsets = bpe._encode_texts(pa.array(texts), spec, {})
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
