"""Secrets in source code, configuration and prose.

Three plain patterns catch named assignments, access key ids and long
hexadecimal runs.  An assignment-aware lexer adds what they miss: it reads
pairs of a name and a literal in the common notations (``name = "x"``,
``"name": 'x'``, ``name => x``, ``name: x``), follows constants (``K = "x"``,
later ``db_password = K``) and scores each literal by how sensitive the name is
that it ends up in and by whether it looks like a real value.

Only texts that hold a sensitive word, ``AKIA`` or a long hexadecimal run are
lexed; this is checked on the bytes of many texts at once.  Separators are
passed over as in names, so no text with a secret is left out.

Defined cases: a null text is empty; offsets count code points, the end is
exclusive; repeated documents each get their row.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import slices, utf8, word_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
KINDS = ["assign", "access", "hex", "literal"]

#: How sensitive a name is that holds one of these words, without regard to case and separators.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "privatekey": 1.0,
             "accesskey": 0.9, "credential": 0.9, "token": 0.8, "pwd": 0.8, "authkey": 0.8}
#: Bytes that may stand between the letters of a sensitive word in a name.
_SEPARATORS = bytes([*b" -._", *range(128, 256)])
#: Letters outside ASCII whose lower case begins with a letter from a to z.
_FOLDED = ["\u0130".encode(), "\u212a".encode()]
#: Literals that as a whole stand for a value: fixed words, masks, and names to be filled in.
_PLACEHOLDER = re.compile(r"""(?:none|null|true|false|undefined|changeme|example|password|secret|token
                              |[x*.-]+|<[^<>]*>|%\w+%|%\(\w+\)s|\$?\{\{?(?:env:)?[\w.]+\}?\}|\$\([\w.]+\)
                              |\$[a-z_]+(?:(?:->|[.:]+)[a-z_]+)*)""", re.VERBOSE | re.IGNORECASE)
_PAIR = re.compile(r"""(?<![\w.-])(?P<name>"[\w.\- ]{1,80}"|'[\w.\- ]{1,80}'|[A-Za-z_][\w.-]{0,80})\s?\x20*(?::=|=>|=|:)\x20*
                       (?P<value>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s,;(){}\[\]"']+)""", re.VERBOSE)
#: Values without quotes that read as code: a path of names, or a single name after a spaced '='.
_PATH = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_NAME = re.compile(r"[A-Za-z_]+")
_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[48:58] = _HEX_BYTES[97:103] = True


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float


def _plain(text: str) -> list[Span]:
    found = [Span("assign", *m.span(), m[1].lower(), 1.0) for m in ASSIGN.finditer(text)
             if len(m[2]) >= SHORTEST["assign"]]
    found += [Span("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)
              if m.end() - m.start() >= SHORTEST["access"]]
    return found + [Span("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)
                    if m.end() - m.start() >= SHORTEST["hex"]]


def name_score(name: str) -> float:
    """How sensitive a variable's or key's name is, from 0 to 1."""
    joined = re.sub(r"[^a-z0-9]", "", name.lower())
    return max((s for word, s in SENSITIVE.items() if word in joined), default=0.0)


def value_score(value: str) -> float:
    """How much a literal looks like a real secret: long enough, no placeholder, varied characters."""
    if len(value) < SHORTEST["assign"] or _PLACEHOLDER.fullmatch(value) or " " in value:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 2.5)


def _is_expression(text: str, pair: re.Match) -> bool:
    """Whether a value without quotes is code and not, as in configuration files, a literal."""
    value, before, after = pair["value"], text[pair.end("name"):pair.start("value")], text[pair.end():pair.end() + 1]
    return after in ("(", "[") or bool(_PATH.fullmatch(value)) or (
        before.startswith(" ") and "=" in before and bool(_NAME.fullmatch(value)))


def _assigned(text: str) -> list[Span]:
    """Literals that end up, directly or through constants, in a sensitive name."""
    constants: dict[str, tuple[int, int]] = {}
    found: dict[tuple[int, int], Span] = {}
    for m in _PAIR.finditer(text):
        name, value, (start, end) = m["name"].strip("\"'"), m["value"], m.span("value")
        if value[0] in "\"'":
            start, end = start + 1, end - 1
        elif value in constants:
            start, end = constants[value]
        elif _is_expression(text, m):
            constants.pop(name, None)
            continue
        constants[name] = (start, end)
        score = name_score(name) * value_score(text[start:end])
        if score >= 0.5 and score > found.get((start, end), Span("", 0, 0, None, 0.0)).score:
            found[start, end] = Span("literal", start, end, name, score)
    return list(found.values())


def secrets_in(text: str) -> list[Span]:
    """All secrets of a text by start, then kind; literals inside a plain match aren't repeated."""
    plain = sorted(_plain(text), key=lambda s: s.start)
    starts, reach = [s.start for s in plain], [0, *accumulate((s.end for s in plain), max)]
    added = [s for s in _assigned(text) if reach[bisect_left(starts, s.end)] <= s.start]
    return sorted(plain + added, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _places(data: bytes, word: bytes) -> np.ndarray:
    """Where ``word`` begins in ``data``."""
    found, i = [], data.find(word)
    while i >= 0:
        found.append(i)
        i = data.find(word, i + 1)
    return np.array(found, np.int64)


def _suspects(texts: pa.Array) -> np.ndarray:
    """Numbers of the texts that may hold a secret."""
    data, offsets = utf8(texts)
    raw = data.tobytes()
    starts, ends = word_spans(data, offsets, _HEX_BYTES)
    at = [starts[ends - starts >= SHORTEST["hex"]]]
    at += [_places(raw, trace) for trace in (b"AKIA", *_FOLDED)]
    owners = [np.searchsorted(offsets, np.concatenate(at), side="right") - 1]
    kept = np.ones(256, bool)
    kept[list(_SEPARATORS)] = False
    joined = raw.lower().translate(None, _SEPARATORS)
    joined_offsets = np.concatenate([[0], np.cumsum(kept[data])])[offsets]
    owners += [np.searchsorted(joined_offsets, _places(joined, word.encode()), side="right") - 1 for word in SENSITIVE]
    return np.unique(np.concatenate(owners)).astype(int)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets (kind, start, end, name, score) of every document."""
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()),
              ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            found: list[list] = [[] for _ in range(len(texts))]
            for i in _suspects(texts).tolist():
                found[i] = [s._asdict() for s in secrets_in(texts[i].as_py() or "")]
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "secrets": pa.array(found, pa.list_(pa.struct(fields)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint,name:string,score:double>>"))


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of plain matches by kind (n_assign, n_access, n_hex), base_sha256 (digest of
    their kind:start:end, joined by commas) and spans (kind:start:end of all secrets)."""
    found = find_secrets(docs)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"] != "literal")
    counts = [number(kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secret_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
