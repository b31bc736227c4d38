"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The rule is that of byte-level BPE tokenizers: contractions ('s, 't, 're, 've,
'm, 'll, 'd), runs of letters, of numbers and of other characters, each with
at most one space before it, and runs of white space without the last
character that stands before something else.  Whether a piece starts at a
character depends only on its neighbours, so the boundaries of many texts are
found at once with array operations.  Special tokens inside a text are pieces
of their own, as the tokenizers library treats them by default.
"""

from __future__ import annotations

import functools
import json
import re
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

LETTER, NUMBER, OTHER, SPACE, EDGE = range(5)


@dataclass(frozen=True)
class TokenizerSpec:
    """What tasks need of a tokenizer file: its JSON text and the class of every character."""

    text: str
    classes: bytes

    @staticmethod
    def read(path: str) -> TokenizerSpec:
        with open(path, encoding="utf-8") as f:
            text = f.read()
        return TokenizerSpec(text, _character_classes(Tokenizer.from_str(text)).tobytes())


def _character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point as the tokenizer itself splits it."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def kind(char: str) -> int:
        for known, probe in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(split(probe + char)) == 1:
                return known
        return SPACE

    out = np.full(0x110000, OTHER, np.uint8)
    out[:128] = [kind(chr(c)) for c in range(128)]
    for first, last in ((128, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(first, last)))
        for _, (start, end) in split(chars):
            out[first + start:first + end] = kind(chars[start])
    return out


@functools.lru_cache(maxsize=4)
def special_tokens(text: str) -> dict[bytes, int]:
    return {t["content"].encode(): t["id"] for t in json.loads(text)["added_tokens"]}


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8 bytes and the byte position of each."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        lead = points[wide]
        extra = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        value = lead & (0x3F >> extra)
        for k in range(1, 4):
            more = extra >= k
            value[more] = (value[more] << 6) | (data[at[wide[more]] + k] & 0x3F)
        points[wide] = value
    return points, at


def _specials(data: np.ndarray, offsets: np.ndarray, tokens: dict[bytes, int]) -> list[tuple[int, int, int]]:
    if not tokens:
        return []
    names = sorted(tokens, key=len, reverse=True)
    found = []
    raw = data.tobytes()
    if not any(n in raw for n in names):
        return []
    pattern = re.compile(b"|".join(map(re.escape, names)))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found += [(m.start(), m.end(), tokens[m[0]]) for m in pattern.finditer(raw, a, b)]
    return found


def pieces(data: np.ndarray, offsets: np.ndarray, spec: TokenizerSpec
           ) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """Byte starts of all pieces, their offsets per text, and special tokens.

    Pieces follow each other without gaps, so a piece ends where the next one
    starts.  The dictionary gives the token id of each piece, by its number,
    that is a special token.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), {}
    points, at = code_points(data)
    n = len(points)
    kinds = np.frombuffer(spec.classes, np.uint8)[points]
    specials = _specials(data, offsets, special_tokens(spec.text))
    cuts = offsets[:-1][np.diff(offsets) > 0]
    if specials:
        cuts = np.concatenate([cuts, [s[0] for s in specials], [s[1] for s in specials]])
    cuts = np.unique(np.searchsorted(at, cuts))
    cuts = cuts[cuts < n]
    before = np.empty(n, np.uint8)
    before[1:] = kinds[:-1]
    before[cuts] = EDGE
    after = np.empty(n, np.uint8)
    after[:-1] = kinds[1:]
    after[-1] = EDGE
    after[cuts[cuts > 0] - 1] = EDGE
    blank = kinds == SPACE
    plain = np.zeros(n, bool)  # stands after a space that it takes along
    plain[1:] = points[:-1] == 32
    plain &= before == SPACE
    start = np.where(blank, (before != SPACE) | (after < SPACE), (before != kinds) & ~plain)
    _split_contractions(points, kinds, before, start)
    for a, b, _ in specials:
        i, j = np.searchsorted(at, [a, b])
        start[i + 1:j] = False
    starts = at[start]
    return starts, np.searchsorted(starts, offsets), {int(np.searchsorted(starts, a)): t for a, _, t in specials}


def _split_contractions(points: np.ndarray, kinds: np.ndarray, before: np.ndarray, start: np.ndarray) -> None:
    quotes = np.flatnonzero((points == 39) & start)
    padded = np.concatenate([points, [0, 0, 0]])
    same = np.concatenate([before, [EDGE] * 3]) != EDGE  # belongs to the text of the character before
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = same[quotes + 1] & np.isin(one, [ord(c) for c in "stmd"])
    pair = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    pair &= same[quotes + 1] & same[quotes + 2]
    start[quotes[short | pair] + 1] = False
    ends = np.concatenate([quotes[short] + 2, quotes[pair] + 3])
    ends = ends[ends < len(points)]
    start[ends[kinds[ends] == LETTER]] = True
