"""Language identification: phrase counts against a plain search, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

from quire.llm import language
from quire.llm.samples import bounded_sample

SAMPLE = [("the quick brown fox jumps over the lazy dog and the other dogs", "en"),
          ("der schnelle braune fuchs springt über den faulen hund und die anderen", "de")]


def plain_phrases(text: str, known: str) -> int:
    """Greedy parse into longest substrings of ``known``; counts the phrases begun after the first."""
    count, at = 0, 0
    while at < len(text):
        n = 0
        while at + n < len(text) and text[at:at + n + 1] in known:
            n += 1
        if n == 0:
            count += 1
            at += 1
        else:
            at += n
            count += at < len(text) and text[at] in known
    return count


def test_phrases_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(language, "PIECE", 10**6)
    model = language.fit_languages(SAMPLE)
    known = {name: " ".join(t for t, l in SAMPLE if l == name) for name in ("de", "en")}
    length = int(np.median([len(t) for t in known.values()]))
    texts = ["The dogs jump, over!! der hund", "fuchs", "quick quick über den", "zzz"]
    counts, sizes = language.phrase_counts(pa.array([*texts, None, "123"]), model)
    for row, text in zip(counts, ["the dogs jump over der hund", *texts[1:]]):
        assert row.tolist() == [plain_phrases(text, known[name][:length]) for name in model.languages]
    assert sizes[-2:].tolist() == [0, 0]


def test_scripts_with_many_letters(monkeypatch):
    # Made-up texts: both languages write words of equal length with the same 2,000 ideographs, in another order.
    monkeypatch.setattr(language, "PIECE", 10**6)
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(2000)]
    known = {name: "".join(rng.sample(letters, 2000)) for name in ("ja", "zh")}
    known["ko"] = "".join(chr(0xAC00 + i) for i in range(2000))
    model = language.fit_languages([(text, name) for name, text in known.items()])
    texts = [text[i:i + 6] for text in known.values() for i in (0, 700, 1990)] + [known["zh"][5:9] + "abc" + letters[7]]
    assert language.predict(pa.array(texts[:9]), model)[0].tolist() == ["ja"] * 3 + ["zh"] * 3 + ["ko"] * 3
    for row, text in zip(language.phrase_counts(pa.array(texts), model)[0], texts):
        assert row.tolist() == [plain_phrases(text, known[name]) for name in model.languages]


def test_undetermined_and_repeated_rows(make_docs):
    docs = make_docs([(1, "the dog and the fox"), (2, None), (3, ""), (4, "12 !? 34"), (5, "über den hund"),
                      (5, "über den hund"), (6, "the dog " * 20_000), (7, "漢字")])
    found = language.identify_languages(docs, language.fit_languages(SAMPLE)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found if r.doc_id < 7) == [
        (1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de"), (5, "de"), (6, "en")]
    assert all(0 <= r.score <= 1 for r in found)
    kept = language.keep_identified(make_docs([(i, t, l) for i, (t, l) in enumerate(SAMPLE * 5)] + [(99, "..", "en")]))
    assert 99 not in {r.doc_id for r in kept.collect()} and kept.columns == docs.columns


def test_without_labels_all_is_undetermined(make_docs):
    docs = make_docs([(1, "some text"), (2, None)])
    assert {r.lang_pred for r in language.identify_languages(docs, language.learn_languages(docs)).collect()} == {"und"}
    assert language.identify_languages(make_docs([]), language.fit_languages(SAMPLE)).count() == 0


def test_sample_is_bounded(make_docs):
    docs = make_docs([(i, "x" * 50, "en" if i % 9 else None) for i in range(900)] + [(1000, "y", "de")])
    sample = bounded_sample(docs, docs, "lang", 20, 10)
    assert sorted(map(len, {t for t, _ in sample})) == [1, 10]
    assert 10 <= sum(l == "en" for _, l in sample) <= 20 and sum(l == "de" for _, l in sample) == 1


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, folder).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_a_language_with_little_text_can_win():
    rows = [(" ".join(t for _ in range(20)), l) for t, l in SAMPLE] + [("le chat noir dort sur la maison verte", "fr")]
    model = language.fit_languages(rows)
    found = language.predict(pa.array(["la maison noire et le chat", "the lazy dogs", "über den hund"]), model)[0]
    assert found.tolist() == ["fr", "en", "de"]
