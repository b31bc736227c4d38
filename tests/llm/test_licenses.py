"""Licence notices: phrase places against a plain search, altered notices, odd rows."""

from __future__ import annotations

import random
import re

from quire.llm.licenses import PHRASES, TEMPLATES, find_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(p)] == p:
                at.append(i)
                labels.add(label)
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))


def test_phrases_match_a_plain_search(make_docs):
    rng = random.Random(2)
    parts = ["the", "MIT", "License", "license,", "apache", "general", "PUBLIC", "gnu", "\n", "é", "mitlicense", "9"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "mit"), (403, "license"), (404, "mit license"), (404, "mit license"),
             (405, "mit license " * 20_000), (406, "MİT license")]
    found = find_licenses(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == sorted(
        (i, *plain(t)) for i, t in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_notices_with_changed_words(make_docs):
    notice = TEMPLATES[1][1].split()
    added = " ".join(notice[:9] + ["really"] + notice[9:18] + notice[19:])
    rows = [(1, "some words before " + added), (2, " ".join(notice[:6])), (3, "Text.\nLicensed under CC BY-NC 4.0."),
            (4, "permission of any person to deal in the software"), (5, TEMPLATES[6][1].upper())]
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(make_docs(rows)).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["mit", "", "cc-by-nc", "", "bsd"]
    assert found[1][1] >= 0.6 and found[2][1] == 0 and found[5][1] == 1


def test_any_version_and_more_licences(make_docs):
    expected = {
        "Licensed under CC BY 3.0": "cc-by", "Licensed under CC BY 4.0": "cc-by", "Released under CC BY-SA 2.5.": "cc-by-sa",
        "Text: CC BY-NC-SA 3.0": "cc-by-nc-sa", "available under the CC BY-NC 3.0 licence": "cc-by-nc",
        "Photos under CC BY 2.0, texts under CC BY-ND 3.0": "cc-by,cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:": "zlib",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution": "epl",
        "She put the letter under the table and asked for permission to use the phone.": ""}
    found = {r.doc_id: r.labels for r in find_licenses(make_docs(list(enumerate(expected)))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_no_documents(make_docs):
    assert find_licenses(make_docs([])).count() == 0
