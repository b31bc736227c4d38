"""Licence notices in texts, found by diagonal voting.

Licence templates are cut into runs of ``GRAM_WORDS`` words.  Every run of a
document is hashed while its text is scanned; runs that are in some template
are joined to all their template positions in Spark.  A copied passage gives
hits with one difference between document and template position, its
diagonal, so votes are counted per document, template and diagonal, and
diagonals that lie close together (a few words were added or left out) are
merged.  A merged passage counts if it covers enough of the template and does
not lie inside a longer one ("under CC BY" in "under CC BY-SA"); of templates
found in the same words, the one covered best counts.

Besides, phrases that name a licence are reported wherever their words stand.

Defined cases: a null text has no words; documents without a notice have empty
labels, a score of 0 and no first or last word; repeated documents each get
their row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.decontamination import item_windows
from quire.llm.texts import LETTERS_DIGITS, slices, utf8, window_hashes, word_hashes, word_spans
from quire.session import materialize

GRAM_WORDS = 3
DRIFT = 4
COVERAGE = 0.6

#: Phrases that name a licence, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short statements and standard notices of common licences, with the label of each.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc", "licensed under a Creative Commons Attribution"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "under the ISC License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                  "means"),
    ("unlicense", "under the Unlicense"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("zlib", "under the zlib License"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License"),
    ("epl", "under the Eclipse Public License"),
]
TEMPLATES += [("cc-" + code.lower(), f"{before}CC {code}")
              for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
              for before in ("", "under ", "under a ", "under the ", "License: ") if before or code != "BY"]


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Every position of every template: template, label, size (its number of runs), at, gram."""
    rows = []
    for number, (label, text) in enumerate(templates):
        data = np.frombuffer(text.encode(), np.uint8)
        words = [data[a:b].tobytes().lower() for a, b in zip(*word_spans(data, np.array([0, len(data)]),
                                                                          LETTERS_DIGITS))]
        grams = [b" ".join(words[i:i + GRAM_WORDS]) for i in range(len(words) - GRAM_WORDS + 1)]
        rows += [(number, label, len(grams), at, bytearray(gram)) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template int, label string, size int, at bigint, gram binary")


def _scan(docs: DataFrame, hashes: np.ndarray, phrases: dict[str, str]) -> DataFrame:
    """doc_id, n_words, named (places of the phrases) and hits (runs known from templates)."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)
    keys = {}
    for phrase in phrases:
        words, offsets = word_hashes(pa.array([phrase]), LETTERS_DIGITS)
        keys[phrase.encode()] = (len(words), window_hashes(words, offsets, len(words))[0][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            words, offsets = word_hashes(texts, LETTERS_DIGITS)
            named: list[list] = [[] for _ in range(len(texts))]
            hits: list[list] = [[] for _ in range(len(texts))]
            found = [(GRAM_WORDS, None, np.flatnonzero(_among(_runs(words, GRAM_WORDS), shared.value)))]
            found += [(n, phrase, np.flatnonzero(_runs(words, n) == key)) for phrase, (n, key) in keys.items()]
            if any(len(at) for _, _, at in found):
                data, bounds = utf8(texts)
                starts, ends = word_spans(data, bounds, LETTERS_DIGITS)
                for n, phrase, at in found:
                    owner = np.searchsorted(offsets, at, side="right") - 1
                    whole = at + n <= offsets[owner + 1]
                    for i, doc in zip(at[whole].tolist(), owner[whole].tolist()):
                        gram = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i:i + n], ends[i:i + n])).lower()
                        place = {"at": i - int(offsets[doc]), "gram": gram}
                        if phrase is None:
                            hits[doc].append(place)
                        elif phrase == gram:
                            named[doc].append(place)
            kind = pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.binary())]))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(offsets), pa.int64()),
                                   "named": pa.array(named, kind), "hits": pa.array(hits, kind)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = "array<struct<at:bigint,gram:binary>>"
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_words bigint, named {places}, hits {places}"))


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, those that reach into the next text included."""
    return window_hashes(words, np.array([0, len(words)]), n)[0] if len(words) >= n else np.zeros(0, np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``, screened by its top bits."""
    screen = np.zeros(1 << 20, bool)
    screen[known >> np.uint64(44)] = True
    out = screen[values >> np.uint64(44)]
    at = np.flatnonzero(out)
    out[at] = np.isin(values[at], known)
    return out


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places where a phrase's words stand, ``first_word``
    and ``last_word`` are the first and last of them, ``base_labels`` their
    labels.  ``labels`` adds those of the templates found; ``score`` is 1 where
    a phrase stands, else the largest share of a template found.
    """
    spark = docs.sparkSession
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    grams = template_grams(spark, templates)
    items = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)], "item_id int, text string")
    hashes = np.unique(np.array([r.hash for r in item_windows(items, GRAM_WORDS).select("hash").collect()],
                                np.int64).view(np.uint64))
    scanned = materialize(_scan(docs, hashes, phrases), "licenses")

    votes = (scanned.filter(F.size("hits") > 0).select("doc_id", F.inline("hits"))
             .withColumnRenamed("at", "doc_at").join(F.broadcast(grams), "gram")
             .withColumn("diagonal", F.col("doc_at") - F.col("at"))
             .groupBy("doc_id", "template", "label", "size", "diagonal").agg(F.collect_set("at").alias("covered"),
                                                                         F.min("doc_at").alias("first"),
                                                                         F.max("doc_at").alias("last")))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    passages = (votes.withColumn("new", (F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT).cast("int"))
                .withColumn("passage", F.sum(F.coalesce("new", F.lit(0))).over(near))
                .groupBy("doc_id", "template", "label", "size", "passage")
                .agg((F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.col("size")).alias("share"),
                     F.min("first").alias("first"), F.max("last").alias("last"))
                .filter(F.col("share") >= COVERAGE)
                .groupBy("doc_id", "first", "last", "share").agg(F.collect_set("label").alias("labels")))
    before = (Window.partitionBy("doc_id").orderBy("first", F.desc("last"), F.desc("share"))
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (passages.withColumn("reached", F.max("last").over(before))
             .filter("reached IS NULL OR reached < last").groupBy("doc_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("labels"))).alias("more"), F.max("share").alias("share")))

    label = F.create_map(*[F.lit(x) for item in phrases.items() for x in item])
    named = F.array_sort(F.array_distinct(F.transform(
        "named", lambda p: F.element_at(label, p["gram"].cast("string")))))
    places = F.transform("named", lambda p: p["at"])
    none = F.array().cast("array<string>")
    return scanned.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
