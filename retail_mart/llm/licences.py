"""Licence notices found through a positional index of rare words.

The templates below are indexed by their rarest words, with each word's place
in the template. Rarity is measured over the corpus being scanned. A document
looks up the indexed words it holds; where several of them stand at the same
distances as in a template, the template's key phrase is checked there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.tasks import as_bytes, map_texts, read_documents, text_slices
from retail_mart.session import ship_package

# Phrases that name a licence wherever they stand, with their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, notice as the licences or their authors word it, key phrase that must be there)
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by", "licensed under cc by 3 0", "cc by 3"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by", "creative commons attribution 3 0 unported license", "creative commons attribution 3"),
    ("bsd", "bsd 3 clause license", "bsd 3 clause"),
    ("bsd", "bsd 2 clause license", "bsd 2 clause"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
NOTICES = [(label, text.encode().split(), f" {key} ".encode()) for label, text, key in TEMPLATES]
VOCABULARY = frozenset(w for _, words, _ in NOTICES for w in words)
RARE_WORDS = 4  # indexed per template

# ASCII letters in lower case, digits and everything beyond ASCII stay; the rest separates words.
FOLD = bytes(c if c >= 0x80 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))


def licence_words(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of the templates' words over all documents.
    Tasks count on their own and send one row per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in text_slices(batches):
            for text in as_bytes(part["text"]):
                seen.update(VOCABULARY.intersection(text.translate(FOLD).split()))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    ship_package(docs.sparkSession)
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    found = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()
    df = {r["word"].encode(): r["n"] for r in found}  # at most the templates' own words
    return {w: -math.log(df.get(w, 0) + 1) for w in VOCABULARY}


def build_index(idf: dict[bytes, float]) -> dict[bytes, list[tuple[int, int]]]:
    """Rare word -> (template, place in it)."""
    index: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for t, (_, words, _) in enumerate(NOTICES):
        for w in sorted(set(words), key=lambda w: (-idf[w], w))[:RARE_WORDS]:
            for place, own in enumerate(words):
                if own == w:
                    index[w].append((t, place))
    return dict(index)


def find_notices(words: list[bytes], index: dict[bytes, list[tuple[int, int]]]) -> dict[str, float]:
    """Label -> share of the template's words found in place, for templates
    whose rare words align and whose key phrase stands there."""
    votes: dict[tuple[int, int], int] = Counter()
    for i, w in enumerate(words):
        if w in index:
            for t, place in index[w]:
                votes[t, i - place] += 1
    out: dict[str, float] = {}
    for (t, start), n in votes.items():
        label, own, key = NOTICES[t]
        if n < 2:
            continue
        here = words[max(0, start):start + len(own)]
        if key in b" " + b" ".join(here) + b" ":
            aligned = sum(0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(own))
            out[label] = max(out.get(label, 0.0), aligned / len(own))
    return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the plain
    :data:`PHRASES`), ``first_word`` and ``last_word`` (their first and last
    start, null without any), ``base_labels`` and ``labels`` (sorted, joined by
    commas; empty without any) and ``score``: 1 for a plain phrase, else the
    best template's share of words in place, 0 without any. Null and empty
    texts have no words. Other columns are ignored.
    """
    index = build_index(licence_words(docs))
    phrases = [(f" {p} ".encode(), label) for p, label in PHRASES.items()]

    def measure(texts: list[bytes]) -> dict[str, list]:
        rows = []
        for words in (t.translate(FOLD).split() for t in texts):
            line = b" " + b" ".join(words) + b" "
            places, base = [], set()
            if b" license " in line:
                for phrase, label in phrases:
                    at, before, word = line.find(phrase), 0, 0
                    while at >= 0:
                        word += line.count(b" ", before, at)
                        before = at
                        places.append(word)
                        base.add(label)
                        at = line.find(phrase, at + 1)
            found = find_notices(words, index)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | found.keys())),
                         1.0 if base else max(found.values(), default=0.0)))
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return dict(zip(names, zip(*rows)))

    return map_texts(docs, measure, "n_words long, n_base long, first_word long, last_word long, "
                                    "base_labels string, labels string, score double")


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_documents(spark, folder))
