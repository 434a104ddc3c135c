"""Finding licences in texts by a positional index of their rarest words.

Licence templates are indexed by their rarest words, as counted over all documents, with the places
of each word. All of them are looked up in each text, so licences quoted side by side do not crowd each
other out; places in the text minus places in a template agree where the template stands. An alignment that
enough rare words support counts once the template's mandatory phrase is found in it, and scores by
the share of the template's words that stand in their places. Licences named by a plain phrase are
always reported.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table

#: Phrases that name a licence, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening words of public licence notices: label, mandatory phrase, text.
TEMPLATES = [
    ("gpl", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
     "as published by the free software foundation"),
    ("apache", "apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("mit", "free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
     "files the software to deal in the software without restriction"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("bsd", "redistribution and use",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
     "conditions are met"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
     "with this file you can obtain one"),
]
RARE_WORDS = 8
MIN_SCORE = 0.6

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def document_frequency(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the templates stands; key '' has the number of documents."""
    vocabulary = frozenset(w.encode() for _, _, text in TEMPLATES for w in text.split())

    def counted(batches):
        import pyarrow as pa

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(words_of(text)))
                seen[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}  # at most one row per word of the templates


class TemplateIndex:
    """Postings ``word -> [(template, place)]`` of each template's rarest words, and the words' weights."""

    def __init__(self, frequency: dict[str, int]):
        total = frequency.get("", 0) + 1
        self.texts = [text.encode().split() for _, _, text in TEMPLATES]
        self.weight = {w: math.log(total / (frequency.get(w.decode(), 0) + 0.5)) for text in self.texts for w in text}
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.needed = []
        for t, text in enumerate(self.texts):
            rare = set(sorted(set(text), key=lambda w: (-self.weight[w], w))[:RARE_WORDS])
            self.needed.append(len(rare) // 2)
            for place, w in enumerate(text):
                if w in rare:
                    self.postings.setdefault(w, []).append((t, place))

    def scan(self, words: list[bytes]) -> dict[str, float]:
        """Best score of each licence whose template is aligned and verified in a text."""
        votes = Counter((t, i - place) for i, w in enumerate(words) if w in self.postings for t, place in self.postings[w])
        found: dict[str, float] = {}
        for (t, shift), n in votes.items():
            if n >= self.needed[t]:
                label, phrase, _ = TEMPLATES[t]
                text, there = self.texts[t], words[max(0, shift):max(0, shift + len(self.texts[t]))]
                score = sum(0 <= shift + p < len(words) and words[shift + p] == w for p, w in enumerate(text)) / len(text)
                if score >= MIN_SCORE and b" %b " % phrase.encode() in b" %b " % b" ".join(there):
                    found[label] = max(score, found.get(label, 0.0))
        return found


def phrase_places(words: list[bytes]) -> dict[str, list[int]]:
    """Where the words of each naming phrase stand one after the other, by label."""
    joined = b" %b " % b" ".join(words)
    places: dict[str, list[int]] = {}
    for phrase, label in PHRASES.items():
        wanted = b" %b " % phrase.encode()
        at, seen, word = joined.find(wanted), 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            seen = at
            places.setdefault(label, []).append(word)
            at = joined.find(wanted, at + 1)
    return places


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of each document: naming phrases with their places, labels and the best score.

    A null text has no words. Texts that name a licence score 1. No documents give no rows; other
    columns than ``doc_id`` and ``text`` are ignored.
    """
    index = TemplateIndex(document_frequency(docs))
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double")

    def scanned(batches):
        import pyarrow as pa

        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                named, aligned = phrase_places(words), index.scan(words)
                places = [p for each in named.values() for p in each]
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(named)),
                             ",".join(sorted({*named, *aligned})), 1.0 if named else max(aligned.values(), default=0.0)))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             names=[f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def licences_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document of ``documents``."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
