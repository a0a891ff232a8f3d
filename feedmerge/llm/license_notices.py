"""Licence notices in documents, found through a positional index of their rarest words.

Every notice is a short stretch of words.  It is posted in the index under its rarest words,
by document frequency over the whole corpus, each with its place in the notice.  A document
looks up its words that have postings; every hit says where the notice would have to start,
and only a start on which enough of the rare words agree is compared in full.  A notice that
tolerates ``m`` changed words is posted under ``m + 2``, so at least two of them agree wherever
it stands, and none is missed.  In the end the notice's key phrase must stand in its place,
word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.word_arrays import letters_and_digits, split_words
from feedmerge.sinks.shipping import ship_packages


@dataclass(frozen=True)
class Notice:
    """Lower-case words of letters and digits; ``key`` is the part that may not change, by default all."""

    label: str
    text: str
    key: str | None = None


#: Wordings of well-known licences, as their authors ask to quote them.
NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("creative-commons", "creative commons attribution"),
    Notice("mit", "under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", key="permission is hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version 2 0", key="apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", key="source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", key="with or without fee"),
    Notice("mpl", "subject to the terms of the mozilla public license", key="mozilla public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("gfdl", "gnu free documentation license"),
    Notice("epl", "eclipse public license"),
    Notice("boost", "boost software license version 1 0", key="boost software license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", key="free and unencumbered software"),
    Notice("no-reproduction", "no part of this publication may be reproduced stored in a retrieval system or transmitted",
           key="may be reproduced"),
)


class _Index:
    """Notices as word numbers, and the postings of their rare words."""

    def __init__(self, notices: tuple[Notice, ...], frequency: dict[str, int], tolerance: float):
        self.vocabulary = pa.array(_vocabulary(notices))
        number = {w: i for i, w in enumerate(self.vocabulary.to_pylist())}
        self.labels = [n.label for n in notices]
        self.words, self.fixed, self.needed, postings = [], [], [], []
        for i, notice in enumerate(notices):
            words, key = notice.text.split(), (notice.key or notice.text).split()
            at = next(s for s in range(len(words)) if words[s:s + len(key)] == key)
            changed = int(tolerance * len(words)) if notice.key else 0
            rare = sorted(range(len(words)), key=lambda p: (frequency.get(words[p], 0), words[p], p))[:changed + 2]
            self.words.append(np.array([number[w] for w in words]))
            self.fixed.append(slice(at, at + len(key)))
            self.needed.append(len(rare) - changed)
            postings += [(number[words[p]], i, p) for p in rare]
        word, self.notice, self.place = np.array(sorted(postings)).T
        self.first = np.searchsorted(word, np.arange(len(number) + 1))
        self.tolerance = tolerance

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sorted rows ``(place in codes, notice, its words that stand there)``; -1 is any other word."""
        hits = np.flatnonzero(codes >= 0)
        count = (self.first[1:] - self.first[:-1])[codes[hits]]
        hits, count = hits[count > 0], count[count > 0]
        posting = np.repeat(self.first[codes[hits]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        starts = np.repeat(hits, count) - self.place[posting]
        agreed, votes = np.unique(starts * len(self.words) + self.notice[posting], return_counts=True)
        starts, notice = np.divmod(agreed, len(self.words))
        end = bounds[np.searchsorted(bounds, starts, "right").clip(0, len(bounds) - 1)]
        found = []
        for i in np.unique(notice):
            words = self.words[i]
            here = starts[(notice == i) & (votes >= self.needed[i]) & (starts >= 0) & (starts + len(words) <= end)]
            equal = codes[here[:, None] + np.arange(len(words))] == words
            same = equal.sum(axis=1)
            right = equal[:, self.fixed[i]].all(axis=1) & (same >= len(words) - int(self.tolerance * len(words)))
            found.append(np.stack([here, np.full(len(here), i), same], axis=1)[right])
        rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
        return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _vocabulary(notices: tuple[Notice, ...]) -> list[str]:
    return sorted({w for n in notices for w in n.text.split()})


def _codes(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(letters_and_digits(texts))
    return pc.fill_null(pc.index_in(words, value_set=vocabulary.cast(words.type)), -1).to_numpy(zero_copy_only=False), bounds


def word_frequencies(docs: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary stands; counts every text."""
    ship_packages(docs.sparkSession, "feedmerge")

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        codes, bounds = _codes(texts, pa.array(vocabulary))
        known = np.flatnonzero(codes >= 0)
        text = np.searchsorted(bounds, known, "right") - 1
        text, word = np.divmod(np.unique(text * len(vocabulary) + codes[known]), len(vocabulary))
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), word.astype(np.int32))

    counts = docs.select(F.explode(present(text_col)).alias("word")).groupBy("word").count().collect()
    return {vocabulary[r["word"]]: r["count"] for r in counts}


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = NOTICES, tolerance: float = 0.2) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, an array of ``(label, start, score)`` for every notice found.

    Words are runs of letters, digits and characters beyond ASCII, compared without case of A-Z and
    numbered from 0.  A notice with a key phrase may differ in up to ``tolerance`` of its other words;
    ``score`` is the share that agrees.  Notices may overlap, and each place counts.  A NULL, empty or
    blank text has no words and no licences.  Rows stay as they are, repeated ones and NULL ids
    included; columns of these two names are replaced.  Nothing but word counts moves between tasks.
    """
    index = _Index(notices, word_frequencies(docs, text_col, _vocabulary(notices)), tolerance)

    @F.arrow_udf("n_words bigint, licenses array<struct<label string, start bigint, score double>>")
    def scan(texts: pa.Array) -> pa.Array:
        codes, bounds = _codes(texts, index.vocabulary)
        start, notice, same = index.find(codes, bounds).T
        text = np.searchsorted(bounds, start, "right") - 1
        found = pa.StructArray.from_arrays([
            pa.array([index.labels[i] for i in notice], pa.string()), pa.array(start - bounds[text]),
            pa.array(same / np.array([len(w) for w in index.words])[notice]),
        ], ["label", "start", "score"])
        lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), found)
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), lists], ["n_words", "licenses"])

    names = [c for c in docs.columns if c not in ("n_words", "licenses")]
    return docs.withColumn("_found", scan(text_col)).select(*names, "_found.n_words", "_found.licenses")
