"""License notices in texts, found by a positional index of rare words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from crashlens.llm.common import add_columns, hash_word, text_bytes, word_hashes, word_table

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices: label, words of the notice, phrase that must stand at its place in the notice.
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights", "waived all copyright"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]
#: Share of a notice's IDF weight that must stand at the right places.
LEAST_COVER = 0.6
#: How many of a notice's highest-IDF words are looked up.
RARE_WORDS = 4

# Words are runs of digits, letters and characters beyond ASCII.
_IN_WORD = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_IN_WORD[65:91] = True  # upper-case letters count as lower-case ones


def _hashes(phrase: str) -> np.ndarray:
    return np.array([hash_word(w.encode()) for w in phrase.split()], np.uint64)


class NoticeIndex:
    """For each rare word: the notices that hold it and its places there."""

    def __init__(self, notices: list[tuple[str, str, str]]):
        self.notices = []
        for label, text, key in notices:
            words, wanted = _hashes(text), _hashes(key)
            self.notices.append((label, words, int(_places(words, wanted)[0]), wanted))
        held = Counter(w for _, words, _, _ in self.notices for w in set(words.tolist()))
        self.idf = {w: math.log((1 + len(notices)) / n) for w, n in held.items()}
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words, _, _) in enumerate(self.notices):
            for w in sorted(set(words.tolist()), key=lambda w: (-self.idf[w], w))[:RARE_WORDS]:
                self.postings[w] += [(k, i) for i in np.flatnonzero(words == np.uint64(w)).tolist()]
        self.rare = np.array(sorted(self.postings), np.uint64)

    def match(self, words: np.ndarray, hits: np.ndarray) -> dict[str, float]:
        """Labels of the notices that stand in a text, with the best cover of each; ``hits`` are places of rare words."""
        found: dict[str, float] = {}
        starts = {(k, h - i) for h in hits.tolist() for k, i in self.postings[int(words[h])]}
        for k, start in starts:
            label, notice, key_at, key = self.notices[k]
            at = start + key_at
            if at < 0 or not np.array_equal(words[at : at + len(key)], key):
                continue
            low, high = max(0, -start), min(len(notice), len(words) - start)
            same = notice[low:high][words[start + low : start + high] == notice[low:high]]
            cover = sum(self.idf[w] for w in same.tolist()) / sum(self.idf[w] for w in notice.tolist())
            if cover >= LEAST_COVER:
                found[label] = max(found.get(label, 0.0), min(cover, 1.0))
        return found


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else np.empty(0, np.int64)
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the license phrases and notices of each text.

    n_words; n_base, first_word and last_word: number, smallest and largest word index of the places of
    :data:`PHRASES`; base_labels: their labels; labels: those and the labels of the notices
    found; score: 1 where a phrase stands, otherwise the best cover of a notice, or 0. Null and
    empty texts have no words, null places and empty labels; repeated rows are scanned alike.
    """
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]
    index = NoticeIndex(NOTICES)

    def compute(texts: pa.Array) -> list[pa.Array]:
        flat, offsets = text_bytes(texts)
        words, first = word_hashes(flat, offsets, _IN_WORD)
        text_of = lambda at: np.searchsorted(first, at, "right") - 1
        places, labels = defaultdict(list), defaultdict(set)
        for label, phrase in phrases:
            at = _places(words, phrase)
            at = at[text_of(at) == text_of(at + len(phrase) - 1)]
            for i, t in zip(at.tolist(), text_of(at).tolist(), strict=True):
                places[t].append(i - int(first[t]))
                labels[t].add(label)
        slot = np.minimum(np.searchsorted(index.rare, words), len(index.rare) - 1)
        hits = np.flatnonzero(index.rare[slot] == words)
        notices: dict[int, dict[str, float]] = {}
        owners, begin = np.unique(text_of(hits), return_index=True)
        for t, own in zip(owners.tolist(), np.split(hits, begin[1:]), strict=bool(len(hits))):
            notices[t] = index.match(words[first[t] : first[t + 1]], own - first[t])
        rows = range(len(texts))
        joined = lambda names: ",".join(sorted(names))
        return [
            pa.array(np.diff(first), pa.int64()),
            pa.array([len(places.get(t, ())) for t in rows], pa.int64()),
            pa.array([min(places[t]) if t in places else None for t in rows], pa.int64()),
            pa.array([max(places[t]) if t in places else None for t in rows], pa.int64()),
            pa.array([joined(labels.get(t, ())) for t in rows], pa.string()),
            pa.array([joined({*labels.get(t, ()), *notices.get(t, ())}) for t in rows], pa.string()),
            pa.array([1.0 if t in places else max(notices.get(t, {}).values(), default=0.0) for t in rows], pa.float64()),
        ]

    longs = [StructField(n, LongType()) for n in ("n_words", "n_base", "first_word", "last_word")]
    fields = [*longs, StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType())]
    return add_columns(docs, fields, compute, text, keep)
