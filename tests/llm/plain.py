"""Brute-force versions of the corpus operators over lists of (doc_id, text), for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def near_groups(docs: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    """doc_id -> (number of shingles, smallest doc_id reachable)."""
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
            common = len(x & y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                a, b = sorted((find(a), find(b)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def without_repeats(docs: list[tuple[int, str | None]], length: int = 100) -> dict[int, tuple[int, int, int, str]]:
    """doc_id -> (bytes, removed bytes, removed runs, SHA-256 of the rest)."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            string = data[p : p + length]
            if string in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def base_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, kinds numbered as they are listed."""
    text, found = text or "", []
    assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(found)


def license_phrases(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    """Words, places of phrases, smallest and largest place, labels."""
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, words in windows of three that come twice."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def aligned_tokens(texts: list[str | None], byte_level, pieces, byte_of: dict[str, int]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, from whole texts and all pairs of tokens."""
    documents, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in (pieces.encode(text) if text else []) for p in [pieces.id_to_piece(i)]]
        if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + (text or "")).encode()}:
            a = b = []
        spans = []
        for side in (a, b):
            end, spans = 0, [*spans, []]
            for i, t in side:
                spans[-1].append((i, end, end + len(t)))
                end += len(t)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        ids = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        documents.append((len(a), len(b), len(cuts), links, ";".join("|".join(g) for g in ids)))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), text) for a, b, g, links, text in documents]
