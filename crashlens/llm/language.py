"""Language identification with a small convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from crashlens.llm.common import add_columns, text_bytes

#: Bytes of text that the network sees at a time; longer texts are read window by window.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Bound on the labelled texts per language that training uses, and on the windows of each.
SAMPLE_TEXTS = 400
SAMPLE_WINDOWS = 6
UNKNOWN = "und"

_BLOCK = 128  # windows computed together


@dataclass
class ByteNetwork:
    """``tables[w][j][b]`` holds what byte b at place j adds to each filter of width w."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest value of each filter in each window, and where it lies."""
        values, places = [], []
        for table in self.tables:
            width = len(table)
            out = table[0].take(windows[:, : WINDOW - width + 1], axis=0)
            for j in range(1, width):
                out += table[j].take(windows[:, j : WINDOW - width + 1 + j], axis=0)
            values.append(out.max(axis=1))
            places.append(out)
        return np.maximum(np.concatenate(values, axis=1) + self.bias, 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.features(windows)[0] @ self.dense + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _windows(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of all texts start, and the text of each. A text without bytes has none."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[text] + within * WINDOW, text


def _bytes_at(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows as rows, filled up with zero bytes after the text's end."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, flat[np.minimum(at, len(flat) - 1)], 0)


def train_network(texts: list[str | bytes], labels: list[str], steps: int = 600, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts in ``steps`` batches of 64 windows, with the Adam optimizer."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    n = len(WIDTHS) * FILTERS
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n, np.float32),
        rng.normal(0, 0.2, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return net
    flat, offsets = text_bytes(pa.array([t.encode() if isinstance(t, str) else t for t in texts], pa.binary()))
    starts, owner = _windows(flat, offsets)
    order = rng.permutation(len(starts))
    _, rank = np.unique(owner[order], return_inverse=True)
    by_text = np.argsort(rank, kind="stable")
    within = np.arange(len(order)) - np.searchsorted(rank[by_text], rank[by_text])
    chosen = order[by_text[within < SAMPLE_WINDOWS]]
    windows = _bytes_at(flat, starts[chosen], offsets[owner[chosen] + 1])
    truth = np.array([languages.index(x) for x in labels])[owner[chosen]]
    parameters = [*net.tables, net.bias, net.dense, net.offset]
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    while step < steps:
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            x, y = windows[batch], truth[batch]
            hidden, maps = net.features(x)
            wrong = _softmax(hidden @ net.dense + net.offset)
            wrong[np.arange(len(y)), y] -= 1
            wrong /= len(y)
            back = (wrong @ net.dense.T) * (hidden > 0)
            slopes = []
            for k, (table, out) in enumerate(zip(net.tables, maps, strict=True)):
                slope, best, part = np.zeros_like(table), out.argmax(axis=1), back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(slope[j], (np.take_along_axis(x, best + j, axis=1), np.arange(FILTERS)), part)
                slopes.append(slope)
            step += 1
            for p, m, s, g in zip(parameters, means, squares, [*slopes, back.sum(0), hidden.T @ wrong, wrong.sum(0)], strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def learn_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Train on windows of about ``sample_texts`` texts of each language of (text, lang); None without any.

    Texts are drawn by their hash, and SAMPLE_WINDOWS windows of each from anywhere in the text, so the same rows always
    train the same network. Only windows reach the driver, from at most twice as many texts as asked for.
    """
    rows = labelled.where("text is not null and lang is not null and length(text) > 0").select("text", "lang")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.3 * sample_texts / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    data, last = F.col("text").cast("binary"), F.greatest(F.octet_length("text") - (WINDOW - 1), F.lit(1))
    windows = [F.substring(data, F.pmod(F.xxhash64("text", F.lit(k)), last).cast("int") + 1, F.lit(WINDOW)) for k in range(SAMPLE_WINDOWS)]
    sampled = drawn.select("lang", F.array_distinct(F.array(*windows)).alias("windows")).distinct()
    chosen = sampled.orderBy(F.hash("windows"), "lang", "windows").limit(2 * sample_texts * len(counts)).collect()
    pairs = [(bytes(w), row["lang"]) for row in chosen for w in row["windows"]]
    return train_network(*map(list, zip(*pairs, strict=True)))


def identify_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the network's probability averaged over all windows of the text.

    A text that is null, empty or without any letter gets ``und`` and score 0, as does every
    text where there was nothing to learn from. Equal texts get equal answers.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        if network is None:
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))]
        flat, offsets = text_bytes(texts)
        starts, owner = _windows(flat, offsets)
        total = np.zeros((len(texts), len(network.languages)))
        for i in range(0, len(starts), _BLOCK):
            s, o = starts[i : i + _BLOCK], owner[i : i + _BLOCK]
            length = np.minimum(offsets[o + 1] - s, WINDOW)
            np.add.at(total, o, network.probabilities(_bytes_at(flat, s, offsets[o + 1])) * length[:, None])
        best, letters = total.argmax(axis=1), pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        score = total[np.arange(len(best)), best] / np.maximum(total.sum(axis=1), 1)
        return [
            pa.array([network.languages[b] if k else UNKNOWN for b, k in zip(best, letters, strict=True)]),
            pa.array(np.where(letters, np.clip(score, 0, 1), 0.0)),
        ]

    return add_columns(docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute, text, keep)
