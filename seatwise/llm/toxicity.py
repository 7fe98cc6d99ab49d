"""Toxicity scores from a recurrent network over word and character inputs.

A word's inputs say how much more often toxic documents hold the word, its
parts of four and five bytes, and its beginning, as counted in a sample of
labelled documents. A bidirectional gated recurrent network with attention
pooling reads windows of words that overlap by half, over whole texts. A
document's score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import LOWER, text_slices, word_bounds, word_hashes
from seatwise.llm.recurrent import Adam, AttentiveNetwork

SLOTS = 16
WINDOW = 32
STEP = 16
SLICE = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NAMES = ("word", "part of 4", "part of 5", "beginning")


class Texts:
    """The words of some texts, with the slots of their inputs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        self.starts, ends, self.first = word_bounds(data, offsets)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
        four = padded[:-7] | padded[1:-6] << np.uint64(8) | padded[2:-5] << np.uint64(16) | padded[3:-4] << np.uint64(24)
        n = len(data)
        cut = np.zeros(n + 8, bool)  # where a part would leave its word
        for i in range(1, 4):
            cut[ends - i] = True
        parts = {4: self._slot(four[:n]), 5: self._slot(four[:n] | padded[4:n + 4] << np.uint64(32))}
        inside = np.zeros(n, bool)
        if n:
            edge = np.zeros(n + 1, np.int8)
            edge[self.starts] += 1
            np.subtract.at(edge, ends, 1)
            inside = np.cumsum(edge[:n], dtype=np.int8) > 0
        self.parts = {4: (parts[4], inside & ~cut[:n])}
        cut[ends - 4] = True
        self.parts[5] = (parts[5], inside & ~cut[:n])
        self.words = (word_hashes(data, self.starts, ends) >> np.uint64(64 - SLOTS)).astype(np.int64)
        self.begins = parts[4][self.starts].astype(np.int64) if n else self.starts
        self.long = ends - self.starts >= 4

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return ((values * _FACTOR) >> np.uint64(64 - SLOTS)).astype(np.uint16)

    def inputs(self, tables: np.ndarray) -> np.ndarray:
        """Each word's vector: its entry in each table, the highest one for its parts."""
        out = np.zeros((len(self.starts) + 1, len(_NAMES)), np.float32)
        if len(self.starts):
            out[:-1, 0] = tables[0][self.words]
            for i, size in ((1, 4), (2, 5)):
                slots, good = self.parts[size]
                out[:-1, i] = np.maximum.reduceat(np.where(good, tables[i][slots], 0), self.starts)
            out[:-1, 3] = np.where(self.long, tables[3][self.begins], 0)
        return out

    def present(self) -> list[np.ndarray]:
        """For each table, the (text, slot) pairs that occur."""
        of_word = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        found = [(of_word, self.words)]
        for size in (4, 5):
            slots, good = self.parts[size]
            at = np.flatnonzero(good)
            found.append((of_word[np.searchsorted(self.starts, at, "right") - 1], slots[at]))
        found.append((of_word[self.long], self.begins[self.long]))
        return [np.unique(text << SLOTS | slot.astype(np.int64)) for text, slot in found]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of each window (the last row of ``inputs`` fills short ones), and each text's first window."""
        counts = np.diff(self.first)
        each = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
        first = np.concatenate([[0], np.cumsum(each)])
        text = np.repeat(np.arange(len(counts)), each)
        at = (self.first[text] + STEP * (np.arange(first[-1]) - first[text]))[:, None] + np.arange(WINDOW)
        return np.where(at < self.first[text + 1][:, None], at, len(self.starts)), first[:-1]


def _tables(texts: Iterable[Texts], labels: np.ndarray, shrink: float = 10.0) -> np.ndarray:
    """Log odds of each slot in toxic against other documents, drawn towards 0 where it is rare."""
    counts, at = np.zeros((2, len(_NAMES), 1 << SLOTS)), 0
    for part in texts:
        own = labels[at:at + len(part.first) - 1]
        for i, found in enumerate(part.present()):
            for label in (0, 1):
                counts[label, i] += np.bincount(found[own[found >> SLOTS] == label] & ((1 << SLOTS) - 1), minlength=1 << SLOTS)
        at += len(own)
    share = labels.mean()
    return np.log((counts[1] + shrink * share) / share / ((counts[0] + shrink * (1 - share)) / (1 - share))).astype(np.float32)


class ToxicityModel:
    """Inputs and network, learnt from labelled texts in the driver's memory."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, hidden: int = 6, epochs: int = 10, seed: int = 5):
        self.network, self.prior = None, float(labels.mean()) if len(labels) else 0.0
        if len(set(labels.tolist())) < 2:
            return
        # The network learns from texts whose labels its inputs haven't seen.
        half = np.arange(len(labels)) % 2 == 0
        halves = [texts.filter(pa.array(half)), texts.filter(pa.array(~half))]
        read = lambda *parts: chain.from_iterable((Texts(data, offsets) for _, _, data, offsets in text_slices(p, SLICE)) for p in parts)
        seen, unseen = halves[:1], halves[1:]
        if len(set(labels[half].tolist())) < 2 or len(set(labels[~half].tolist())) < 2:
            seen, unseen, half = halves, halves, None
        order = np.concatenate([labels[::2], labels[1::2]])
        tables = _tables(read(*seen), order if half is None else labels[half])
        words, windows, firsts, base, count = [], [], [], 0, 0
        for part in read(*unseen):
            inputs, (rows, first) = part.inputs(tables), part.windows()
            words.append(inputs)
            windows.append(rows + base)
            firsts.append(first + count)
            base, count = base + len(inputs), count + len(rows)
        words, windows, first = np.concatenate(words), np.concatenate(windows), np.concatenate(firsts)
        label = (order if half is None else labels[~half]).astype(np.float32)
        self.network = AttentiveNetwork(words.shape[1], hidden, seed)
        adam, random, size = Adam(self.network.weights, 0.02), np.random.default_rng(seed), np.diff(np.append(first, count))
        worst = np.maximum.reduceat(words.max(axis=1)[windows].max(axis=1), first)
        score = words.max(axis=1)[windows].max(axis=1)
        for _ in range(epochs):
            # Of each document its worst window so far, and of clean ones any other, too.
            worst = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, first), size))
            text = np.repeat(np.arange(len(first)), size)[worst]
            worst = worst[np.unique(text, return_index=True)[1]]
            clean = np.flatnonzero(label == 0)
            chosen = np.concatenate([worst, first[clean] + random.integers(0, size[clean])])
            target = np.concatenate([label, np.zeros(len(clean), np.float32)])
            for _ in range(max(1, 40 * 128 // len(chosen))):
                for batch in np.array_split(random.permutation(len(chosen)), max(1, len(chosen) // 128)):
                    adam.step(self.network.gradients(words, windows[chosen[batch]], target[batch]))
            score = self._scores(words, windows)
        self.tables = _tables(read(*halves), order)

    def _scores(self, words: np.ndarray, windows: np.ndarray) -> np.ndarray:
        gates = self.network.project(words)
        return np.concatenate([self.network.logits(gates, windows[i:i + 4096]) for i in range(0, len(windows), 4096)])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's chance of being toxic."""
        if self.network is None:
            return np.full(len(offsets) - 1, self.prior)
        texts = Texts(data, offsets)
        windows, first = texts.windows()
        worst = np.maximum.reduceat(self._scores(texts.inputs(self.tables), windows), first)
        return 1 / (1 + np.exp(-np.clip(worst.astype(np.float64), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, most: int = 1500) -> ToxicityModel:
    """Learn from at most ``most`` toxic and as many other labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").toArrow()
    sample = sample.take(pa.array(np.lexsort((sample["doc_id"].to_numpy(), sample["toxic"].to_numpy()))))
    return ToxicityModel(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each document, over its whole text.

    Only ``text`` decides the score; a null text is scored like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(shared.value.score(data, offsets), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
