"""Quality classifier by co-training of two views.

One classifier sees what a text says (its letters, words and repeats), the
other sees the page around it (source, language, length and layout). In each
round, either one labels, among all documents without a given label, those it is
sure of for the other. Both are calibrated on labels they haven't seen, and their
evidence is added up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import materialize, text_slices, word_bounds, word_hashes

CONTENT, PAGE = 12, 5
VIEWS = slice(0, CONTENT), slice(CONTENT, CONTENT + PAGE)
GROUPS = 64
BINS = 12


def _share(flags: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / np.maximum(of, 1)


def measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's content measures, and those of its page layout."""
    size = np.diff(offsets)
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    lower, high = (data >= 97) & (data <= 122), data >= 128
    line = data == 10
    sign = ~(upper | digit | lower | high | (data == 32) | line)
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    run = np.diff(np.append(np.flatnonzero(new), len(words)))
    most = np.zeros(len(count))
    np.maximum.at(most, text[new], run)
    ending = sign[ends - 1] if len(ends) else same
    double = ending & (sign[np.maximum(ends - 2, 0)] if len(ends) else same)
    content = np.stack([
        _share(upper, offsets, size), _share(digit, offsets, size), _share(sign, offsets, size), _share(high, offsets, size),
        _share(same, first, count), _share(new, first, count) * np.sqrt(np.maximum(count, 1)), _share(new, first, count), most / np.maximum(count, 1),
        _share(ending, first, count), _share(double, first, count), _share((ends - starts).astype(float), first, count),
        _share(ends - starts == 1, first, count)], axis=1)
    lines = np.diff(np.concatenate([[0], np.cumsum(line)])[offsets]) + 1
    return content, np.stack([np.log1p(size), np.log1p(lines), np.log1p(size / lines)], axis=1)


class View:
    """A logistic model over binned measures and groups."""

    def __init__(self, measured: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in measured.T]
        self.weights, self.base, self.scale, self.shift = np.zeros((measured.shape[1], GROUPS)), 0.0, 1.0, 0.0

    def bins(self, measured: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, measured.T)], axis=1)

    def raw(self, bins: np.ndarray) -> np.ndarray:
        return self.base + self.weights[np.arange(bins.shape[1]), bins].sum(axis=1)

    def fit(self, bins: np.ndarray, labels: np.ndarray, taught: np.ndarray, steps: int = 300) -> None:
        """Fit to labelled rows, starting from what the other view taught.

        ``taught`` counts, by measure, bin and label, the documents that the
        other view is sure of. Their evidence, scaled to suit the labelled rows,
        is what the weights are drawn to, so it decides where labels are few.
        """
        totals = taught.sum(axis=1, keepdims=True)
        shares = np.log((taught + 1) / (totals + GROUPS))
        self.weights = (shares[..., 1] - shares[..., 0]) * (totals.min(axis=2) > 0)
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if self.weights.any():
            self.calibrate(bins, labels)
            self.weights, self.base = self.weights * self.scale, self.base * self.scale + self.shift
        drawn_to = self.weights.copy()
        rate = 2.0 / bins.shape[1]
        often = np.stack([np.bincount(b, minlength=GROUPS) for b in bins.T]) + 5.0
        for _ in range(steps):
            error = labels - 1 / (1 + np.exp(-self.raw(bins)))
            for i, b in enumerate(bins.T):
                self.weights[i] += rate * 4 * (np.bincount(b, error, GROUPS) - 0.25 * (self.weights[i] - drawn_to[i])) / often[i]

    def calibrate(self, bins: np.ndarray, labels: np.ndarray) -> None:
        """Fit scale and shift so that the scores are log odds."""
        raw, self.scale, self.shift = self.raw(bins), 1.0, 0.0
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30)))
            w, x = p * (1 - p) + 1e-6, np.stack([raw, np.ones_like(raw)])
            step = np.linalg.solve((x * w) @ x.T + np.diag([1.0, 1e-3]), x @ (labels - p) - np.array([self.scale - 1, 0]))
            self.scale, self.shift = self.scale + np.clip(step[0], -1, 1), self.shift + np.clip(step[1], -2, 2)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return np.clip(self.scale * self.raw(bins) + self.shift, -12, 12)


class QualityModel:
    """Two views that teach each other, and their sum.

    ``labels`` is 1 (good) or 0 (bad). Without both labels every document counts
    as good.
    """

    def __init__(self, content: np.ndarray, page: np.ndarray, labels: np.ndarray):
        order = np.random.default_rng(0).permutation(len(labels))
        self.test, self.train = order[::4], np.setdiff1d(order, order[::4])
        self.views: tuple[View, View] | None = None
        if len(set(labels[self.train].tolist())) == len(set(labels[self.test].tolist())) == 2:
            self.views = View(content), View(page)
            share = labels[self.test].mean()
            self.prior = float(np.log(share / (1 - share)))

    def bins(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """The bins of all measures, those of the content first."""
        return np.concatenate([view.bins(m) for view, m in zip(self.views, (content, page))], axis=1).astype(np.uint8)

    def fit(self, bins: np.ndarray, labels: np.ndarray, taught: np.ndarray) -> None:
        """Fit both views to three quarters of the labelled rows, and calibrate them on the others."""
        for view, columns in zip(self.views, VIEWS):
            view.fit(bins[self.train, columns], labels[self.train], taught[columns])
            view.calibrate(bins[self.test, columns], labels[self.test])

    def teach(self, bins: np.ndarray, sure: float) -> np.ndarray:
        """How often each bin goes with each label that the other view is sure of: by measure, bin and label."""
        odds = [view.log_odds(bins[:, columns]) for view, columns in zip(self.views, VIEWS)]
        counts = np.zeros((CONTENT + PAGE, GROUPS, 2), np.int64)
        for columns, other in zip(VIEWS, reversed(odds)):
            for label, rows in enumerate((other < -sure, other > sure)):
                counts[columns, :, label] = [np.bincount(column, minlength=GROUPS) for column in bins[rows, columns].T]
        return counts

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """For each document the chance of being good by content, by page and by both."""
        if self.views is None:
            return np.ones((len(content), 3))
        text, around = (view.log_odds(view.bins(m)) for view, m in zip(self.views, (content, page)))
        return 1 / (1 + np.exp(-np.stack([text, around, text + around - self.prior], axis=1)))


def _measured(batch: pa.RecordBatch):
    """Row range, content and page measures for slices of doc_id, text, source and lang."""
    for lo, hi, data, offsets in text_slices(batch.column(1)):
        content, layout = measures(data, offsets)
        group = lambda column: [zlib.crc32((v or "").encode()) % GROUPS for v in batch.column(column)[lo:hi].to_pylist()]
        yield lo, hi, content, np.concatenate([layout, np.array([group(2), group(3)], float).T.reshape(-1, 2)], axis=1)


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")))


def train(docs: DataFrame, labels: DataFrame, labelled: int = 6000, rounds: int = 5, sure: float = 3.0) -> QualityModel:
    """Learn from at most ``labelled`` labelled documents, chosen by a hash of their id, and from all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other rows are left
    out). After each round but the last, both views label every other document
    whose log odds they put beyond ``sure``. The labels come back as counts by
    measure and bin, a table of fixed size.
    """
    def measure(batches):
        for batch in batches:
            for lo, hi, content, page in _measured(batch):
                rows = np.concatenate([content, page], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(4).slice(lo, hi - lo), pa.array(list(rows), pa.list_(pa.float64()))],
                                                 ["doc_id", "quality", "measures"])

    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    rows = _columns(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(measure, "doc_id long, quality int, measures array<double>").toArrow()
    rows = rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))
    table = np.array(rows["measures"].to_pylist(), float).reshape(-1, CONTENT + PAGE)
    given = rows["quality"].to_numpy().astype(np.int64)
    model = QualityModel(table[:, :CONTENT], table[:, CONTENT:], given)
    if model.views is None:
        return model
    bins, taught = model.bins(table[:, :CONTENT], table[:, CONTENT:]), np.zeros((CONTENT + PAGE, GROUPS, 2), np.int64)
    others = materialize(_binned(_columns(docs).join(F.broadcast(chosen), "doc_id", "left_anti"), model), "page-measures")
    for _ in range(rounds - 1):
        model.fit(bins, given, taught)
        taught = _taught(others, model, sure)
    model.fit(bins, given, taught)
    return model


def _binned(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The bins of each document's measures, a byte each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        for batch in batches:
            for _, _, content, page in _measured(batch):
                yield pa.RecordBatch.from_pydict({"bins": pa.array([row.tobytes() for row in shared.value.bins(content, page)], pa.binary())})

    return docs.mapInArrow(read, "bins binary")


def _taught(others: DataFrame, model: QualityModel, sure: float) -> np.ndarray:
    """``QualityModel.teach`` summed over all of ``others``."""
    shared = others.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        counts = np.zeros((CONTENT + PAGE, GROUPS, 2), np.int64)
        for batch in batches:
            counts += shared.value.teach(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, CONTENT + PAGE), sure)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "times": counts.ravel()[cells]})

    taught = np.zeros((CONTENT + PAGE, GROUPS, 2), np.int64)
    for cell, times in others.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times")).collect():
        taught.ravel()[cell] = times
    return taught


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` with the chance of being good by content, by page, and by both (``score``).

    Needs doc_id, text, source and lang; nulls count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for lo, hi, content, page in _measured(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *map(pa.array, shared.value.score(content, page).T.copy())],
                                                 ["doc_id", "content_score", "page_score", "score"])

    return _columns(docs).mapInArrow(score, "doc_id long, content_score double, page_score double, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``score`` is at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inputs = [docs.columns.index(name) for name in ("doc_id", "text", "source", "lang")]

    def keep(batches):
        for batch in batches:
            part = pa.RecordBatch.from_arrays([batch.column(i) for i in inputs], ["doc_id", "text", "source", "lang"])
            good = [shared.value.score(content, page)[:, 2] >= least for _, _, content, page in _measured(part)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
