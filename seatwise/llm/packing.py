"""Pack tokenized documents into sequences of a fixed length by length patterns.

Only the histogram of piece lengths reaches the driver: its size depends on the
sequence length, not on the documents. There, non-negative least squares finds
how often to repeat each pattern of up to three lengths so that together they
use up the histogram. The repeats are rounded down, given actual lengths, and
what is left goes best-fit into the remaining space. The tasks then look up the
place of each piece by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seatwise.llm.common import materialize, text_slices

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STEPS = 128
BLANK_RUN = 20_000
LONG_BLANKS = re.compile(rf"\s{{{BLANK_RUN}}}")


class Tokenizer:
    """A byte-level BPE tokenizer, read from two files of one vocabulary and sent to the tasks.

    The file of ranks serves the faster encoder, which can't take very long runs
    of blanks. Texts that hold one are encoded with the full description.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, description_path: str, special: dict[str, int]):
        with open(ranks_path, "rb") as ranks, open(description_path, "rb") as description:
            self.ranks, self.description = (spark.sparkContext.broadcast(file.read()) for file in (ranks, description))
        self.special = tuple(special.items())

    def encode(self, text: str) -> list[int]:
        if len(text) > BLANK_RUN and LONG_BLANKS.search(text):
            return _full_encoder(self.description.value).encode(text, add_special_tokens=False).ids
        return _encoder(self.ranks.value, self.special).encode(text, allowed_special="all")


@lru_cache(1)
def _full_encoder(description: bytes):
    import tokenizers

    return tokenizers.Tokenizer.from_buffer(description)


@lru_cache(1)
def _encoder(ranks: bytes, special: tuple):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens=dict(special))


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``capacity``."""
    first = n_ids % capacity or capacity
    return [(0, min(first, n_ids))] + [(start, capacity) for start in range(first, n_ids, capacity)]


def token_pieces(docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and ids_crc32.

    ``block`` and ``place`` number the pieces of one length: the task that made
    a piece, and its place among those of that length there.
    """
    def read(batches):
        placed = np.zeros(capacity + 1, np.int64)
        block = TaskContext.get().partitionId()
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch.column(1)):
                rows = []
                for doc_id, text in zip(batch.column(0)[lo:hi].to_pylist(), batch.column(1)[lo:hi].to_pylist()):
                    ids = tokenizer.encode(text or "")
                    ids.append(end_id)
                    data = np.array(ids, "<u4").tobytes()
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        rows.append((doc_id, piece, start, length, zlib.crc32(memoryview(data)[4 * start:4 * (start + length)]), block, placed[length]))
                        placed[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "place"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, piece int, start long, length long, ids_crc32 long, block int, place long")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0)) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max() <= tolerance:
            break
        used[gain.argmax()] = True
        while True:
            at = np.flatnonzero(used)
            best = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - best[low], 1e-300))
            x[at] += step * (best - x[at])
            used[at[low & (x[at] <= tolerance)]] = False
            x[~used] = 0
            if not used.any():
                return x
    return x


def patterns(steps: int) -> list[tuple[int, ...]]:
    """One to three whole numbers, largest first, that sum to ``steps``."""
    return ([(steps,)] + [(a, steps - a) for a in range((steps + 1) // 2, steps)]
            + [(a, b, steps - a - b) for a in range(1, steps) for b in range(1, a + 1) if 1 <= steps - a - b <= b])


class Plan:
    """Kinds of sequences: the lengths each holds, and how often it repeats."""

    def __init__(self, histogram: np.ndarray, capacity: int):
        self.left, self.capacity = histogram.astype(np.int64), capacity
        self.kinds: list[tuple[tuple[int, ...], int]] = []
        self.open: dict[int, list[tuple[tuple[int, ...], int]]] = {}
        self.by_patterns()
        self.by_best_fit()
        self.kinds += [kind for kinds in self.open.values() for kind in kinds]

    def _largest(self, low: int, high: int) -> int:
        """The largest length left in [low, high], or 0."""
        found = np.flatnonzero(self.left[max(low, 1):high + 1])
        return max(low, 1) + int(found[-1]) if len(found) else 0

    def _put(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        self._keep(lengths, times)

    def _keep(self, lengths: tuple[int, ...], times: int) -> None:
        self.open.setdefault(self.capacity - sum(lengths), []).append((lengths, times))

    def by_patterns(self) -> None:
        step = -(-self.capacity // STEPS)
        steps = self.capacity // step
        counts = np.bincount((np.arange(1, self.capacity + 1) + step - 1) // step, self.left[1:], steps + 2)[1:steps + 1]
        every = patterns(steps)
        a = np.zeros((steps, len(every)))
        for i, pattern in enumerate(every):
            for part in pattern:
                a[part - 1, i] += 1
        for pattern, repeats in zip(every, np.floor(non_negative_least_squares(a, counts)).astype(np.int64).tolist()):
            while repeats > 0:
                lengths: list[int] = []
                for part in pattern:
                    last = len(lengths) == len(pattern) - 1
                    room = self.capacity - sum(lengths)
                    for length in lengths:
                        self.left[length] -= 1
                    lengths.append(self._largest((part - 1) * step + 1, room if last else min(room, part * step)))
                    for length in lengths[:-1]:
                        self.left[length] += 1
                    if not lengths[-1]:
                        break
                if not lengths[-1]:
                    break
                times = min([repeats] + [int(self.left[length]) // lengths.count(length) for length in set(lengths)])
                self._put(tuple(lengths), times)
                repeats -= times

    def by_best_fit(self) -> None:
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                room = min((room for room in self.open if room >= length), default=None)
                if room is None:
                    each = min(count, self.capacity // length)
                    self._put((length,) * each, count // each)
                    continue
                lengths, times = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room]
                used = min(count, times)
                self.left[length] -= used
                self._keep(lengths + (length,), used)
                if times > used:
                    self._keep(lengths, times - used)

    def places(self) -> tuple[np.ndarray, ...]:
        """For runs of equal pieces: length, first rank, first sequence and offset, ordered by the first two."""
        rows, ranks, sequence = [], np.zeros(self.capacity + 1, np.int64), 0
        for lengths, times in self.kinds:
            offset = 0
            for length in lengths:
                rows.append((length, ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            sequence += times
        table = np.array(rows, np.int64).reshape(-1, 4)
        return tuple(table[np.lexsort((table[:, 1], table[:, 0]))].T)


def pack(docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Put all documents into as few sequences of at most ``capacity`` ids as it can.

    Needs ``doc_id`` and ``text``; other columns are ignored, and a null text is
    empty. A document is its ids and then ``end_id``; only a longer one than
    ``capacity`` is cut. Returns per piece: doc_id, piece (from 0), start,
    length, ids_crc32, sequence_id and offset. A document in several rows is
    packed as often.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = materialize(pieces.groupBy("length", "block").count(), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row.length] = row.n
    table = docs.sparkSession.sparkContext.broadcast(Plan(histogram, capacity).places())

    def place(batches):
        lengths, ranks, sequences, offsets = table.value
        bounds = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.empty(len(length), np.int64)
            for value in np.unique(length):
                at, lo, hi = length == value, bounds[value], bounds[value + 1]
                run[at] = lo + np.searchsorted(ranks[lo:hi], rank[at], "right") - 1
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(counts.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "piece-ranks")
    ranked = pieces.join(firsts, ["length", "block"]).withColumn("rank", F.col("first") + F.col("place"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
