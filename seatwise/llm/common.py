"""Helpers shared by the corpus operators: work tables and hashed words.

The hashing helpers work on whole Arrow batches: the bytes of many texts lie in
one array, so words and shingles are found with a few array operations instead
of a loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from seatwise.session import fresh_folder

MAX_SLICE_BYTES = 1 << 19

# ASCII white space, and lower-casing of A-Z alone.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C17 | 3
_BYTE_CODES = np.random.default_rng(20250602).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(7).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from the written table, so a lost executor costs
    only the tasks it was running.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(column):
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later tasks, and they would hold it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(column: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``max_bytes``.

    Yields first row, end row, the run's UTF-8 bytes, and each text's offsets
    in them. A null text is empty; a single longer text forms its own run.
    """
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi
    release_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, MAX_SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (with a final total)."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[0] = after[-1] = True
    before[offsets[:-1][offsets[:-1] < n]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A-Z are lower-cased. A text of fewer words has one shingle, its whole word
    sequence; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    full = max(0, len(words) - width + 1)
    joined = np.full(full, width, np.uint64)
    for k in range(width):
        joined += words[k:k + full] * _PLACE[k]
    joined = mix(joined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            value = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([value], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """How often hashes fall into each of ``2 ** bits`` buckets, over all of ``df``.

    The table has the same size for any input, so it may be collected and sent
    to every task. Each task adds up its own table, and the tables are added
    piece by piece, each piece in one task.
    """
    pieces = 64
    piece = (1 << bits) // pieces

    def count(batches):
        table = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for values in hashes(batch):
                table += np.bincount((values >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint32) \
                    if len(values) > 1 << (bits - 3) else _few(values, bits, table)
        for i in range(pieces):
            part = table[i * piece:(i + 1) * piece]
            if part.any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "counts": [part.tobytes()]})

    def add(batches):
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_buffer(), np.uint32)
                tables[i] = tables[i] + part if i in tables else part.copy()
        for i, part in tables.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "counts": [part.tobytes()]})

    schema = "piece int, counts binary"
    table = np.zeros(1 << bits, np.uint32)
    for row in df.mapInArrow(count, schema).repartition(16, "piece").mapInArrow(add, schema).toLocalIterator():
        table[row.piece * piece:(row.piece + 1) * piece] = np.frombuffer(row.counts, np.uint32)
    return table


def _few(values: np.ndarray, bits: int, table: np.ndarray) -> np.uint32:
    np.add.at(table, (values >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
    return np.uint32(0)


def id_bitmap(ids: DataFrame, bits: int = 22):
    """A bitmap of fixed size, sent to all tasks, that tells which rows surely lack the (long) ids."""
    read = lambda batch: iter([_spread(batch.column(0))])
    return ids.sparkSession.sparkContext.broadcast(np.packbits(bucket_counts(ids, read, bits) > 0))


def _spread(ids: pa.Array) -> np.ndarray:
    return mix(pc.fill_null(ids.cast(pa.int64()), 0).to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(_BASE))


def rows_by_id(docs: DataFrame, bitmap, marked: bool) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` the bitmap marks, or those that it doesn't.

    All rows with one of its ids are marked, and few others as long as the ids
    are fewer than its bits. So only marked rows need a join on the id.
    """
    place = docs.columns.index("doc_id")

    def choose(batches):
        bits = np.unpackbits(bitmap.value).astype(bool)
        shift = np.uint64(64 - int(len(bits)).bit_length() + 1)
        for batch in batches:
            yield batch.filter(pa.array(bits[(_spread(batch.column(place)) >> shift).astype(np.int64)] == marked))

    return docs.mapInArrow(choose, docs.schema)
