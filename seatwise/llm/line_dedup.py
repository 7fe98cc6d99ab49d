"""Drop lines that repeat an earlier line up to a few edits.

Of two lines within ``edits`` edits, cut one into edits + 1 segments: at least
one of them occurs unchanged in the other, at most ``edits`` places away. So each
distinct line is indexed by its segments and looked up by its substrings of the
right length and place. Lines that meet are compared by their byte counts and
then by edit distance, which is computed in a band with a word's bits at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import bucket_counts, materialize, mix, text_slices, word_hashes
from seatwise.llm.components import connected_components

HOT_KEY = 1 << 15
COUNTER_BITS = 20
_LENGTH = np.uint64(0xC2B2AE3D27D4EB4F)
# Line feeds are in a class of their own, which doesn't count.
_CLASS = (np.arange(256) * 7 % 16).astype(np.int64)
_CLASS[10] = 16


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` changed, added or removed bytes.

    Row by row, one bit for each diagonal of the band says whether that cell is
    reached by a given number of edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    size = min(len(a), len(b))
    start = 0
    while start < size and a[start] == b[start]:
        start += 1
    end = 0
    while end < size - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return max(len(a), len(b)) <= edits
    width = 2 * edits + 1
    full, goal = (1 << width) - 1, 1 << (len(b) - len(a) + edits)
    # Bit d of same[i] says that a[i] equals b[i + d - edits].
    same = [sum(1 << d for d in range(width) if 0 <= i + d - edits < len(b) and a[i] == b[i + d - edits]) for i in range(len(a))]
    rows = [((1 << (e + 1)) - 1) << edits & full for e in range(edits + 1)]
    for match in same:
        before, rows = rows, []
        for e in range(edits + 1):
            row = before[e] & match
            if e:
                row |= before[e - 1] | before[e - 1] >> 1 | rows[e - 1] << 1 & full
            rows.append(row)
    return bool(rows[edits] & goal)


def _segments(length: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each segment of lines of these lengths; the last ones are longer."""
    parts = edits + 1
    short, longer = length // parts, length % parts
    i = np.arange(parts)[:, None]
    extra = np.maximum(0, i - (parts - longer))
    return i * short + extra, short + (i >= parts - longer)


def segment_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which lines are indexed and looked up: the key, its line, and whether it indexes."""
    keys, lines, index, length = [], [], [], ends - starts
    for shorter in range(edits + 1):
        at, size = _segments(length - shorter, edits)
        for i in range(edits + 1):
            low = np.maximum(-i, shorter - (edits - i))
            for shift in range(low, min(i, shorter + (edits - i)) + 1):
                begin = starts + at[i] + shift
                good = np.flatnonzero((at[i] + shift >= 0) & (begin + size[i] <= ends))
                key = word_hashes(data, begin[good], begin[good] + size[i][good])
                keys.append(mix(key ^ mix((length[good] - shorter).astype(np.uint64) * _LENGTH + np.uint64(i))))
                lines.append(good)
                index.append(np.full(len(good), shorter == 0 and shift == 0))
    return np.concatenate(keys), np.concatenate(lines), np.concatenate(index)


def _allowed_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``segment_keys`` for each number of edits, over the lines that may be in a pair with so many."""
    size, none = ends - starts, np.zeros(0, np.int64)
    found = [(none.astype(np.uint64), none, none.astype(bool))]
    for allowed in range(1, edits + 1):
        # The shorter line of a pair decides; the other one is up to ``allowed`` bytes longer.
        low, high = -(-allowed * shortest // edits), -(-(allowed + 1) * shortest // edits)
        some = np.flatnonzero((size >= low) & ((size < high + allowed) | (allowed == edits)))
        if len(some):
            keys, lines, index = segment_keys(data, starts[some], ends[some], allowed)
            found.append((keys, some[lines], index))
    keys, lines, index = (np.concatenate(c) for c in zip(*found))
    return keys, lines, index


def _sketches(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line how often 16 classes of bytes occur, modulo 16, in four bits each."""
    line = np.repeat(np.arange(len(starts)) * 17, np.diff(np.append(starts, len(data))))
    counts = np.bincount(line + _CLASS[data], minlength=17 * len(starts)).reshape(-1, 17)[:, :16]
    return ((counts % 16).astype(np.uint64) << (4 * np.arange(16, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def _apart(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A lower bound of the sum of differing byte counts."""
    total = np.zeros(len(others), np.int64)
    for c in range(16):
        d = ((others >> np.uint64(4 * c)) - (sketches >> np.uint64(4 * c))) & np.uint64(15)
        total += np.minimum(d, np.uint64(16) - d).astype(np.int64)
    return total


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and each text's first line (with a final total)."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    each = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(each)])
    ends = np.append(starts[1:] - 1, len(data))
    ends[first[1:] - 1] = offsets[1:]
    return starts, ends, first


def read_lines(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """Per document: doc_id, n_lines, and the keys of its lines that aren't empty.

    ``keys`` and ``index`` hold the lines' lookup and index rows at a line's
    first sight in a slice, as (key, line, sketch) in turn.
    """
    def read(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                starts, ends, first = _lines(data, offsets)
                line = word_hashes(data, starts, ends) if len(data) else np.zeros(len(starts), np.uint64)
                line[ends == starts] = 0
                _, new = np.unique(line, return_index=True)
                new = np.sort(new[(ends - starts)[new] * edits >= shortest])
                of_doc = np.searchsorted(first, new, "right") - 1
                keys, which, index = _allowed_keys(data, starts[new], ends[new], edits, shortest)
                order = np.argsort(which, kind="stable")
                keys, which, index = keys[order], which[order], index[order]
                bounds = np.searchsorted(of_doc[which], np.arange(hi - lo + 1))
                sketch = _sketches(data, starts)[new]
                wrap = lambda values, ends, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
                signed = lambda values: values.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), wrap(signed(line), first, pa.int64()), wrap(signed(keys), bounds, pa.int64()),
                     wrap(signed(line[new][which]), bounds, pa.int64()), wrap(signed(sketch[which]), bounds, pa.int64()), wrap(index.astype(bool), bounds, pa.bool_())],
                    ["doc_id", "lines", "keys", "key_lines", "sketches", "index"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, lines array<long>, keys array<long>, key_lines array<long>, sketches array<long>, index array<boolean>")


def _meetings(edits: int):
    """Pairs of lines with a key in common whose byte counts allow so few edits."""
    def meet(batches):
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        key, part, line, sketch, index = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((index, line, part, key))
        key, part, line, sketch, index = key[order], part[order], line[order], sketch[order].view(np.uint64), index[order]
        differs = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
        new = np.concatenate([[True], differs | (line[1:] != line[:-1]) | (index[1:] != index[:-1])])
        group = np.cumsum(np.concatenate([[True], differs]))[new]
        line, sketch, index = line[new], sketch[new], index[new]
        pairs, near, step = [np.zeros((0, 2), np.int64)], np.arange(len(line)), 0
        while len(near):  # each row with the next one of its group, then with the one after that, ...
            step += 1
            near = near[near + step < len(line)]
            near = near[group[near] == group[near + step]]
            i = near[(index[near] | index[near + step]) & (line[near] != line[near + step])]
            i = i[_apart(sketch[i], sketch[i + step]) <= 2 * edits]
            pairs.append(np.stack([np.minimum(line[i], line[i + step]), np.maximum(line[i], line[i + step])], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return meet


def _dealt_out(rows: DataFrame) -> DataFrame:
    """The distinct rows of keys of very many lines, each in the cells of a square of parts.

    Lookup rows fill a column and index rows a row, so any two of them meet. Lines
    of equal length may have only index rows in common: these also fill their
    column above the diagonal, where they meet the rows of the parts before.
    """
    sizes = rows.groupBy("slot").agg(F.ceil(F.count("*") / HOT_KEY).alias("parts"))
    rows = rows.join(F.broadcast(sizes), "slot")
    mine, parts = F.pmod(F.xxhash64("key_lines"), "parts"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    across = F.transform(parts, lambda p: mine * F.col("parts") + p)
    down = F.transform(parts, lambda p: p * F.col("parts") + mine)
    above = F.slice(down, 1, mine.cast("int"))
    return rows.withColumn("part", F.explode(F.when(F.col("index"), F.concat(across, above)).otherwise(down)))


def repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """Which lines of each document repeat an earlier line.

    Needs ``doc_id`` and ``text``; other columns are ignored. Lines end at line
    feeds. Two lines are alike if they are equal, or if they differ by at most
    ``edits`` edits of a byte. Lines under ``shortest`` bytes allow fewer edits, in
    proportion to the shorter line: with the defaults one from 10 bytes on, and
    none below. Classes are all lines joined by such links. The first line of a class, by doc_id and
    place, stays; empty lines always do. Returns, for every row, doc_id, n_lines
    (0 for null or empty texts) and ``dropped``, the places (from 0) to drop.
    """
    spark = docs.sparkSession
    read = materialize(read_lines(docs, edits, shortest), "lines")
    counts = bucket_counts(read.select("keys"), lambda batch: iter([batch.column(0).flatten().to_numpy().view(np.uint64)]), COUNTER_BITS)
    rows = read.select(F.explode(F.arrays_zip("keys", "key_lines", "sketches", "index")).alias("r")).select("r.*", F.lit(0).cast("long").alias("part"))
    hot = [(int(i),) for i in np.flatnonzero(counts > HOT_KEY)]
    if hot:
        slot, hot = F.shiftrightunsigned("keys", 64 - COUNTER_BITS), F.broadcast(spark.createDataFrame(hot, "slot long"))
        common = rows.withColumn("slot", slot).join(hot, "slot").distinct()
        rows = rows.join(hot, slot == F.col("slot"), "left_anti").union(_dealt_out(materialize(common, "common-keys")).select(rows.columns))
    pairs = materialize(rows.select("keys", "part", "key_lines", "sketches", "index").repartition("keys", "part")
                        .mapInArrow(_meetings(edits), "a long, b long").distinct(), "line-pairs")
    places = read.select("doc_id", F.posexplode("lines").alias("place", "line")).where("line <> 0")
    firsts = materialize(places.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times")), "first-lines")
    classes = connected_components(_verified(docs, pairs, firsts, edits, shortest)).withColumnRenamed("node", "line")
    repeated = firsts.join(classes, "line", "left").where("times > 1 or component is not null").withColumn("component", F.coalesce("component", "line"))
    stays = repeated.groupBy("component").agg(F.min("first").alias("stays"))
    keep = materialize(repeated.join(stays, "component").select("line", "stays"), "line-classes")
    drop = places.join(keep, "line").where(F.struct("doc_id", "place") != F.col("stays")).groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    empty = F.array().cast("array<int>")
    return read.select("doc_id", F.size("lines").alias("n_lines")).join(drop, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("dropped", empty).alias("dropped"))


def _verified(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, edits: int, shortest: int) -> DataFrame:
    """The pairs of lines that are within the edits their length allows, read from the texts."""
    allowed = lambda a, b: min(edits, min(len(a), len(b)) * edits // max(shortest, 1))

    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct().join(firsts, "line")
    wanted = wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("line", F.col("first.place").alias("place"))).alias("wanted"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    texts = materialize(texts.select("w.line", F.get("lines", F.col("w.place")).alias("text")).dropDuplicates(["line"]), "line-texts")

    def verify(batches):
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            good = pa.array([within_edits(x, y, allowed(x, y)) for x, y in ((x.encode(), y.encode()) for x, y in zip(left, right))], pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(good)

    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("right")), "b"))
    return both.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``repeated`` (see ``repeated_lines``) names taken out of the texts.

    Keeps the columns of ``docs``, whatever their names. Rows without a doc_id stay as they are.
    """
    dropped = repeated.where("size(dropped) > 0").select(F.col("doc_id").alias("id"), "dropped").dropDuplicates(["id"])
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(dropped, F.col("doc_id") == F.col("id"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
