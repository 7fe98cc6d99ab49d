"""Exact Jaccard join of documents as a join in a metric space.

Jaccard distance is a metric, but documents that share no shingle all lie at
distance 1 of each other, where no pivot tells them apart. So the join has two
levels:

1. Spark splits the shingle space into classes, a few more than the number of
   shingles in which a linked pair may differ. A linked pair then agrees on a few
   whole classes. Documents that agree on so many, directly or through others,
   form a region; all others have no link and are done.
2. Inside a region, pivots create Voronoi cells. A set also joins each cell whose
   pivot is at most twice the link distance farther than its own (the triangle
   inequality allows no link beyond that window), and cells are split again
   with new pivots. Links are tested with whole numbers.

Shingles and sets are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import bucket_counts, id_bitmap, materialize, mix, rows_by_id, shingles, text_slices
from seatwise.llm.components import connected_components

GROWTH = 1.5
BLOCK = 1 << 20
CHUNK_SHINGLES = 1 << 20
SHARED_PIVOTS = 16
PIVOT_SAMPLE = 256
BRUTE_FORCE = 24
COMMON_BITS = 22
SHARED = 3
FEW = 32

_ODD = np.uint64(0x9FB21C651E98DF25)
_SALT = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(None)
def _classes(size: int, percent: int) -> tuple[int, int, int, int, int]:
    """Size class of ``size``: its number, largest size, allowed difference, spare classes, and how often to repeat a key.

    Sets of so few shingles that a linked pair may share less than ``SHARED``
    have each key several times.
    """
    low, number = 1, 0
    while (high := max(low + 1, int(low * GROWTH))) <= size:
        low, number = high, number + 1
    most = high - 1
    differ = (100 - percent) * 2 * most // (100 + percent)
    empty = (differ + SHARED) * np.exp(-low / (differ + SHARED))
    return number, most, differ, min(differ, int(1.5 * empty + 3 * np.sqrt(empty)) + 1), SHARED if low * percent < SHARED * 100 else 1


@lru_cache(4096)
def _edges(classes: int) -> np.ndarray:
    return np.array([(i << 64) // classes for i in range(1, classes)], np.uint64)


def signatures(values: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of which two sets share ``SHARED`` or more if 100 * intersection >= percent * union.

    ``values`` are a set's sorted shingles, and ``common`` tells by their
    leading bits which of them occur unusually often. Most keys stand for all
    other shingles of one class, so a passage that many texts share makes no
    key. Where very many classes are empty, single shingles take their place:
    the first ones, as many more than may differ, common ones last.
    """
    if not len(values):
        return values
    often = common[(values >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]
    rare = values[~often]
    size, out = len(values), []
    total = np.zeros(len(rare) + 1, np.uint64)
    np.cumsum(mix(rare ^ _SALT), out=total[1:])
    reach = size * 100 // percent
    while True:
        number, most, differ, spare, repeats = _classes(size, percent)
        if differ:
            classes, needed = differ + SHARED + spare, differ + SHARED
            at = np.empty(classes + 1, np.int64)
            at[0], at[-1] = 0, len(rare)
            at[1:-1] = np.searchsorted(rare, _edges(classes))
            full = at[1:] > at[:-1]
            keys = (total[at[1:]] - total[at[:-1]])[full] + np.flatnonzero(full).astype(np.uint64) * _ODD
            found = [mix(keys ^ np.uint64(number))]
            if classes - full.sum() > spare:
                singles = np.concatenate([rare[:needed], values[often][:max(0, needed - len(rare))]])
                found.append(mix(singles ^ np.uint64(number + (1 << 32))))
            out += found + [mix(keys + np.uint64(i)) for i in range(1, repeats) for keys in found]
        if reach <= most:
            return np.concatenate(out) if out else np.zeros(0, np.uint64)
        size = most + 1


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Which leading bits belong to shingles that occur in unusually many texts.

    The table has a fixed size. Shingles count as common when their bucket
    stands out of the spread that chance gives the others.
    """
    def read(batch):
        for _, _, data, offsets in text_slices(batch.column(0)):
            yield np.concatenate(shingles(data, offsets, width))

    counts = bucket_counts(texts.select("text"), read, COMMON_BITS)
    usual = float(np.median(counts))
    return counts > usual + 6 * np.sqrt(usual) + 8


def _set_key(values: np.ndarray) -> int:
    return int(mix(mix(values + _ODD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values)))[0].view(np.int64)) if len(values) else 0


def _read_sets(width: int):
    """Each document's set key and size."""
    def read(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                sets = shingles(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                    ["doc_id", "set_key", "n_shingles"])
    return read


def _by_mark(mark: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct (mark, set) in order, each with its place and the number of sets under its mark."""
    order = np.lexsort((a, mark))
    mark, a = mark[order], a[order]
    new = np.ones(len(mark), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (a[1:] != a[:-1])
    mark, a = mark[new], a[new]
    first = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]])) if len(mark) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(mark)))
    return mark, a, np.arange(len(mark)) - np.repeat(first, sizes), np.repeat(sizes, sizes)


def _marks_by_piece(width: int, percent: int, common, pieces: int):
    """Signatures of each set, packed by piece, and links among sets under frequent signatures.

    Works on blocks of texts: a signature that more than ``FEW`` sets of a block
    share leaves it once, with links from its smallest set to the others. Four
    bytes of a signature are enough beside the piece's number: sets that agree
    on several by chance are told apart later.
    """
    def pack(marks: list[np.ndarray], keys: list[int]):
        mark, a, place, sizes = _by_mark(np.concatenate(marks), np.repeat(np.array(keys, np.int64), [len(m) for m in marks]))
        often = (sizes > FEW) & (place > 0)
        links = np.unique(np.stack([a[often], a[np.flatnonzero(often) - place[often]]], 1), axis=0)
        mark, a = mark[~often], a[~often]
        of_mark = ((mark >> np.uint64(32)) % np.uint64(pieces)).astype(np.int64)
        of_link = (mix(links[:, 0].view(np.uint64)) % np.uint64(pieces)).astype(np.int64)
        order = np.lexsort((a, of_mark))
        short, a = mark[order].astype(np.uint32), a[order]
        links = links[np.argsort(of_link, kind="stable")]
        at, link_at = (np.concatenate([[0], np.cumsum(np.bincount(of, minlength=pieces))]) for of in (of_mark, of_link))
        for i in np.flatnonzero((at[1:] > at[:-1]) | (link_at[1:] > link_at[:-1])):
            sets, counts = np.unique(a[at[i]:at[i + 1]], return_counts=True)
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int64()), "marks": [short[at[i]:at[i + 1]].tobytes()], "sets": [sets.tobytes()],
                                              "counts": [counts.astype(np.uint32).tobytes()], "links": [links[link_at[i]:link_at[i + 1]].tobytes()]})

    def read(batches):
        seen, marks, keys, held = set(), [], [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for values in shingles(data, offsets, width):
                    key = _set_key(values)
                    if not len(values) or key in seen:
                        continue
                    seen.add(key)
                    marks.append(signatures(values, percent, common.value))
                    keys.append(key)
                    held += len(marks[-1])
                if held > BLOCK:
                    yield from pack(marks, keys)
                    marks, keys, held = [], [], 0
                if len(seen) > BLOCK:
                    seen.clear()
        if held:
            yield from pack(marks, keys)
    return read


def _links_of_piece(table: pa.Table) -> pa.Table:
    """Pairs of sets with the number of signatures that they share here.

    Under a signature of more than ``FEW`` sets, all are linked to the smallest
    one instead, and these links count as ``SHARED``.
    """
    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    mark, a, place, sizes = _by_mark(joined("marks", np.uint32), np.repeat(joined("sets", np.int64), joined("counts", np.uint32)))
    often = (sizes > FEW) & (place > 0)
    links = np.concatenate([joined("links", np.int64).reshape(-1, 2), np.stack([a[often], a[np.flatnonzero(often) - place[often]]], 1)])
    links = np.unique(links, axis=0)
    few = (sizes > 1) & (sizes <= FEW)
    a, place = a[few], place[few]
    pairs = [np.stack([a[at], a[at - step]], 1) for step in range(1, FEW) if len(at := np.flatnonzero(place >= step))]
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])) if len(pairs) else np.zeros(0, np.int64)
    counts = np.concatenate([np.full(len(links), SHARED), np.diff(np.append(first, len(pairs)))])
    both = np.concatenate([links, pairs[first]])
    return pa.table({"a": both[:, 0], "b": both[:, 1], "shared": counts})


class Region:
    """Sets that may link, with the classes (components) found among them so far."""

    def __init__(self, sets: list[np.ndarray], percent: int, group: np.ndarray | None = None):
        self.percent, self.far = percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.group = np.arange(len(sets)) if group is None else group.copy()
        self.links: list[tuple[int, int]] = []
        # Shingles as small numbers. Those of one set alone never count as shared.
        _, number, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = often[number] > 1
        self.numbers, self.often = number[common], often
        self.starts = np.concatenate([[0], np.cumsum(common)])[np.concatenate([[0], np.cumsum(self.sizes)])]
        self.marked = np.zeros(len(often), bool)

    def gather(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members' numbered shingles in a row, and where each member's begin and end."""
        sizes = self.starts[members + 1] - self.starts[members]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.numbers[np.arange(ends[-1]) + np.repeat(self.starts[members] - ends[:-1], sizes)], ends

    def distances(self, i: int, members: np.ndarray, gathered: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Distances of ``members`` to set ``i``; links that join two classes are noted."""
        numbers, ends = gathered
        own = self.numbers[self.starts[i]:self.starts[i + 1]]
        self.marked[own] = True
        shared = np.diff(np.concatenate([[0], np.cumsum(self.marked[numbers])])[ends])
        self.marked[own] = False
        union = self.sizes[members] + self.sizes[i] - shared
        for j in members[(100 * shared >= self.percent * union) & (self.group[members] != self.group[i])]:
            if self.group[j] != self.group[i]:
                self.links.append((i, int(j)))
                self.group[self.group == self.group[j]] = self.group[i]
        return 1 - shared / union

    def central(self, members: np.ndarray, gathered: tuple[np.ndarray, np.ndarray], count: int = 1) -> np.ndarray:
        """The members whose shingles are the most common in the region."""
        numbers, ends = gathered
        commonness = np.diff(np.concatenate([[0], np.cumsum(self.often[numbers])])[ends]) / self.sizes[members]
        return members[np.argsort(-commonness, kind="stable")[:count]]

    def join(self) -> None:
        """Note links until the sets' classes are exact."""
        cells = [np.arange(len(self.sizes))]
        while cells:
            cell = cells.pop()
            if len(cell) < 2 or (self.group[cell] == self.group[cell[0]]).all():
                continue
            gathered = self.gather(cell)
            if len(cell) > BRUTE_FORCE:
                away = [self.distances(self.central(cell, gathered)[0], cell, gathered)]
                for _ in range(3):
                    near = np.min(away, axis=0)
                    if near.max() > self.far:
                        away.append(self.distances(cell[near.argmax()], cell, gathered))
                near = np.min(away, axis=0)
                parts = [cell[d <= near + 2 * self.far + 1e-9] for d in away]
                if max(map(len, parts)) <= 0.75 * len(cell):
                    cells += parts
                    continue
            for i in cell[:-1]:
                self.distances(i, cell, gathered)


def _unpack(column) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint64) for v in column]


def _join_regions(percent: int):
    """Links within each region (or piece of a region) of a task's group."""
    def join(table: pa.Table) -> pa.Table:
        region, piece = table["region"].to_numpy(), table["piece"].to_numpy()
        order = np.lexsort((piece, region))
        cut = np.flatnonzero((np.diff(region[order]) != 0) | (np.diff(piece[order]) != 0)) + 1
        keys, sets, links = table["set_key"].to_numpy(), _unpack(table["shingles"].to_pylist()), []
        for members in np.split(order, cut):
            found = Region([sets[m] for m in members], percent)
            found.join()
            links += [(keys[members[i]], keys[members[j]]) for i, j in found.links]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return join


def _join_leftovers(percent: int):
    """Links between sets outside their region's main class and the sets of one piece."""
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        both = pa.concat_tables([left.select(["set_key", "component", "shingles"]), right.select(["set_key", "component", "shingles"])])
        keys, links = both["set_key"].to_numpy(), []
        if left.num_rows and right.num_rows:
            found = Region(_unpack(both["shingles"].to_pylist()), percent, both["component"].to_numpy())
            rest = np.arange(left.num_rows, len(keys))
            gathered = found.gather(rest)
            for i in range(left.num_rows):
                found.distances(i, rest, gathered)
            links = [(keys[i], keys[j]) for i, j in found.links]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return join


def _pivots_of_large(percent: int):
    """The most central sets of a bounded sample of one region."""
    def choose(table: pa.Table) -> pa.Table:
        sample = table.take(pa.array(np.argsort(table["set_key"].to_numpy())[:PIVOT_SAMPLE]))
        found, every = Region(_unpack(sample["shingles"].to_pylist()), percent), np.arange(sample.num_rows)
        return sample.take(pa.array(found.central(every, found.gather(every), SHARED_PIVOTS))).select(["region", "set_key", "shingles"])
    return choose


def _with_shingles(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """``chosen`` (doc_id, set_key, region, n_shingles) with each set's shingles, read from the texts again."""
    def read(batches):
        seen: set[int] = set()
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                sets = shingles(data, offsets, width)
                packed = pa.array([s.tobytes() for s in sets], pa.binary())
                # A doc_id may come again, with the same text or with another one.
                fits = []
                for key, own in zip(part.column("set_key").to_pylist(), map(_set_key, sets)):
                    fits.append(key == own and key not in seen)
                    if fits[-1]:
                        seen.add(key)
                if len(seen) > BLOCK:
                    seen.clear()
                yield pa.RecordBatch.from_arrays([part.column("region"), part.column("set_key"), part.column("n_shingles"), packed],
                                                 ["region", "set_key", "n_shingles", "shingles"]).filter(pa.array(fits, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = rows_by_id(texts, id_bitmap(chosen.select("doc_id")), True).join(chosen, "doc_id")
    return joined.mapInArrow(read, "region long, set_key long, n_shingles long, shingles binary")


def _region_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that make the classes of all regions exact.

    A region of more than ``CHUNK_SHINGLES`` shingles is dealt out in pieces,
    which share its most central sets. What is outside the region's main class
    after that is compared with every piece.
    """
    spark = sets.sparkSession
    sizes = sets.groupBy("region").agg(F.sum("n_shingles").alias("weight"))
    large = materialize(sizes.where(F.col("weight") > CHUNK_SHINGLES)
                        .withColumn("pieces", F.ceil(F.col("weight") / CHUNK_SHINGLES)), "large-regions")
    bins = int((sets.agg(F.sum("n_shingles")).first()[0] or 0) * 4 // CHUNK_SHINGLES) + 1
    dealt = (sets.join(large, "region", "left")
             .withColumn("piece", F.when(F.col("pieces").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("set_key"), "pieces")))
             .withColumn("task", F.when(F.col("piece") == 0, F.pmod(F.xxhash64("region"), F.lit(bins)))
                         .otherwise(F.xxhash64("region", "piece"))))
    columns = ["task", "region", "piece", "set_key", "shingles"]
    work = dealt.select(columns)
    if not large.isEmpty():
        sample = dealt.where("pieces is not null and pmod(xxhash64(set_key, 1), greatest(1, cast(pieces * 4 as bigint))) = 0")
        pivots = materialize(sample.groupBy("region").applyInArrow(_pivots_of_large(percent), "region long, set_key long, shingles binary"), "pivots")
        shared = (pivots.join(large, "region").withColumn("piece", F.explode(F.sequence(F.lit(1), F.col("pieces"))))
                  .withColumn("task", F.xxhash64("region", "piece")))
        work = work.union(shared.select(columns))
    links = materialize(work.groupBy("task").applyInArrow(_join_regions(percent), "a long, b long"), "links")
    if large.isEmpty():
        return links
    classes = connected_components(links).withColumnRenamed("node", "set_key")
    placed = materialize(dealt.where("pieces is not null").join(classes, "set_key", "left")
                         .withColumn("component", F.coalesce("component", "set_key")), "pieces")
    main = (placed.groupBy("region", "component").count().groupBy("region")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    outside = placed.join(main, "region").where("component <> main")
    blocks = (outside.groupBy("region").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).alias("blocks")))
    outside = (outside.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
               .withColumn("piece", F.explode(F.sequence(F.lit(1), F.col("pieces")))))
    every = placed.join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["region", "piece", "block", "set_key", "component", "shingles"]
    outside, every = (side.select(columns).toDF(*columns) for side in (outside, every))
    more = (outside.groupBy("region", "piece", "block").cogroup(every.groupBy("region", "piece", "block"))
            .applyInArrow(_join_leftovers(percent), "a long, b long"))
    return links.union(materialize(more, "links"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs
    without ASCII white space, with A-Z lower-cased. A set holds the distinct
    runs of ``width`` words, or a shorter text's whole word sequence. Two
    documents link when 100 * intersection >= percent * union. Texts that are
    null or without words link with nothing. Returns, for every row, doc_id,
    n_shingles and component_id: the smallest doc_id reachable by links.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sets = materialize(texts.mapInArrow(_read_sets(width), "doc_id long, set_key long, n_shingles long"), "sets")
    pieces = int(sets.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * BLOCK) + 1
    common = spark.sparkContext.broadcast(common_shingles(texts, width))
    marks = texts.select("text").mapInArrow(_marks_by_piece(width, percent, common, pieces), "piece long, marks binary, sets binary, counts binary, links binary")
    candidates = (marks.groupBy("piece").applyInArrow(_links_of_piece, "a long, b long, shared long")
                  .groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= SHARED).select("a", "b"))
    regions = materialize(connected_components(candidates).select(F.col("node").alias("set_key"), F.col("component").alias("region")), "regions")
    chosen = (sets.where("n_shingles > 0").select("set_key", "doc_id", "n_shingles").join(regions, "set_key")
              .groupBy("set_key", "region", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    chosen = materialize(chosen, "region-sets")
    members = materialize(_with_shingles(docs, chosen, width), "members")
    classes = connected_components(_region_links(members, percent)).withColumnRenamed("node", "set_key")
    lowest = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("low"))
    lowest = lowest.join(classes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = materialize(lowest.join(least, "component").select("set_key", "component_id"), "classes")
    return (sets.select("doc_id", "set_key", "n_shingles").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each linked group."""
    dropped = materialize(jaccard_components(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    bitmap = id_bitmap(dropped)
    maybe = rows_by_id(docs, bitmap, True).join(dropped, "doc_id", "left_anti").select(docs.columns)
    return rows_by_id(docs, bitmap, False).union(maybe)
