"""Exact near-copy search over SimHash fingerprints by the generalised pigeonhole principle.

The 64 bits are grouped so that correlated ones lie together, and the groups
form two to four partitions. If each partition gets a threshold, and these sum
up to the allowed difference less the number of partitions plus one, then two
fingerprints that are near enough differ by no more than its threshold in some
partition. Each fingerprint gets its own thresholds: dynamic programming picks
those with the fewest candidates, by counts over all fingerprints. A threshold
of -1 leaves a partition out, so frequent values needn't be searched.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import bucket_counts, materialize, mix
from seatwise.llm.components import connected_components
from seatwise.llm.periodic_runs import text_blocks

SEED = 42
GROUP = 16
CELL = 1 << 15
SMALL_CELL = 512
PIECE = 1 << 20
KEY_BITS = 20
PROBE_COST = 32.0
# Each partition is one or two of the four groups of bits.
PARTITIONS = (((0,), (1,), (2,), (3,)), ((0,), (1,), (2, 3)), ((0, 1), (2, 3)))


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of a text's runs of ``width`` words, each counted as often as it occurs."""
    above, total, tail = np.zeros(64, np.int64), 0, []
    for block in text_blocks(text):
        words = tail + block.lower().split()
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if words else ends
        spans = zip(starts.tolist(), ends[width - 1:].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
        above += _bit_counts(hashes)
        total += len(hashes)
        tail = words[-(width - 1):] if width > 1 else []
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * above > total, bitorder="little").view(np.uint64)[0])


def _bit_counts(values: np.ndarray) -> np.ndarray:
    """In how many values each of the 64 bits is set."""
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(values), 1 << 16):
        part = values[lo:lo + (1 << 16)]
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, of every row."""
    def read(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
            prints = np.fromiter((fingerprint(text.as_buffer().to_pybytes(), width) for text in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, "doc_id long, print long")


def _totals(prints: DataFrame, size: int, add) -> np.ndarray:
    """The sum of ``add(values)``, a short table, over all fingerprints."""
    def count(batches):
        total = np.zeros(size)
        for batch in batches:
            total += add(batch.column(0).to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    return sum((np.frombuffer(row.total, np.float64) for row in prints.mapInArrow(count, "total binary").toLocalIterator()), np.zeros(size))


def grouped_bits(together: np.ndarray) -> np.ndarray:
    """Four rows of 16 bit numbers; each row takes in the bits most correlated with those it has.

    ``together`` says how often each two bits are set in one fingerprint, with
    the number of fingerprints as its last entry.
    """
    count = max(together[-1], 1.0)
    both = together[:-1].reshape(64, 64) / count
    single = np.diag(both)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-12))
    related = np.abs((both - np.outer(single, single)) / np.outer(spread, spread))
    left, groups = list(range(64)), []
    while left:
        rest = related[np.ix_(left, left)] - 2 * np.eye(len(left))
        group = [left.pop(int(rest.max(axis=1).argmax()))]
        while len(group) < GROUP:
            group.append(left.pop(int(related[np.ix_(group, left)].sum(axis=0).argmax())))
        groups.append(sorted(group))
    return np.array(groups)


def _co_occurrence(values: np.ndarray) -> np.ndarray:
    out = np.zeros((64, 64))
    for lo in range(0, len(values), 1 << 14):
        bits = np.unpackbits(values[lo:lo + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        out += bits.T @ bits
    return np.append(out.ravel(), len(values))


def group_values(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The bits of each group as a number below 65536; one row for each group."""
    out = np.zeros((len(groups), len(values)), np.uint64)
    for number, group in zip(out, groups):
        for place, bit in enumerate(group.tolist()):
            number |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def shells(counts: np.ndarray, differ: int) -> np.ndarray:
    """How many fingerprints lie at distance 0 to ``differ`` of each value of a group."""
    out = np.zeros((differ + 1, len(counts)))
    out[0] = counts
    for bit in range(GROUP):
        other = np.arange(len(counts)) ^ (1 << bit)
        for distance in range(differ, 0, -1):
            out[distance] += out[distance - 1][other]
    return out


@lru_cache(None)
def _flips(bits: int, distance: int) -> np.ndarray:
    """All masks of ``bits`` bits of which at most ``distance`` are set."""
    return np.array([sum(1 << b for b in chosen) for k in range(distance + 1) for chosen in combinations(range(bits), k)], np.uint64)


class Probing:
    """Thresholds of each fingerprint in each partition, and the keys to meet others by."""

    def __init__(self, groups: np.ndarray, near: np.ndarray, count: float, parts: tuple, differ: int):
        self.groups, self.near, self.count, self.parts, self.differ = groups, near, count, parts, differ

    def candidates(self, numbers: np.ndarray, part: tuple[int, ...]) -> np.ndarray:
        """Estimated number of fingerprints within distance 0 to ``differ`` in a partition.

        Exact for one group; for two, as if these were independent.
        """
        near = [self.near[g][:, numbers[g].astype(np.int64)] for g in part]
        if len(part) == 1:
            return near[0].cumsum(axis=0)
        joint = [sum(near[0][i] * near[1][d - i] for i in range(d + 1)) / max(self.count, 1) for d in range(self.differ + 1)]
        return np.cumsum(joint, axis=0)

    def thresholds(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cheapest threshold in each partition (-1: none), and what they cost."""
        n, goal = numbers.shape[1], self.differ + 1
        # best[s]: the least cost of the partitions so far if their thresholds plus one sum up to s.
        best, choices = np.full((goal + 1, n), np.inf), []
        best[0] = 0
        for part in self.parts:
            costs = [np.zeros(n)] + [found + PROBE_COST * len(_flips(GROUP * len(part), d)) for d, found in enumerate(self.candidates(numbers, part))]
            new, choice = np.full_like(best, np.inf), np.zeros(best.shape, np.int64)
            for spent in range(goal + 1):
                for more in range(spent + 1):
                    total = best[spent - more] + costs[more]
                    better = total < new[spent]
                    new[spent][better], choice[spent][better] = total[better], more
            best = new
            choices.append(choice)
        chosen, at = [], np.full(n, goal)
        for choice in reversed(choices):
            chosen.append(choice[at, np.arange(n)])
            at = at - chosen[-1]
        return np.array(chosen[::-1]) - 1, best[goal]

    def keys(self, values: np.ndarray):
        """Batches of (key, fingerprint, whether it only probes), for all partitions.

        A fingerprint waits under its own value and looks under all others
        within its threshold.
        """
        numbers = group_values(values, self.groups)
        chosen, _ = self.thresholds(numbers)
        for i, part in enumerate(self.parts):
            value = sum(numbers[g] << np.uint64(GROUP * k) for k, g in enumerate(part))
            yield mix(mix(value) + np.uint64(i)), values, np.zeros(len(values), bool)
            for threshold in range(1, self.differ + 1):
                rows, flips = np.flatnonzero(chosen[i] == threshold), _flips(GROUP * len(part), threshold)[1:]
                for lo in range(0, len(rows), 1 << 12):
                    some = rows[lo:lo + (1 << 12)]
                    found = (value[some, None] ^ flips).ravel()
                    yield mix(mix(found) + np.uint64(i)), np.repeat(values[some], len(flips)), np.ones(len(found), bool)


def _values(batch: pa.RecordBatch):
    """The fingerprints of a batch, some at a time."""
    for lo in range(0, batch.num_rows, 1 << 14):
        yield batch.column(0).slice(lo, 1 << 14).to_numpy().view(np.uint64)


def _deal(probing, held, pieces: int):
    """Rows (piece, cell, print, probes) that bring together all fingerprints under a key.

    Under a frequent key they are split into parts, and every two parts meet in
    a cell of their own. So no cell holds much more than ``2 * CELL``.
    """
    def deal(batches):
        for values in (v for batch in batches for v in _values(batch)):
            for key, prints, probes in probing.value.keys(values):
                parts = held.value[(key >> np.uint64(64 - KEY_BITS)).astype(np.int64)].astype(np.int64) // CELL + 1
                row = np.repeat(np.arange(len(key)), parts)
                other = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)).astype(np.uint64)
                own = mix(prints[row]) % parts[row].astype(np.uint64)
                cell = mix(mix(key[row] + np.minimum(own, other)) + np.maximum(own, other))
                yield pa.RecordBatch.from_arrays([pa.array((cell % np.uint64(pieces)).astype(np.int64)), pa.array(cell.view(np.int64)),
                                                  pa.array(prints[row].view(np.int64)), pa.array(probes[row])], ["piece", "cell", "print", "probes"])
    return deal


def linked(prints: np.ndarray, differ: int) -> list[np.ndarray]:
    """Links (two columns) that join all fingerprints connected by steps of at most ``differ`` bits.

    A search from one fingerprint to the next: each is compared only with
    those not reached yet, so large groups of near copies are soon done.
    """
    left, links = np.unique(prints), []
    while len(left) > 1:
        root, wave, left = left[0], left[:1], left[1:]
        while len(wave) and len(left):
            now, wave = wave[:64], wave[64:]
            near = (np.bitwise_count(now[:, None] ^ left) <= differ).any(axis=0)
            if near.any():
                links.append(np.stack([np.full(near.sum(), root), left[near]], 1))
                wave, left = np.concatenate([wave, left[near]]), left[~near]
    return links


def _verify(differ: int):
    """The links among the fingerprints that meet in the cells of a piece."""
    def verify(table: pa.Table) -> pa.Table:
        cell, prints, probes = (table[name].to_numpy() for name in ("cell", "print", "probes"))
        order = np.lexsort((probes, cell))
        cell, prints, probes = cell[order], prints[order].view(np.uint64), probes[order]
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sizes = np.diff(np.append(starts, len(cell)))
        waiting = np.add.reduceat(~probes, starts)
        links = []
        for i in np.flatnonzero((sizes > SMALL_CELL) & (waiting > 0)):
            links += linked(prints[starts[i]:starts[i] + sizes[i]], differ)
        waiting[sizes > SMALL_CELL] = 0
        # Everyone in a small cell is compared with those who wait there before it.
        rank = np.arange(len(cell)) - np.repeat(starts, sizes)
        partners = np.minimum(rank, np.repeat(waiting, sizes))
        ends = np.cumsum(partners)
        lo = 0
        while lo < len(cell):
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + (1 << 21), "right")))
            own = np.repeat(np.arange(lo, hi), partners[lo:hi])
            other = np.arange(len(own)) - np.repeat(ends[lo:hi] - partners[lo:hi] - (ends[lo - 1] if lo else 0), partners[lo:hi]) + (own - rank[own])
            near = np.bitwise_count(prints[own] ^ prints[other]) <= differ
            links.append(np.stack([prints[own[near]], prints[other[near]]], 1))
            lo = hi
        found = np.unique(np.concatenate(links), axis=0).view(np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return verify


def near_links(prints: DataFrame, differ: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints ``print`` connected by steps of at most ``differ`` bits."""
    context = prints.sparkSession.sparkContext
    groups = grouped_bits(_totals(prints, 64 * 64 + 1, _co_occurrence))

    def numbered(batch):
        for values in _values(batch):
            for g, number in enumerate(group_values(values, groups)):
                yield (number | np.uint64(g << GROUP)) << np.uint64(62 - GROUP)

    counts = bucket_counts(prints, numbered, GROUP + 2).reshape(4, -1)
    near, total = np.stack([shells(c, differ) for c in counts]), float(counts[0].sum())
    ways = [Probing(groups, near, total, parts, differ) for parts in PARTITIONS]
    costs = _totals(prints, len(ways), lambda values: np.array([way.thresholds(group_values(values, groups))[1].sum() for way in ways]))
    probing = context.broadcast(ways[int(costs.argmin())])
    held = bucket_counts(prints, lambda batch: (key for values in _values(batch) for key, _, _ in probing.value.keys(values)), KEY_BITS)
    pieces = int(held.sum()) // PIECE + 1
    dealt = prints.mapInArrow(_deal(probing, context.broadcast(held), pieces), "piece long, cell long, print long, probes boolean")
    return dealt.groupBy("piece").applyInArrow(_verify(differ), "a long, b long")


def simhash_components(docs: DataFrame, width: int = 3, differ: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs
    without ASCII white space, with A-Z lower-cased. A fingerprint's bit is set
    if it is set in over half the hashes (XXH64, seed 42) of the text's runs of
    ``width`` words; a shorter text counts as one run, and one without words,
    or null, has the fingerprint 0. Two documents link when their fingerprints
    differ in at most ``differ`` bits. Returns, for every row, doc_id,
    fingerprint (16 hexadecimal digits) and component_id: the smallest doc_id
    reachable by links (null only if no row there has one).
    """
    prints = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    classes = connected_components(near_links(distinct.select("print"), differ)).withColumnRenamed("node", "print")
    lowest = distinct.join(classes, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = materialize(lowest.join(least, "component").select("print", "component_id"), "classes")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
