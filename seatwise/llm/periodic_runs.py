"""Find stretches of words that repeat with a period, such as stuck templates.

Each text is searched with a suffix automaton of its words. Word by word, the
path from the newest prefix to the automaton's root is accessed and takes the
newest position as its colour. The colours that it had before tell where each
suffix occurred last: a suffix that is at least as long as the distance to its
last occurrence makes a square, and squares that follow each other make a run.

Only stretches in which word sequences repeat get an automaton; no other part
of a text can hold a run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import MAX_SLICE_BYTES, mix

SHORTEST = 12
BLANK = re.compile(rb"[ \t-\r]")
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def text_blocks(text: bytes, size: int = MAX_SLICE_BYTES) -> Iterator[bytes]:
    """Parts of about ``size`` bytes, each ending between two words."""
    at = 0
    while at < len(text):
        cut = BLANK.search(text, at + size)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


def word_numbers(text: bytes) -> np.ndarray:
    """Each word of a text as a number; equal words have the same one."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    parts = [np.fromiter(map(numbers.__getitem__, block.split()), np.int64) for block in text_blocks(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def repeating_stretches(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie.

    Half of a run's words at least are equal to those one period later. So
    every word of a run lies in a sequence of ``shortest // 2`` words that
    occurs again within the same stretch.
    """
    width, done, left = shortest // 2, [], [(0, len(words))]
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    while left:
        lo, hi = left.pop()
        if hi - lo < shortest:
            continue
        grams = np.zeros(hi - lo - width + 1, np.uint64)
        for k in range(width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[lo + k:hi - width + 1 + k]
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        if not same.any():
            continue
        again = np.zeros(len(grams), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        covered = np.zeros(hi - lo + 2, bool)
        for k in range(width):
            covered[1 + k:1 + k + len(grams)] |= again
        edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2) + lo
        if len(edges) == 1 and edges[0, 1] - edges[0, 0] == hi - lo:
            done.append((lo, hi))
        else:
            left += [(int(a), int(b)) for a, b in edges]
    return sorted(done)


class SuffixAutomaton:
    """States of a word sequence's suffix automaton, with their suffix links and longest lengths."""

    def __init__(self, words: list[int]):
        steps, self.link, self.length, self.prefixes = [{}], [-1], [0], []
        link, length, last = self.link, self.length, 0
        for word in words:
            state, at = len(link), last
            steps.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and word not in steps[at]:
                steps[at][word] = state
                at = link[at]
            if at >= 0:
                after = steps[at][word]
                if length[after] != length[at] + 1:
                    split = len(link)
                    steps.append(steps[after].copy())
                    link.append(link[after])
                    length.append(length[at] + 1)
                    link[after] = split
                    while at >= 0 and steps[at].get(word) == after:
                        steps[at][word] = split
                        at = link[at]
                    after = split
                link[state] = after
            self.prefixes.append(state)
            last = state

    def chains(self) -> list[int]:
        """The top state of each state's chain in the tree of suffix links.

        A chain goes on to the child with the most states below it, so the way
        from any state to the root meets few chains.
        """
        link, order = self.link, np.argsort(self.length, kind="stable").tolist()
        below, heaviest, top = [1] * len(link), [0] * len(link), list(range(len(link)))
        for state in reversed(order[1:]):
            parent = link[state]
            below[parent] += below[state]
            if not heaviest[parent] or below[state] > below[heaviest[parent]]:
                heaviest[parent] = state
        for state in order[1:]:
            if heaviest[link[state]] == state:
                top[state] = top[link[state]]
        return top


def runs_of(words: list[int], shortest: int = SHORTEST) -> dict[tuple[int, int], int]:
    """The end (exclusive) of each run, by its start and smallest period."""
    automaton = SuffixAutomaton(words)
    link, length, top = automaton.link, automaton.length, automaton.chains()
    # Each chain holds its coloured segments as (longest suffix, last end), the shortest suffixes last.
    segments: dict[int, list[tuple[int, int]]] = defaultdict(list)
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        seen = end
        while state > 0 and 2 * length[state] >= shortest:
            reach, chain = length[state], segments[top[state]]
            passed = []
            while chain and chain[-1][0] <= reach:
                passed.append(chain.pop())
            if chain and not (passed and passed[-1][0] == reach):
                passed.append((reach, chain[-1][1]))
            chain.append((reach, end))
            for longest, before in reversed(passed):
                period = end - before
                # A segment that goes on in the next chain has been seen with its longest suffix.
                if before != seen and period <= longest and longest + period >= shortest:
                    found[end + 1 - longest - period, period] = end + 1
                seen = before
            state = link[top[state]]
    return found


def text_runs(text: bytes, shortest: int = SHORTEST) -> tuple[list[tuple[int, int, int]], np.ndarray | None]:
    """Runs (start, length, period) in order, and which words stay when they are cut to one period (None: all)."""
    words = word_numbers(text)
    runs = [(lo + start, end - start, period) for lo, hi in repeating_stretches(words, shortest)
            for (start, period), end in runs_of(words[lo:hi].tolist(), shortest).items()]
    if not runs:
        return [], None
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return sorted(runs, key=lambda run: (run[0], run[2])), kept


def collapse(text: bytes, kept: np.ndarray | None) -> bytes:
    """The kept words, joined by single spaces."""
    out, at = [], 0
    for block in text_blocks(text):
        words = block.split()
        if words:
            part = words if kept is None else list(compress(words, kept[at:at + len(words)].tolist()))
            at += len(words)
            if part:
                out.append(b" ".join(part))
    return b" ".join(out)


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The runs of each text, and the text with every run cut to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and compared exactly. A run is a stretch of
    ``shortest`` words or more that holds its smallest period at least twice
    and can't be extended. Returns, for every row, doc_id, ``runs`` (start,
    length and period in words, by start and period) and ``collapsed``. A null
    text is empty; a text without runs only has its white space evened out.
    """
    def find(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
            for lo in range(0, batch.num_rows, 256):
                runs, collapsed = [], []
                for value in texts.slice(lo, 256):
                    text = value.as_buffer().to_pybytes()
                    own, kept = text_runs(text, shortest)
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                    collapsed.append(collapse(text, kept))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, 256), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
