"""Periodic runs against a search of every period, on made-up word sequences."""

import random

from seatwise.llm.periodic_runs import MAX_SLICE_BYTES, periodic_runs, text_runs


def plain_runs(words, shortest=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                if not any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(4)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randrange(60))]
        if len(words) > 4 and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert text_runs(" ".join(map(str, words)).encode())[0] == plain_runs(words), words


def test_runs_of_odd_documents(spark):
    verse = [f"w{i}" for i in range(7)]
    rows = [(1, " ".join(["start", *verse * 3, "end"]), "x"), (2, None, "x"), (3, " \t\n ", "x"), (4, "A a " * 6, "x"), (4, "A a " * 6, "x"),
            (None, "a b", "x"), (5, "la\n" * 11, "x"), (6, "la\n" * 12, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [(1, 21, 7)], " ".join(["start", *verse, "end"])), (2, [], ""), (3, [], ""), (4, [(0, 12, 2)], "A a"), (4, [(0, 12, 2)], "A a"),
        (None, [], "a b"), (5, [], " ".join(["la"] * 11)), (6, [(0, 12, 1)], "la")], key=str)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_run_across_the_blocks_of_a_long_text():
    words = [f"word{i}" for i in range(MAX_SLICE_BYTES // 8)]
    runs, kept = text_runs(" ".join(words + ["again", "and"] * 9 + words[:5]).encode())
    assert runs == [(len(words), 18, 2)] and len(kept) - kept.sum() == 16
