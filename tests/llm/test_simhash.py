"""SimHash groups against a comparison of all pairs, on made-up texts and fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from seatwise.llm import simhash


def plain_print(text, width=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(values, links):
    """The smallest value that each one reaches."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def near_pairs(values, differ=3):
    return [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= differ]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"Word{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 50, 400]))) for _ in range(40)]
    texts += [t.replace("Word7", "word8", 1) for t in texts] + texts[:5] + [None, "", " \n", "Ünï  code\ttext HERE"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    got = sorted(tuple(r) for r in simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect())
    prints = {i: plain_print(t) for i, t, _ in rows}
    group = classes(sorted(set(prints.values())), near_pairs(sorted(set(prints.values()))))
    lowest = {g: min(i for i, p in prints.items() if group[p] == g) for g in set(group.values())}
    assert got == sorted((i, f"{prints[i]:016x}", lowest[group[prints[i]]]) for i, _, _ in rows)


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (None, "one two three four")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_components(docs).collect()) == [(0, 0), (0, 5), (5, 5)]
    assert simhash.simhash_components(docs.limit(0)).collect() == []


@pytest.mark.parametrize("parts", simhash.PARTITIONS)
@pytest.mark.parametrize("cell, small", [(1 << 15, 512), (16, 8)])
def test_every_way_to_partition_finds_all_links(spark, monkeypatch, parts, cell, small):
    """Clusters around a few centres, so that some keys are frequent and get split."""
    for name, value in (("PARTITIONS", (parts,)), ("CELL", cell), ("SMALL_CELL", small)):
        monkeypatch.setattr(simhash, name, value)
    rng, values = random.Random(9), set()
    centres = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(500):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(values)
    prints = spark.createDataFrame([(int(v),) for v in np.array(values, np.uint64).view(np.int64)], "print long").repartition(4)
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(prints).collect()]
    assert classes(values, links) == classes(values, near_pairs(values))


def test_long_text_equals_its_parts_taken_together():
    rng = random.Random(3)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(250_000))
    words = text.encode().split()
    counts = np.zeros(64, int)
    for i in range(len(words) - 2):
        counts += np.unpackbits(np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42)], np.uint64).view(np.uint8), bitorder="little")
    assert simhash.fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * counts[b] > len(words) - 2)
