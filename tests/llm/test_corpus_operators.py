"""Corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import components, exact_dedup, jaccard_join, jobs, licenses, line_dedup, mixing, packing, quality, secrets, top_k, toxicity
from seatwise.llm.automata import Automaton

DOCS = "doc_id long, text string, source string, lang string, n_chars long, marks string"


def docs_of(spark, texts, source=lambda i: "s"):
    """Documents with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, source(i), "en", len(t or ""), "x") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    texts = [None, "", "  \n ", "one", "ONE", "one two", "été été", "a" * 70_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    return texts


def jaccard_brute_force(texts, width, percent):
    sets = []
    for t in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) if w]
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("width, percent, chunk", [(3, 90, 1 << 20), (5, 80, 1 << 20), (3, 80, 200)])
def test_jaccard_components_equal_brute_force(spark, monkeypatch, width, percent, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", chunk)  # the last case deals regions out in pieces
    texts = odd_texts()
    found = jaccard_join.jaccard_components(docs_of(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_brute_force(texts, width, percent)
    kept = jaccard_join.keep_one_of_each(docs_of(spark, texts), width, percent)
    assert kept.columns == docs_of(spark, texts).columns
    assert kept.count() == len({c for _, c in jaccard_brute_force(texts, width, percent).values()})


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_signatures_whatever_is_common(percent):
    rng = np.random.default_rng(percent)
    for trial in range(600):
        size = int(rng.integers(1, 400))
        union = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        # Take as many shingles out of either set as a link allows.
        apart = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
        cut = int(rng.integers(0, len(apart) + 1))
        a, b = np.delete(union, apart[:cut]), np.delete(union, apart[cut:])
        common = np.zeros(1 << jaccard_join.COMMON_BITS, bool)
        often = union[rng.random(len(union)) < rng.choice([0, 0.3, 0.9, 1])]
        common[(often >> np.uint64(64 - jaccard_join.COMMON_BITS)).astype(np.int64)] = True
        if not np.array_equal(a, b):  # equal sets need no signature
            shared = np.intersect1d(jaccard_join.signatures(a, percent, common), jaccard_join.signatures(b, percent, common))
            assert len(shared) >= jaccard_join.SHARED


@pytest.mark.parametrize("held", [1 << 20, 40])
def test_connected_components(spark, monkeypatch, held):
    monkeypatch.setattr(components, "TASK_EDGES", held)  # the last case spreads the edges over tasks
    path = [(i, i + 1) for i in range(10, 60)]
    edges = path + [(9, 60), (5, 5), (3, 2), (2, 3), (-7, 100), (100, 70)] + [(200, i) for i in range(201, 240)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 9 for i in range(9, 61)} | {2: 2, 3: 2, -7: -7, 100: -7, 70: -7} | {i: 200 for i in range(200, 240)}
    assert sorted((r.node, r.component) for r in found) == sorted(expected.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_with_repeated_doc_ids(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:58]), "some other text of few words"]
    rows = [(1, texts[2]), (1, texts[0]), (1, texts[0]), (2, texts[1]), (3, texts[2])]
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]


def test_exact_copies(spark):
    texts = ["A b", "a B", None, "", "É", "é", "A b"]
    index = exact_dedup.new_index(spark)
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(docs_of(spark, texts), index).collect()}
    assert [rows[i].keep_id for i in range(7)] == [6, 6, 3, 3, 4, 5, 6]
    assert [rows[i].group_size for i in range(7)] == [3, 3, 2, 2, 1, 1, 3]
    assert rows[5].text_sha256 == hashlib.sha256("é".encode()).hexdigest() and rows[6].kept and not rows[0].kept
    later = exact_dedup.drop_copies(docs_of(spark, ["a b", "new"]), index)
    assert [r.text for r in later.collect()] == ["new"]


CLASHING = "doc_id long, text string, source string, _id long, digest string, kept_id long, row string, copy int, `from` string, taken_id long"


def test_stages_keep_columns_of_any_name_and_rows_without_id(spark):
    rows = [(1, "a b"), (2, "A b"), (None, "a b"), (None, "c"), (None, "c"), (3, None), (4, ""), (5, "d e f"), (5, "d e f"), (5, "g")]
    docs = spark.createDataFrame([(i, t, "s", 7, "x", 8, "y", 9, "z", 10) for i, t in rows], CLASHING)
    kept = exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))
    assert kept.columns == docs.columns and {tuple(r)[3:] for r in kept.collect()} == {(7, "x", 8, "y", 9, "z", 10)}
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "c"), (2, "A b"), (4, ""), (5, "d e f"), (5, "g")]
    mixed = mixing.take_mix(docs, F.array("source"), most=1)
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in mixed.collect()) == sorted((i or 0, t) for i, t in rows if t)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(150)]
    vectors += [vectors[3]] * 30 + [None, [], [1.0] * 7 + [None], [float("nan")] * 8]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in top_k.top_k(df, df.vec_id % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors[:180], np.float32).astype(float))
    for q in range(0, 180, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(180), -scores)) if i != q][:5]
        assert found[q] == [(i, int(scores[i])) for i in best]
    assert set(found) == set(range(0, 180, 10))
    assert top_k.top_k(df.limit(0), df.vec_id % 10 == 0).count() == 0


def test_pattern_secrets_and_learnt_format(spark):
    # All credentials here are made up.
    rng = random.Random(5)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f'é Password = "{code(20)}" end' for _ in range(60)] + [None, "", "token: abc", "secret=token: abcdefgh", f"AKIA{'Z' * 16}", f"x {code(24)}",
                                                                      f"see {code(11)}{code(11)} here", "internationalisation of 4111111111111111"]
    rows = {r.doc_id: r for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    kinds = [[s.kind for s in rows[i].matches] for i in range(60, 68)]
    assert kinds == [[], [], [], [], [1], [2], [], []]
    first = rows[0].matches[0]
    assert (first.start, first.end) == (2, 2 + len('Password = "') + 20)
    assert [texts[66][s.start:s.end] for s in rows[66].spans] == [texts[66].split()[1]]  # no pattern has 22 digits
    assert rows[67].spans == []


def test_automaton_prefers_its_own_format():
    rng = random.Random(1)
    automaton = Automaton(["ID-" + "".join(rng.choices("0123456789", k=8)) for _ in range(200)])
    own, other = automaton.likelihood(["ID-12345678", "ABCDEFGHIJK"])
    assert own > other + 1 and automaton.likelihood([]).shape == (0,)


def test_capped_targets_and_flow():
    assert mixing.capped_targets([10, 100, 100], [3, 1, 1], 3) == [30, 90, 90]
    assert mixing.capped_targets([0, 6], [1, 1], 3) == [0, 6]
    # Pattern 1 can feed either source, and leaves source 0 to pattern 0.
    assert mixing.cheapest_flow([10, 10], [[0], [0, 1]], [10, 10], 3) == [10, 10]
    assert mixing.cheapest_flow([10, 4], [[0], [1]], [5, 12], 3) == [5, 12]


def test_mix_meets_its_targets(spark):
    texts = ["w " * (1 + i * 7 % 40) for i in range(300)] + [None, ""]
    docs = docs_of(spark, texts, lambda i: None if i % 4 == 3 else f"s{i % 4}")
    rows = mixing.mix_sources(docs, F.array("source")).collect()
    again = mixing.mix_sources(docs, F.array("source")).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert len(rows) == 302 and all(r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"] for r in rows)
    for source in {r.sources[0] for r in rows}:
        own = [r for r in rows if r.sources[0] == source]
        assert abs(sum(r.taken for r in own) - own[0].targets[0]) <= 5


def test_packing_round_trip(spark):
    tokenizer = jobs.byte_tokenizer(spark)
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t and t[:3000] for t in odd_texts()] + ["word " * 300, " " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    rows = packing.pack(docs_of(spark, texts), tokenizer, capacity=64).collect()
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and (len(own) == 1) == (len(ids) <= 64)
        assert all(zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in own)
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.05 + 2


def test_repeated_lines(spark):
    line = "the same long line of some thirty bytes"
    texts = [f"{line}\n\nshort\nown text of the first document", f"{line[:-1]}z\nshort\n\n{line}", None, "", f"{line} but much longer\n{line[2:]}"]
    rows = {r.doc_id: (r.n_lines, r.dropped) for r in line_dedup.repeated_lines(docs_of(spark, texts)).collect()}
    assert rows[0] == (4, []) and rows[1] == (4, [0, 1, 3]) and rows[4] == (2, [1]) and rows[2][1] == rows[3][1] == []
    docs = docs_of(spark, texts)
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert left[1] == "" and left[4] == f"{line} but much longer" and left[2] is None


def test_dropped_lines_leave_other_columns(spark):
    docs = spark.createDataFrame([(1, "a line of some twenty bytes\nx", 5), (2, "a line of some twenty bytes\ny", 6), (None, None, 7)], "doc_id long, text string, n int")
    docs = docs.selectExpr("n as dropped", "n as _id", "text", "n as row", "doc_id", "n as id")
    left = line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs.where("doc_id is not null")))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [
        (5, 5, "a line of some twenty bytes\nx", 5, 1, 5), (6, 6, "y", 6, 2, 6), (7, 7, None, 7, None, 7)]


def test_lines_of_equal_length_meet_under_very_common_keys(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_KEY", 4)
    # Made-up lines of three parts of equal size, so that every part stands in many lines; last parts are alike in pairs.
    lines = [x + y + z for x in ("worker one ", "server two ", "client six ") for y in ("has put out", "will accept", "can't find ")
             for z in (" 1 parcel..", " 2 parcel..", " the letter", " thy letter", " its answer", " itz answer")]
    rows = {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs_of(spark, lines)).collect()}
    alike = lambda i, j: line_dedup.within_edits(lines[i].encode(), lines[j].encode(), 2)
    assert rows == {i: [0] if any(alike(i, j) for j in range(i)) else [] for i in range(len(lines))}
    assert sum(map(len, rows.values())) == len(lines) // 2


def test_short_lines_allow_fewer_edits(spark):
    # Made-up lines of 8 to 23 bytes, each followed by copies with one and two edits.
    rng, lines = random.Random(4), []
    for size in range(8, 24):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        lines += [line, line[:3] + "#" + line[4:], line[:5] + line[6:], line[:-2] + "+" + line[-2:], "%" + line[1:-1] + "%"]
    alike = lambda a, b: line_dedup.within_edits(a.encode(), b.encode(), min(2, min(len(a), len(b)) // 10))
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if alike(lines[i], lines[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs_of(spark, lines)).collect()}
    assert rows == {i: [0] if group[i] < i else [] for i in range(len(lines))}


def test_edit_distance_band():
    assert line_dedup.within_edits(b"kitten", b"sitting", 3) and not line_dedup.within_edits(b"kitten", b"sitting", 2)
    assert line_dedup.within_edits(b"", b"ab", 2) and line_dedup.within_edits(b"same", b"same", 0)


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/x.txt", "no notice"), ("a/b/y.txt", "# Released under the MIT license\ncode"),
             ("c/x.txt", None), (None, ""), ("a/b/c/d.txt", "")]
    df = spark.createDataFrame([(i, p, t, "x") for i, (p, t) in enumerate(files)], "doc_id long, path string, text string, licence string")
    rows = {r.doc_id: (r.licence, r.found_in) for r in licenses.scan_licences(df).collect()}
    assert rows == {0: ("Apache-2.0", "file"), 1: ("Apache-2.0", "a"), 2: ("MIT", "file"), 3: (None, None), 4: (None, None), 5: ("Apache-2.0", "a")}


def test_licence_texts_and_headers_of_several_lines(spark):
    known = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    # Made-up source files around real licence wording.
    untitled = known["MIT"].split("\n", 2)[2].replace("<year> <owner>", "2020 Some Body")
    gnu = dict(licenses.HEADERS[1:])
    header = lambda text: "#!/bin/sh\n# Sorts the parcels of a day by weight and street.\n#\n" + "".join(f"# {line}\n#\n" for line in text.split("\n")) + "\nsort -n parcels"
    files = [(f"{name}/LICENSE", text, name) for name, text in known.items()] + [(f"{name}/sub/code.c", "int x;", name) for name in known]
    files += [("mit/COPYING", untitled, "MIT"), ("mit/a.c", "int x;", "MIT"), ("b.js", f"/*\n{known['BSD-3-Clause']}*/\n\nlet x = 1", "BSD-3-Clause")]
    files += [(f"GPL-2.0/{name}.sh", header(text), name) for name, text in gnu.items()]
    files += [("MIT/apache.sh", header(licenses.HEADERS[0][1]), "Apache-2.0"), ("c.txt", "We talked about the license of the driver.\n\nThen we left.", None)]
    df = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(files)], "doc_id long, path string, text string")
    found = {r.path: r.licence for r in licenses.scan_licences(df).collect()}
    assert found == {path: licence for path, _, licence in files}


def labelled(spark, bad):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    texts, labels = [], []
    for i in range(400):
        text, label = rng.choices(words, k=rng.randint(20, 200)), i % 4 == 0
        texts.append(bad(rng, text) if label else " ".join(text))
        labels.append((i, int(label), int(not label)))
    return docs_of(spark, texts + [None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda rng, text: " ".join(text + ["vile" + rng.choice(["ness", "r", "st"])] + text[:9]))
    model = toxicity.train(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 95 and len(scores) == 402 and scores[400] == scores[401] < 0.3
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).where("score = 0").count() == 402


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda rng, text: "!! ".join(text).upper())
    model = quality.train(docs, labels.where("doc_id < 300"), labelled=100)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] < 0.5) == (i % 4 == 0) for i in range(300, 400)) and len(scores) == 402
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.keep_good(docs, quality.train(docs, labels.limit(0))).count() == 402


def test_short_learnt_format_and_ordinary_tokens(spark):
    # All credentials here are made up.
    rng = random.Random(8)
    pin = lambda: "".join(rng.choice("XYZ") + rng.choice("0123456789") for _ in range(6))
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(6, 12))) for _ in range(500)]
    texts = [f"secret: {pin()} " + " ".join(rng.choices(words, k=20)) for _ in range(80)] + [f"{pin()} and {rng.randrange(10**11, 10**12)}"] + words
    rows = {r.doc_id: r for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert [(s.start, s.end) for s in rows[80].spans] == [(0, 12)] and rows[80].matches == []
    assert all(r.spans == r.matches for i, r in rows.items() if i != 80)


def test_counts_of_each_kind_of_secret(spark, tmp_path):
    # All credentials here are made up.
    texts = [f"token=abcdef {'0a1b2c' * 4} pwd", f"AKIA{'Q' * 16}", None, "api-key: no, apikey: yes123 passwd=x", f"secret: {'9f' * 12}"]
    docs_of(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.leaked_secrets(spark, str(tmp_path)).collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex, r.spans) for i, r in rows.items()} == {
        0: (1, 0, 1, "assign:0:12,hex:13:37"), 1: (0, 1, 0, "access:0:20"), 2: (0, 0, 0, ""), 3: (1, 0, 0, "assign:13:27"),
        4: (1, 0, 1, "assign:0:32,hex:8:32")}
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in rows.values())
