"""Find credentials in texts by fixed patterns and by learnt formats.

Three patterns find the usual kinds. Their matches are the labelled examples
from which one probabilistic automaton per kind is inferred; another one is
inferred from the other tokens. Every token that no pattern matched is then
scored: it is a further finding if a credential format explains it about as well
as the format's own examples, and so much better than ordinary tokens do that
this outweighs how rare credentials are.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.automata import Automaton
from seatwise.llm.common import materialize

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
ORDINARY = -1
KNOWN_TOKENS = 1 << 18
SPAN = "array<struct<start:long,kind:int,end:long,value:string>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())]))


def pattern_matches(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, credential) of each match, in order; positions are code points."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)])


def other_tokens(text: str, matches: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, token) of the tokens that overlap no match, in order."""
    out, upto, rest = [], 0, iter(matches)
    nearest = next(rest, None)
    for token in TOKEN.finditer(text):
        while nearest and nearest[0] < token.end():
            upto, nearest = max(upto, nearest[2]), next(rest, None)
        if upto <= token.start():
            out.append((token.start(), token.end(), token[0]))
    return out


class Formats:
    """Automata for the kinds of credentials and for ordinary tokens.

    ``counts`` says how many of each kind the corpus holds; a token is expected
    to be ordinary by these odds.
    """

    def __init__(self, examples: dict[int, list[str]], counts: dict[int, int]):
        self.ordinary = Automaton(examples.get(ORDINARY, []))
        self.known = {k: Automaton(examples[k]) for k in range(len(KINDS)) if len(examples.get(k, [])) >= 20}
        self.least = {k: float(np.quantile(a.likelihood(examples[k]), 0.05)) for k, a in self.known.items()}
        self.shortest = {k: min(map(len, examples[k])) for k in self.known}
        self.odds = {k: np.log(max(1, counts.get(ORDINARY, 0)) / counts[k]) for k in self.known}
        self.seen: dict[str, int] = {}

    def kinds(self, tokens: list[str]) -> np.ndarray:
        """The kind of credential whose format each token has, or ``ORDINARY``. Numbers are ordinary."""
        sizes = np.array([len(t) for t in tokens], np.int64)
        usual, best, kind = self.ordinary.likelihood(tokens), np.zeros(len(tokens)), np.full(len(tokens), ORDINARY)
        allowed = np.array([not t.isdigit() for t in tokens], bool)
        for k, automaton in self.known.items():
            score = automaton.likelihood(tokens)
            gain = (score - usual) * (sizes + 1) - self.odds[k]
            better = allowed & (gain > best) & (score >= self.least[k]) & (sizes >= self.shortest[k])
            best[better], kind[better] = gain[better], k
        return kind

    def credentials(self, tokens: set[str]) -> dict[str, int]:
        """Those of the tokens that are credentials, with their kinds; remembers what it has scored."""
        new = sorted(tokens - self.seen.keys())
        if len(self.seen) + len(new) > KNOWN_TOKENS:
            self.seen, new = {}, sorted(tokens)
        self.seen.update(zip(new, self.kinds(new).tolist()))
        return {t: k for t in tokens if (k := self.seen[t]) != ORDINARY}


def _examples(count: int):
    """Per task, how many tokens of each kind there are, and the distinct ones that come first by hash."""
    def read(batches):
        totals, first = defaultdict(int), defaultdict(dict)
        for column in (batch.column(0).slice(lo, 256) for batch in batches for lo in range(0, batch.num_rows, 256)):
            found = defaultdict(set)
            for text in column.to_pylist():
                matches = pattern_matches(text or "")
                tokens = [t for _, _, t in other_tokens(text, matches)] if matches else TOKEN.findall(text or "")
                totals[ORDINARY] += len(tokens)
                found[ORDINARY].update(tokens)
                for _, kind, _, value in matches:
                    totals[kind] += 1
                    found[kind].add(value)
            for kind, values in found.items():
                values = (v for v in values if len(v) <= 200 and v not in first[kind])
                first[kind] = dict(sorted([*first[kind].items(), *((v, zlib.crc32(v.encode())) for v in values)], key=lambda item: (item[1], item[0]))[:count])
        for kind, values in first.items():
            rows = values.items()
            yield pa.RecordBatch.from_pydict({"kind": pa.array([kind] * (len(rows) + 1), pa.int32()), "value": pa.array([v for v, _ in rows] + [None], pa.string()),
                                              "order": pa.array([h for _, h in rows] + [totals[kind]], pa.int64())})
    return read


def learn_formats(docs: DataFrame, examples: int = 300) -> Formats:
    """Infer the formats from the first ``examples`` distinct credentials of each kind by hash, and three times as many other tokens."""
    found = materialize(docs.select(F.col("text").cast("string")).mapInArrow(_examples(3 * examples), "kind int, value string, order long"), "examples")
    counts = {r.kind: r.n for r in found.where("value is null").groupBy("kind").agg(F.sum("order").alias("n")).collect()}
    labelled = {}
    for kind in (ORDINARY, *range(len(KINDS))):
        part = found.where((F.col("kind") == kind) & F.col("value").isNotNull()).select("value", "order").distinct().orderBy("order", "value")
        labelled[kind] = [r.value for r in part.limit(3 * examples if kind == ORDINARY else examples).collect()]
    return Formats(labelled, counts)


def find_secrets(docs: DataFrame, examples: int = 300) -> DataFrame:
    """All credentials in each text, by pattern and by learnt format.

    Needs ``doc_id`` and ``text``; a null text is empty. Returns, for every row,
    doc_id, ``matches`` (by pattern) and ``spans`` (these and the learnt ones),
    each ordered by start and kind, with start, kind (an index of ``KINDS``),
    end (exclusive; both in code points) and value. The formats are learnt from
    a bounded number of examples, see ``learn_formats``; a kind with fewer than
    20 has no learnt format. Learnt credentials are whole tokens of six or more
    characters, and no shorter than the format's examples.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, examples))

    def scan(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, matches, spans = batch.slice(lo, 256), [], []
                texts = [t or "" for t in part.column(1).to_pylist()]
                credentials = formats.value.credentials({token for text in texts for token in TOKEN.findall(text)})
                for text in texts:
                    own = pattern_matches(text)
                    more = other_tokens(text, own) if not credentials.keys().isdisjoint(TOKEN.findall(text)) else []
                    matches.append(own)
                    spans.append(sorted(own + [(start, credentials[t], end, t) for start, end, t in more if t in credentials]))
                as_spans = lambda rows: pa.array([[dict(zip(("start", "kind", "end", "value"), r)) for r in row] for row in rows], SPAN_TYPE)
                yield pa.RecordBatch.from_arrays([part.column(0), as_spans(matches), as_spans(spans)], ["doc_id", "matches", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, matches {SPAN}, spans {SPAN}")


def described(spans):
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
