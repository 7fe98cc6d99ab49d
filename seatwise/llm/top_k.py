"""Exact top-k search by inner product with two cover trees.

Queries and candidates are both indexed. Spark deals them out by the top level
of the trees: cells around centres taken from a bounded sample. Groups of cells
meet only if their radii allow a score that some query of the group still
needs. Each meeting builds a cover tree for either side, and drops a pair of
nodes when the bound on its scores lies below the query node's worst k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from seatwise.llm.common import materialize

SAMPLE = 4096
MOST_CENTRES = 256
CELL = 4096
QUERIES = 2048
CANDIDATES = 8192
LEAF = 256


def scaled_vectors(column: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a whole, finite vector, and floor(scale * x) of each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    counts = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    counts = np.where(column.is_valid().to_numpy(zero_copy_only=False), counts, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    good = np.concatenate([[0], np.cumsum(np.isfinite(values))])
    rows = np.flatnonzero((counts > 0) & (good[ends[1:]] - good[ends[:-1]] == counts))
    out = np.zeros((len(rows), counts[rows].max(initial=0)))
    for width in np.unique(counts[rows]):
        at = np.flatnonzero(counts[rows] == width)
        out[at, :width] = values[ends[rows[at]][:, None] + np.arange(width)]
    return rows, np.floor(scale * out)


class Node:
    """Points of a cover tree: rows lo to hi of its order, all within ``radius`` of ``centre``."""

    def __init__(self, lo: int, hi: int, centre: np.ndarray, radius: float, children: list[Node]):
        self.lo, self.hi, self.centre, self.radius, self.children = lo, hi, centre, radius, children
        self.length = float(np.sqrt(centre @ centre))


class CoverTree:
    """Vectors in an order in which each node's points lie together.

    The children of a node cover it with half its radius and have centres
    farther apart than that. A node whose points hardly share children is a leaf.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors = vectors
        order: list[np.ndarray] = []
        self.root = self._node(np.argsort(ids, kind="stable"), vectors[0] if len(vectors) == 1 else vectors.mean(axis=0), 0, order)
        order = np.concatenate(order)
        self.vectors, self.ids = vectors[order], ids[order]

    def _node(self, rows: np.ndarray, centre: np.ndarray, lo: int, order: list[np.ndarray]) -> Node:
        away = np.sqrt(((self.vectors[rows] - centre) ** 2).sum(axis=1))
        radius, children, parts, left = float(away.max()), [], [], rows
        if len(rows) > LEAF and radius > 0:
            while len(left) and len(parts) <= len(rows) // LEAF + 8:
                near = ((self.vectors[left] - self.vectors[left[0]]) ** 2).sum(axis=1) <= radius * radius / 4
                parts.append((left[near], self.vectors[left[0]]))
                left = left[~near]
        if len(left) or len(parts) < 2:
            order.append(rows)
        else:
            at = lo
            for part, point in parts:
                children.append(self._node(part, point, at, order))
                at += len(part)
        return Node(lo, lo + len(rows), centre, radius, children)


class Search:
    """The k best candidates of each query, found by walking both trees together."""

    def __init__(self, queries: CoverTree, candidates: CoverTree, k: int, floor: np.ndarray):
        self.queries, self.candidates, self.k = queries, candidates, k
        self.floor = floor
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.found = np.full((len(queries.ids), k), np.iinfo(np.int64).max)
        self.visit(queries.root, candidates.root)

    @staticmethod
    def bound(a: Node, b: Node) -> float:
        best = float(a.centre @ b.centre) + a.length * b.radius + b.length * a.radius + a.radius * b.radius
        return best + 1e-9 * abs(best) + 1e-6

    def visit(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < np.maximum(self.scores[a.lo:a.hi, -1], self.floor[a.lo:a.hi]).min():
            return
        if a.children or b.children:
            pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            for x, y in sorted(pairs, key=lambda p: -self.bound(*p)):
                self.visit(x, y)
            return
        mine, ids = slice(a.lo, a.hi), self.candidates.ids[b.lo:b.hi]
        scores = self.queries.vectors[mine] @ self.candidates.vectors[b.lo:b.hi].T
        scores[self.queries.ids[mine, None] == ids] = -np.inf
        # A leaf's ids ascend, so a stable order breaks ties by the smaller id.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        scores = np.concatenate([self.scores[mine], np.take_along_axis(scores, best, 1)], axis=1)
        found = np.concatenate([self.found[mine], ids[best]], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[mine], self.found[mine] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def spread_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors far apart from each other: a cover tree's top level."""
    chosen, away = [0], ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def _groups(counts: np.ndarray, most: int) -> np.ndarray:
    """Number neighbouring cells so that a number's cells hold about ``most`` rows or are one cell."""
    group, held, out = 0, 0, []
    for count in counts:
        if held and held + count > most:
            group, held = group + 1, 0
        held += count
        out.append(group)
    return np.array(out, np.int64)


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Bring vectors to a common width; absent components are 0."""
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    width = max(map(len, rows))
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows])


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` best other vectors of each query by integer inner product.

    Needs ``vec_id`` and ``embedding``; ``is_query`` is a condition on the
    columns of ``vectors``. Components become floor(scale * x). Ties go to the
    smaller ``vec_id``; a query has fewer results only if there are fewer other
    vectors. Vectors that are null or empty or hold a null or non-finite
    component take no part, and neither does a null ``vec_id``. Shorter vectors
    are filled up with zeros. Scores are exact below 2 ** 53. Returns query_id,
    rank (from 1), vec_id and score.
    """
    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score long"
    whole = vectors.where("vec_id is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col("embedding").cast("array<double>"))
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    rows, points = scaled_vectors(sample["embedding"], scale) if sample.num_rows else (np.zeros(0, int), np.zeros((0, 1)))
    if not len(rows):
        points = np.zeros((1, 1))
    ids = sample["vec_id"].to_numpy()[rows]
    centres = spread_centres(points, int(min(MOST_CENTRES, 1 + whole.count() // CELL)))

    def place(batches):
        for batch in batches:
            rows, found = scaled_vectors(batch.column(2), scale)
            if not len(rows):
                continue
            width = max(found.shape[1], centres.shape[1])
            found, c, p = _fit(found, width), _fit(centres, width), _fit(points, width)
            away = np.sqrt(np.maximum((found ** 2).sum(1)[:, None] + (c ** 2).sum(1) - 2 * found @ c.T, 0))
            vec_id, query = batch.column(0).to_numpy()[rows], batch.column(1).to_numpy(zero_copy_only=False)[rows]
            floor = np.full(len(rows), -np.inf)
            if len(ids) > k and query.any():
                scores = found[query] @ p.T
                scores[vec_id[query, None] == ids] = -np.inf
                floor[query] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(vec_id), pa.array(query), pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1)), pa.array(floor),
                 pa.array([v.tobytes() for v in found], pa.binary())], ["vec_id", "is_query", "cell", "away", "floor", "vector"])

    placed = materialize(whole.mapInArrow(place, "vec_id long, is_query boolean, cell int, away double, floor double, vector binary"), "vectors")
    stats = np.zeros((2, len(centres), 3))
    stats[:, :, 2] = np.inf
    for r in placed.groupBy("cell").agg(F.count("*"), F.max("away"), F.count(F.when(F.col("is_query"), 1)), F.max(F.when(F.col("is_query"), F.col("away"))),
                                        F.min(F.when(F.col("is_query"), F.col("floor")))).collect():
        stats[0, r[0]], stats[1, r[0]] = (r[1], r[2], 0), (r[3], r[4] or 0, r[5] if r[5] is not None else np.inf)
    (held, reach, _), (asked, query_reach, floors) = stats[0].T, stats[1].T
    query_group, group = _groups(asked, QUERIES), _groups(held, CANDIDATES)
    norm = np.sqrt((centres ** 2).sum(1))
    best = centres @ centres.T + norm[:, None] * reach + norm * query_reach[:, None] + query_reach[:, None] * reach
    meets = (best + 1e-6 * np.abs(best) + 1e-3 >= floors[:, None]) & (asked > 0)[:, None] & (held > 0)
    pairs = sorted({(int(query_group[i]), int(group[j])) for i, j in zip(*np.nonzero(meets))})
    pieces = {int(g): int(-(-held[group == g].sum() // CANDIDATES)) or 1 for g in np.unique(group)}
    query_pieces = {int(g): int(-(-asked[query_group == g].sum() // QUERIES)) or 1 for g in np.unique(query_group)}
    meetings = spark.createDataFrame([(q, c, query_pieces[q], pieces[c]) for q, c in pairs], "query_group long, group long, query_pieces long, pieces long")
    cells = spark.createDataFrame([(i, int(q), int(c)) for i, (q, c) in enumerate(zip(query_group, group))], "cell int, query_group long, group long")

    def dealt(side: DataFrame, own: str, count: str, other: str, piece: str, other_piece: str) -> DataFrame:
        columns = ["query_group", "group", "query_piece", "piece", "vec_id", "vector", "floor"]
        return (side.join(F.broadcast(cells.select("cell", own)), "cell").join(F.broadcast(meetings), own)
                .withColumn(piece, F.pmod(F.xxhash64("vec_id"), count)).withColumn(other_piece, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(columns).toDF(*columns))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
        a, b = _matrix(left["vector"]), _matrix(right["vector"])
        width = max(a.shape[1], b.shape[1])
        numbers = np.arange(left.num_rows)
        queries = CoverTree(_fit(a, width), numbers)
        order, queries.ids = queries.ids, left["vec_id"].to_numpy()[queries.ids]
        result = Search(queries, CoverTree(_fit(b, width), right["vec_id"].to_numpy()), k, left["floor"].to_numpy()[order])
        good = np.isfinite(result.scores)
        return pa.table({"query_id": np.repeat(queries.ids, k)[good.ravel()], "vec_id": result.found[good], "score": result.scores[good].astype(np.int64)})

    keys = ["query_group", "group", "query_piece", "piece"]
    asking = dealt(placed.where("is_query"), "query_group", "query_pieces", "pieces", "query_piece", "piece")
    offered = dealt(placed, "group", "pieces", "query_pieces", "piece", "query_piece")
    found = asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").to(spark.createDataFrame([], schema).schema)
