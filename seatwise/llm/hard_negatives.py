"""Mine hard negatives for anchors by exact integer inner products.

Scores come from packed products: the components of several candidates, raised
to be positive, lie in separate fields of one wide integer, so that one
multiplication per component of the anchor serves all of them. The sums never
leave their fields, and each field then gives one exact score.

Anchors and candidates meet in blocks that Spark deals out. A first pass finds
each anchor's positives, a second one the negatives in the score range that each
positive sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from seatwise.llm.common import materialize
from seatwise.llm.top_k import scaled_vectors

ANCHORS = 4096
CANDIDATES = 16384
TILE = 1 << 22


class Packed:
    """Candidates packed so that a product with an anchor's components gives several scores at once.

    ``anchor_limit`` is the largest absolute component of any anchor. The wide
    integers are held as doubles while they have at most 53 bits, where these
    are exact, and as Python's integers of any length beyond.
    """

    def __init__(self, vectors: np.ndarray, anchor_limit: int):
        self.count, width = vectors.shape
        self.raise_by = int(np.abs(vectors).max(initial=0))
        self.anchor_raise = anchor_limit
        self.bits = max(1, (4 * width * max(self.raise_by, 1) * max(anchor_limit, 1)).bit_length())
        self.fields = max(1, 53 // self.bits)
        kind = np.float64 if self.bits <= 53 else object
        whole = vectors if kind is np.float64 else np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)
        self.sums = whole.sum(axis=1)
        columns = -(-self.count // self.fields)
        self.wide = np.zeros((width, columns), kind)
        for field in range(self.fields):
            part = whole[field * columns:(field + 1) * columns]
            self.wide[:, :len(part)] += (part.T + self.raise_by) * (1 << (self.bits * field))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner product of each anchor (row) with each candidate (column)."""
        if self.wide.dtype == object:
            anchors = np.array([[int(x) for x in row] for row in anchors], object).reshape(anchors.shape)
        products = (anchors + self.anchor_raise) @ self.wide
        if self.wide.dtype != object:
            products = products.astype(np.int64)
        mask = (1 << self.bits) - 1
        raised = np.concatenate([(products >> (self.bits * field)) & mask for field in range(self.fields)], axis=1)[:, :self.count]
        # (a + A)(c + C) = ac + C a + A c + AC, summed over the components.
        extra = self.raise_by * anchors.sum(axis=1)[:, None] + self.anchor_raise * self.sums + anchors.shape[1] * self.anchor_raise * self.raise_by
        return (raised - extra).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, count: int):
    """Up to ``count`` highest allowed scores of each row as (row, column), the first column on ties."""
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        found = scores[rows, at] > np.iinfo(np.int64).min
        yield rows[found], at[found]
        scores[rows, at] = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows]) if rows else np.zeros((0, width))


def _meet(anchors: DataFrame, vectors: DataFrame, width: int, limit: int, choose, schema: str) -> DataFrame:
    """Score all anchors against all vectors in blocks, and keep what ``choose`` picks in each."""
    blocks = anchors.count() // ANCHORS + 1
    pieces = vectors.count() // CANDIDATES + 1
    # Both numbers have one type on either side: Spark sends equal numbers of different types to different tasks.
    deal = lambda side, own, n, other, m: (side.withColumn(own, F.pmod(F.xxhash64("vec_id", "label"), F.lit(n)).cast("int"))
                                           .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).toDF(*side.columns, own, other))
    names = pa.Table.from_batches([], pa.schema([(f.split()[0], pa.int64()) for f in schema.split(", ")]))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return names
        right = right.sort_by("vec_id")
        packed, own = Packed(_matrix(right["vector"], width), limit), _matrix(left["vector"], width)
        step = max(1, TILE // right.num_rows)
        found = [choose(left.slice(lo, step), right, packed.scores(own[lo:lo + step])) for lo in range(0, left.num_rows, step)]
        return pa.concat_tables([names, *found])

    keys = ["block", "piece"]
    return (deal(anchors, "block", blocks, "piece", pieces).groupBy(*keys)
            .cogroup(deal(vectors, "piece", pieces, "block", blocks).groupBy(*keys)).applyInArrow(score, schema))


def _first(found: DataFrame, keys: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the best negatives that score almost as high.

    Needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on the columns of ``vectors``. Components become floor(scale * x), and a
    score is the integer inner product with the anchor. An anchor's positives
    are its ``positives`` best other rows of its label. Its negatives for one of
    them are the ``negatives`` best rows of other labels that score between
    ``least_percent`` and ``most_percent`` percent of it. Ties go to the smaller
    vec_id. Rows take no part if their label, vec_id or vector is null or the
    vector is empty or holds a null or non-finite component. Shorter vectors are
    filled up with zeros. Scores must fit 64 bits. Rows that repeat a vec_id
    each count as candidates; as an anchor, only one of them does. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    def read(batches):
        for batch in batches:
            rows, found = scaled_vectors(batch.column(3), scale)
            largest = np.abs(found).max(axis=1, initial=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(pa.array(rows)) for i in range(3)] + [pa.array(largest), pa.array([v.tobytes() for v in found], pa.binary())],
                ["vec_id", "label", "is_anchor", "largest", "vector"])

    whole = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col("embedding").cast("array<double>"))
    whole = materialize(whole.mapInArrow(read, "vec_id long, label long, is_anchor boolean, largest double, vector binary"), "vectors")
    anchors = whole.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    size = whole.agg(F.max(F.length("vector")), F.max(F.when(F.col("is_anchor"), F.col("largest")))).first()
    width, limit = (size[0] or 8) // 8, int(size[1] or 0)
    candidates = whole.select("vec_id", "label", "vector")

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table[name].to_numpy()

    def choose_positives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        anchor, other = column(left, "vec_id"), column(right, "vec_id")
        allowed = (column(left, "label")[:, None] == column(right, "label")) & (anchor[:, None] != other)
        found = [(anchor[rows], other[at], scores[rows, at]) for rows, at in best(scores, allowed, positives)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    found = _meet(anchors, candidates, width, limit, choose_positives, "anchor_id long, positive_id long, positive_score long")
    pairs = materialize(_first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_score", "positive_id")).alias("pairs"))
    asking = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).select("vec_id", "label", "vector", "pairs")

    def choose_negatives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        anchor, other = column(left, "vec_id"), column(right, "vec_id")
        differs, pairs = column(left, "label")[:, None] != column(right, "label"), left["pairs"].to_pylist()
        out = [np.zeros((5, 0), np.int64)]
        for place in range(positives):
            rows = np.array([i for i, own in enumerate(pairs) if len(own) > place], np.int64)
            chosen = [pairs[i][place] for i in rows]
            score, positive = (np.array([p[name] for p in chosen], np.int64) for name in ("positive_score", "positive_id"))
            # Whole numbers between the two limits; hundreds apart from the rest, as a product with the score may not fit 64 bits.
            hundreds, rest = np.divmod(score, 100)
            low, high = least_percent * hundreds - (-least_percent * rest // 100), most_percent * hundreds + most_percent * rest // 100
            part = scores[rows]
            for own, at in best(part, differs[rows] & (part >= low[:, None]) & (part <= high[:, None]), negatives):
                out.append(np.stack([anchor[rows[own]], positive[own], other[at], score[own], part[own, at]]))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(out, axis=1))))

    found = _meet(asking, candidates, width, limit, choose_negatives,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
