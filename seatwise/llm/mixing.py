"""Mix sources to target weights by min-cost flow.

Documents are summed up by the set of sources that they belong to. Each such
pattern can send its words to its sources once for free, and again at a cost
that rises with every repeat. The cheapest flow that meets the sources' targets
says how often to take each pattern's documents; the last, partial round takes
documents in a seeded order. Only the patterns reach the driver, not documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.llm.common import materialize

BINS = 1 << 12


def word_count(text):
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, with no target over ``most`` times its size.

    What a cap cuts off is shared again by weight among the others.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else unit * weights[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


def cheapest_flow(supplies: list[int], members: list[list[int]], demands: list[int], repeats: int) -> list[int]:
    """Words to take of each pattern so that the demands are met at the least cost.

    Pattern ``p`` may send to the sources in ``members[p]``. Its first
    ``supplies[p]`` words are free, the next as many cost 1 each, then 2, up to
    ``repeats`` rounds. Each step sends words along the cheapest path that is
    left, which may take back what an earlier step sent.
    """
    taken, missing = [0] * len(supplies), list(demands)
    sent: list[dict[int, int]] = [{} for _ in supplies]
    feeds: dict[int, set[int]] = {}
    while True:
        # The cheapest pattern with words left whose sources, or sources it can relieve, lack words.
        queue = [(taken[p] // supplies[p], p) for p in range(len(supplies)) if 0 < supplies[p] and taken[p] < repeats * supplies[p]]
        heapq.heapify(queue)
        path = None
        seen: set[int] = set()
        while queue and path is None:
            _, start = heapq.heappop(queue)
            todo, came = [start], {start: None}
            while todo and path is None:
                p = todo.pop(0)
                for s in members[p]:
                    if s in seen:
                        continue
                    seen.add(s)
                    if missing[s] > 0:
                        path = [(p, s)]
                        break
                    for other in feeds.get(s, ()):
                        if other not in came and sent[other].get(s, 0) > 0:
                            came[other] = (p, s)
                            todo.append(other)
            if path is not None:
                while came[path[-1][0]] is not None:
                    path.append(came[path[-1][0]])
        if path is None:
            return taken
        start = path[-1][0]
        room = [missing[path[0][1]], supplies[start] - taken[start] % supplies[start]]
        amount = min(room + [sent[path[i][0]][path[i + 1][1]] for i in range(len(path) - 1)])
        for i, (p, s) in enumerate(path):
            sent[p][s] = sent[p].get(s, 0) + amount
            feeds.setdefault(s, set()).add(p)
            if i + 1 < len(path):
                sent[p][path[i + 1][1]] -= amount
        taken[start] += amount
        missing[path[0][1]] -= amount


def mix_sources(docs: DataFrame, sources, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words to take of each document so that the sources meet their targets.

    Needs ``doc_id`` and ``text``; ``sources`` is an array column naming the
    sources of a document, where null is a source of its own. Sources are
    ordered by code point with null last, take ``weights`` in turn, and share
    the sum of all sources' words; see ``capped_targets``. Documents are taken whole, up to ``most``
    times. Returns doc_id, size (words), sources, and taken (words, repeats
    counted), with source_sizes and targets in the order of sources. Documents
    without words are never taken. Equal rows are told apart only by their id:
    rows that repeat a whole document are taken equally often.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))).alias("sources"))
                        .withColumn("order", F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)))), "sizes")
    found = [(list(r.sources), r.size) for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    found.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    names = sorted({s for pattern, _ in found for s in pattern}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for pattern, size in found if s in pattern) for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
    number = {s: i for i, s in enumerate(names)}
    taken = cheapest_flow([size for _, size in found], [[number[s] for s in pattern] for pattern, _ in found], [round(t) for t in targets], most)
    plan = spark.createDataFrame(
        [(pattern, [sizes[number[s]] for s in pattern], [targets[number[s]] for s in pattern], t // max(size, 1), t % max(size, 1))
         for (pattern, size), t in zip(found, taken)],
        "sources array<string>, source_sizes array<long>, targets array<double>, rounds long, rest long")
    plan = plan.withColumn("pattern", F.xxhash64(F.to_json("sources"), F.size("sources")))
    sized = sized.join(F.broadcast(plan.drop("sources", "source_sizes", "targets")),
                       F.xxhash64(F.to_json("sources"), F.size("sources")) == F.col("pattern"))
    chosen = _last_round(sized.select("doc_id", "size", "order", "pattern", "rest"))
    times = F.col("rounds") + F.when(F.col("size") == 0, 0).when(
        (F.struct("order", "doc_id") <= F.col("until")) | F.array_contains("more", F.struct("order", "doc_id")), 1).otherwise(0)
    return (sized.drop("rest", "rounds").join(F.broadcast(plan.drop("sources", "rest")), "pattern").join(F.broadcast(chosen), "pattern", "left")
            .select("doc_id", "size", "sources", "source_sizes", "targets", (F.col("size") * F.coalesce(times, F.col("rounds"))).alias("taken")))


def _last_round(docs: DataFrame) -> DataFrame:
    """For each pattern, which documents to take once more to get ``rest`` words.

    Documents are taken in seeded order as long as they fit, up to the one at
    ``until``. Sums over ranges of that order find the place, so that only the
    documents of one range are ever sorted. A few documents (``more``), each the
    closest in size to what is still missing, then fill the gap.
    """
    docs = docs.where("rest > 0 and size > 0").withColumn("bin", F.shiftrightunsigned("order", 52)).withColumn(
        "bin", F.when(F.col("order") < 0, F.col("bin") - BINS // 2).otherwise(F.col("bin") + BINS // 2))
    ordered = Window.partitionBy("pattern").orderBy("bin")
    bins = (docs.groupBy("pattern", "rest", "bin").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(ordered))
            .where("upto > rest and upto - words <= rest"))
    edge = materialize(bins.select("pattern", "bin", (F.col("upto") - F.col("words")).alias("before")), "range-edges")
    within = Window.partitionBy("pattern").orderBy("order", "doc_id")
    last = (docs.join(F.broadcast(edge), ["pattern", "bin"]).withColumn("upto", F.col("before") + F.sum("size").over(within))
            .groupBy("pattern", "rest", "before")
            .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("upto", "order", "doc_id"))).alias("last"), F.min("order").alias("first")))
    chosen = materialize(last.select(
        "pattern", F.coalesce("last.upto", "before").alias("got"), "rest",
        F.when(F.col("last").isNotNull(), F.struct("last.order", "last.doc_id"))
        .otherwise(F.struct((F.col("first") - 1).alias("order"), F.lit(None).cast("long").alias("doc_id"))).alias("until"),
        F.array().cast("array<struct<order:bigint,doc_id:bigint>>").alias("more")), "last-round")
    missing = F.col("rest") - F.col("got")
    for _ in range(3):
        open_docs = docs.select("pattern", "size", "order", "doc_id").join(F.broadcast(chosen), "pattern").where(
            (F.col("size") < 2 * missing) & (F.struct("order", "doc_id") > F.col("until"))
            & ~F.array_contains("more", F.struct("order", "doc_id")))
        best = open_docs.groupBy("pattern").agg(F.max(F.struct(-F.abs(F.col("size") - missing), "size", "order", "doc_id")).alias("best"))
        chosen = materialize(chosen.join(F.broadcast(best), "pattern", "left").select(
            "pattern", (F.col("got") + F.coalesce("best.size", F.lit(0))).alias("got"), "rest", "until",
            F.when(F.col("best").isNull(), F.col("more")).otherwise(F.concat("more", F.array(F.struct("best.order", "best.doc_id")))).alias("more")), "last-round")
    return chosen.select("pattern", "until", "more")


def take_mix(docs: DataFrame, sources, **settings) -> DataFrame:
    """``docs`` with each row as often as ``mix_sources`` takes it.

    Keeps the columns of ``docs``, whatever their names. Rows of one id and
    the same sources are taken equally often; so are those without an id.
    """
    taken = mix_sources(docs, sources, **settings).where("taken > 0").select(
        F.col("doc_id").alias("taken_id"), F.to_json("sources").alias("taken_from"), F.expr("taken div size").alias("times"))
    own = F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))))
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.struct("*").alias("row"), "doc_id", own.alias("from"))
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("from").eqNullSafe(F.col("taken_from"))
    return (rows.join(taken.dropDuplicates(["taken_id", "taken_from"]), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")).select("row.*"))
