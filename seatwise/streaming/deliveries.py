"""Keep delivery-derived tables current with Structured Streaming.

Daily export files land in a folder, one file per delivery (all rows of one
``file_name`` and ``landed_at``).  A streaming query reads them in landing
order and, in ``foreachBatch``, writes everything derived from a delivery
into partitions keyed by that delivery:

* ``deliveries``   one row per delivery (the index of what has landed)
* ``clean``        its cleaned sessions
* ``quarantine``   its suspect rows with reasons
* ``box_office``   its partial daily box office per (cinema, session_date)
* ``pair_sums``    its partial per-(cinema, film) sums for the ranking
* ``alerts``       an alert row when it landed late
* ``totals``       the running sums per (cinema, film) after the batch
* ``ranking``      a snapshot of the cinema ranking after the batch

Writes use dynamic partition overwrite, so replaying a batch after a crash
rewrites the same partitions and never adds a second copy; the streaming
checkpoint records which files were read.  A later delivery of a file does
not delete anything: readers keep only partitions of the latest delivery of
each file (from the ``deliveries`` index), which is what replaces the
earlier rows.  Late deliveries are applied whatever their lateness.

The ranking doesn't read the earlier deliveries again: a batch adds the sums of
its deliveries to the running totals and takes back those of the deliveries
that they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from seatwise import schema
from seatwise.operators import quality
from seatwise.operators.cleaning import clean_sessions
from seatwise.operators.joins import sized_side
from seatwise.operators.metrics import film_metrics
from seatwise.operators.pairs import PAIR, kept_pairs, pair_sums
from seatwise.operators.profiles import cinema_daily_box_office
from seatwise.operators.ranking import cinema_ranking, materialize
from seatwise.functions.times import file_date_of
from seatwise.sources.landed import _as_date, typed_sessions

OUTPUTS = ("clean", "quarantine", "box_office", "pair_sums", "alerts", "ranking")
LATE_HOURS = 24.0
RANKING = "cinema string, efficiency_loss double, benefit_loss double, efficiency_rank long, score double, snapshot int"


def delivery_key() -> F.Column:
    """Partition value naming one delivery: file hash and landing time to the microsecond."""
    return F.concat(F.sha2("file_name", 256), F.lit("-"), F.date_format("landed_at", "yyyyMMddHHmmssSSSSSS"))


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed delivery files (Parquet, screenings layout), oldest first.

    ``files_per_batch`` caps how many deliveries one micro-batch takes; by
    default a batch takes every delivery that has landed since the last.
    """
    reader = spark.readStream.schema(schema.SCREENINGS).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class DeliveryTables:
    """Delivery-keyed tables under ``root`` for the report range [start, end]."""

    def __init__(self, spark: SparkSession, root: str, start, end, outputs=OUTPUTS,
                 late_hours: float = LATE_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start, self.end = _as_date(start), _as_date(end)
        self.outputs = tuple(outputs)
        self.late_hours = late_hours

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Reading ------------------------------------------------------------

    def _schemas(self) -> dict[str, T.StructType]:
        s = self.spark
        empty = typed_sessions(s.createDataFrame([], schema.SCREENINGS))
        clean = clean_sessions(empty.where(F.col("file_date").isNotNull()))
        return {
            "deliveries": T.StructType([
                T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
                T.StructField("file_date", T.DateType()), T.StructField("rows", T.LongType()),
                T.StructField("hours_late", T.DoubleType()), T.StructField("redelivery", T.BooleanType())]),
            "clean": clean.schema,
            "quarantine": quality.quarantine(empty).schema,
            "box_office": cinema_daily_box_office(clean).schema,
            "pair_sums": pair_sums(clean).schema,
            "alerts": T.StructType([
                T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
                T.StructField("file_date", T.DateType()), T.StructField("hours_late", T.DoubleType()),
                T.StructField("rows", T.LongType()), T.StructField("redelivery", T.BooleanType())]),
        }

    def read(self, name: str) -> DataFrame:
        """All partitions written so far of a delivery-keyed table."""
        struct = self._schemas()[name]
        with_key = T.StructType(list(struct.fields) + [T.StructField("delivery", T.StringType())])
        return self.spark.read.schema(with_key).parquet(self.path(name))

    def latest(self) -> DataFrame:
        """The latest delivery of each file that has landed."""
        return (self.read("deliveries").groupBy("file_name")
                .agg(F.max("landed_at").alias("landed_at")))

    def current(self, name: str) -> DataFrame:
        """Rows of ``name`` that belong to the latest delivery of their file."""
        return (self.read(name).join(sized_side(self.latest()), ["file_name", "landed_at"], "left_semi")
                .drop("delivery"))

    def current_partials(self, name: str, keys) -> DataFrame:
        """Sum per-delivery partial aggregates over the current deliveries."""
        latest = self.latest().withColumn("delivery", delivery_key()).select("delivery")
        parts = self.read(name).join(sized_side(latest), "delivery", "left_semi").drop("delivery")
        measures = [c for c in parts.columns if c not in keys]
        sums = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
        return sums.select(*keys, *[F.col(c).cast(parts.schema[c].dataType).alias(c) for c in measures])

    def _change(self, index: DataFrame) -> DataFrame:
        """What the batch's deliveries add to the sums per (cinema, film), less what they replace."""
        files = sized_side(index.select("file_name").distinct())
        own = index.select("delivery", F.lit(True).alias("_new"))
        landed_at = lambda new: F.max(F.when(F.coalesce("_new", F.lit(False)) == new, F.col("landed_at")))
        seen = (self.read("deliveries").join(files, "file_name", "left_semi").join(sized_side(own), "delivery", "left")
                .groupBy("file_name").agg(landed_at(True).alias("now"), landed_at(False).alias("before")))
        seen = seen.where("before is null or now > before")
        signed = seen.select("file_name", F.explode(F.array(F.struct(F.col("now").alias("landed_at"), F.lit(1).alias("sign")),
                                                            F.struct(F.col("before").alias("landed_at"), F.lit(-1).alias("sign")))).alias("d"))
        signed = signed.select("file_name", "d.*").where("landed_at is not null").withColumn("delivery", delivery_key()).select("delivery", "sign")
        sums = self.read("pair_sums").join(sized_side(signed), "delivery")
        return sums.select(*PAIR, *[(F.col(c) * F.col("sign")).alias(c) for c in sums.columns if c not in (*PAIR, "delivery", "sign")])

    def _refresh_totals(self, index: DataFrame, batch_id: int) -> DataFrame:
        """Bring the running sums up to date and return them.

        Two versions are kept in turn, so that a batch that is run again starts
        from the one before it.
        """
        struct = self._schemas()["pair_sums"]
        versions = self.spark.read.schema(T.StructType([*struct.fields, T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType())])).parquet(self.path("totals"))
        last = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        if last is None:
            totals = self.current_partials("pair_sums", PAIR)
        else:
            both = versions.where(F.col("batch") == last).drop("batch", "slot").unionByName(self._change(index))
            totals = both.groupBy(*PAIR).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in struct.fields if f.name not in PAIR])
        totals = materialize(totals.where("session_count <> 0"))
        # An empty version is kept as a row without a cinema.
        mark = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
        (totals.unionByName(mark).withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self.path("totals")))
        return totals

    # Writing ------------------------------------------------------------

    def create(self) -> None:
        """Create empty tables so readers work before the first delivery."""
        for name, struct in self._schemas().items():
            empty = self.spark.createDataFrame([], struct).withColumn("delivery", F.lit(None).cast("string"))
            empty.write.mode("ignore").partitionBy("delivery").parquet(self.path(name))
        sums = self.spark.createDataFrame([], self._schemas()["pair_sums"])
        sums.withColumns({"batch": F.lit(0).cast("long"), "slot": F.lit(0)}).write.mode("ignore").partitionBy("slot").parquet(self.path("totals"))
        ranking = cinema_ranking(film_metrics(kept_pairs(sums, "retained"))).withColumn("snapshot", F.lit(0))
        ranking.write.mode("ignore").partitionBy("snapshot").parquet(self.path("ranking"))

    def _write(self, df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("delivery").parquet(self.path(name)))

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Apply one micro-batch of landed rows (one or more whole deliveries)."""
        index = materialize(self._index(batch))
        self._write(index.drop("alert"), "deliveries")
        # File dates and keys are worked out once per delivery and come to its rows.
        known = index.where(F.col("file_date").between(F.lit(self.start), F.lit(self.end))).select("file_name", "landed_at", "file_date", "delivery")
        rows = typed_sessions(batch.join(sized_side(known), ["file_name", "landed_at"]), keep=["delivery"])
        if {"clean", "box_office", "pair_sums", "ranking"} & set(self.outputs):
            clean = clean_sessions(rows)
            if "clean" in self.outputs:
                # Few deliveries to a task: each sorts its rows by delivery to write them.
                self._write(clean.hint("rebalance", "delivery"), "clean")
            if "box_office" in self.outputs:
                self._write(cinema_daily_box_office(clean, ("delivery",)), "box_office")
            if "pair_sums" in self.outputs or "ranking" in self.outputs:
                self._write(pair_sums(clean, ("delivery",)), "pair_sums")
        if "quarantine" in self.outputs:
            self._write(quality.quarantine(rows.drop("delivery")).withColumn("delivery", delivery_key()),
                        "quarantine")
        if "alerts" in self.outputs:
            self._write(index.where("alert").drop("alert")
                        .select("file_name", "landed_at", "file_date", "hours_late", "rows", "redelivery",
                                "delivery"), "alerts")
        if "ranking" in self.outputs:
            totals = self._refresh_totals(index, batch_id or 0)
            snapshot = cinema_ranking(film_metrics(kept_pairs(totals, "retained"))).withColumn("snapshot", F.lit(batch_id or 0))
            (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot").parquet(self.path("ranking")))

    def _index(self, landed: DataFrame) -> DataFrame:
        """Index rows of this batch's deliveries, with lateness and re-delivery.

        Every delivery is indexed, whatever its date.  A delivery is a
        re-delivery when an earlier delivery of its file is already indexed
        or arrives in the same batch.
        """
        batch = materialize(landed.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
                            .withColumn("delivery", delivery_key())
                            .withColumn("file_date", file_date_of("file_name")))
        seen = (self.read("deliveries").join(sized_side(batch.select("file_name").distinct()), "file_name",
                                             "left_semi")
                .select("file_name", F.col("landed_at").alias("_seen_at")))
        earliest_seen = seen.groupBy("file_name").agg(F.min("_seen_at").alias("_seen_at"))
        in_batch_first = F.min("landed_at").over(Window.partitionBy("file_name"))
        return (batch.join(earliest_seen, "file_name", "left")
                .withColumn("hours_late", quality.hours_late())
                .withColumn("redelivery", (F.col("landed_at") > in_batch_first)
                            | F.coalesce(F.col("_seen_at") < F.col("landed_at"), F.lit(False)))
                .withColumn("alert", F.col("hours_late") > self.late_hours)
                .select("file_name", "landed_at", "file_date", "rows", "hours_late", "redelivery", "alert",
                        "delivery"))

    # Running ------------------------------------------------------------

    def run(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
            available_now: bool = True, timeout_s: float | None = None):
        """Read every delivery available in ``landing_dir`` and stop.

        Progress lives in ``checkpoint_dir``; running again later with the
        same folder continues after the last delivery read.
        """
        self.create()
        writer = (delivery_stream(self.spark, landing_dir, files_per_batch).writeStream
                  .foreachBatch(self.apply)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout_s)
        return query

    # Results ------------------------------------------------------------

    def clean_table(self) -> DataFrame:
        return self.current("clean").select(*schema.CLEAN_COLUMNS)

    def quarantine_table(self) -> DataFrame:
        return self.current("quarantine").select(*schema.SESSION_COLUMNS, "reasons")

    def box_office_table(self) -> DataFrame:
        df = self.current_partials("box_office", ["cinema", "session_date"])
        return df.select("cinema", "session_date", "sessions", "seats", "admissions", "revenue")

    def alerts_table(self) -> DataFrame:
        return self.read("alerts").drop("delivery")

    def ranking_table(self) -> DataFrame:
        """The ranking after the last batch; earlier snapshots stay readable meanwhile."""
        snapshots = self.spark.read.schema(RANKING).parquet(self.path("ranking"))
        last = snapshots.agg(F.max("snapshot")).first()[0]
        return snapshots.where(F.col("snapshot") == F.lit(last)).drop("snapshot")
