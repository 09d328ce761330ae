"""Streaming jobs over arriving admission files.

Each ``run_*`` function starts a query with ``trigger(availableNow=True)``:
it processes every file present at start in micro-batches of
``files_per_batch`` files, then stops, which is how a scheduled job drains a
landing folder. Started again with the same folders, it resumes from its
checkpoint and only reads files it has not seen. Each returns the result
table as written by the sink.

Result tables of aggregations are published after every micro-batch from
Spark's state (complete output mode), each time as a new version of one file;
``read_published`` gives the latest, so a reader sees the state up to the last
finished batch, and never a part of it. Jobs that append rows write each micro-batch to
its own folder, so a batch that is replayed after a failure overwrites its
own output instead of adding it twice.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.functions.columns import count_local, count_migrant, is_local, is_migrant
from careflow.operators.quality import ADMISSION_COLUMNS, validate_admissions
from careflow.plans.flows import build_flows
from careflow.plans.merge import MergeTarget
from careflow.plans.quality import QUARANTINE_SCHEMA
from careflow.sources.tables import ADMISSIONS_SCHEMA

# Days after the end of an admission month during which its rows still count.
GRACE_DAYS = 60
# Every partition of a stream's state is read and saved in every batch, so a row per month gets few.
MONTH_PARTITIONS = 8


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its progress and its results."""

    checkpoint: str
    output: str


def admissions_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving admission files as a stream, oldest first, with the declared schema."""
    return (
        spark.readStream.schema(ADMISSIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def publish(table: DataFrame, path: str) -> None:
    """Add ``table`` as the newest version of the result at ``path``.

    Results have a row per month or place and month, so one file holds them; it appears whole.
    """
    # A shuffle, as coalesce(1) would have the task that writes the file compute the whole table too.
    table.repartition(1).write.mode("append").parquet(f"{path}/version={time.time_ns()}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a published result."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).scalar()
    return versions.where(F.col("version") == newest).drop("version")


def _complete(frame: DataFrame, folders: StreamFolders, name: str, sink=None, partitions: int | None = None):
    """Run a stream of aggregates to its end. ``partitions`` is the most that a new stream deals its state to."""
    spark = frame.sparkSession
    sink = sink or (lambda batch, batch_id: publish(batch, folders.output))
    writer = (
        frame.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folders.checkpoint}/{name}")
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # A stream copies the session's settings when it starts.
        if partitions is not None and usual is not None:
            spark.conf.set("spark.sql.shuffle.partitions", min(partitions, int(usual)))
        query = writer.start()
    finally:
        if usual is not None:
            spark.conf.set("spark.sql.shuffle.partitions", usual)
    _drain(query)


def run_monthly_counts(
    spark: SparkSession, source_dir: str, facilities: DataFrame, specialties: DataFrame,
    folders: StreamFolders, files_per_batch: int = 1,
) -> DataFrame:
    """Rows, local and migrant rows per admission month, kept current as files arrive."""
    flows = build_flows(admissions_stream(spark, source_dir, files_per_batch), facilities, specialties)
    counts = flows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total"), count_local().alias("local"), count_migrant().alias("migrant")
    )
    _complete(counts, folders, "monthly_counts", partitions=MONTH_PARTITIONS)
    return read_published(spark, folders.output)


def run_competencia_totals(
    spark: SparkSession, source_dir: str, facilities: DataFrame, specialties: DataFrame,
    folders: StreamFolders, files_per_batch: int = 1,
) -> DataFrame:
    """Per processing month: rows, migrant rows, rows with no facility match, load times."""
    marked = facilities.select("cnes", "munic_mov", F.lit(True).alias("_facility_found"))
    adm = admissions_stream(spark, source_dir, files_per_batch)
    joined = adm.join(marked, "cnes", "left").join(
        specialties.select("espec"), "espec", "left"
    )
    totals = joined.groupBy("competencia").agg(
        F.count(F.lit(1)).alias("total"),
        count_migrant("munic_res", "munic_mov").alias("migrant"),
        F.count_if(F.col("_facility_found").isNull()).alias("unmatched_facility"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    _complete(totals, folders, "competencia_totals", partitions=MONTH_PARTITIONS)
    return read_published(spark, folders.output)


def month_close(year: F.Column, month: F.Column, grace_days: int = GRACE_DAYS) -> F.Column:
    """00:00 UTC of the first day of the next month plus ``grace_days``."""
    first_next = F.add_months(F.make_date(year.cast("int"), month.cast("int"), F.lit(1)), 1)
    closes = F.date_add(first_next, grace_days)
    return F.make_timestamp(F.year(closes), F.month(closes), F.dayofmonth(closes), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


CLOSED_MONTH_SCHEMA = "year long, month long, total long, local long, migrant long"


def run_on_time_monthly_counts(
    spark: SparkSession, source_dir: str, facilities: DataFrame, specialties: DataFrame,
    folders: StreamFolders, files_per_batch: int = 1, grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Monthly counts that close ``grace_days`` after each month, emitted once per month.

    The stream keeps, per admission month, the rows loaded before the
    month's close (total, local, migrant), the rows loaded after it
    (dropped) and the latest load time; Spark combines these counts on each
    executor, so a busy month never lands in a single task. Files arrive in
    load order, so once any row loaded at or after a month's close has been
    seen, the month is final: after every batch, months whose close is at or
    before the latest load time seen are appended to the closed table, once.
    Each batch writes its closed months to its own folder, so a replayed
    batch rewrites the same months. All months are kept as a running table, which
    gives the dropped rows and the months still open when the data ends.
    """
    flows = build_flows(admissions_stream(spark, source_dir, files_per_batch), facilities, specialties,
                        keep=("loaded_at",)).where(F.col("year").isNotNull())
    on_time = F.col("loaded_at") < month_close(F.col("year"), F.col("month"), grace_days)
    per_month = flows.groupBy("year", "month").agg(
        F.count_if(on_time).alias("total"),
        F.count_if(on_time & is_local()).alias("local"),
        F.count_if(on_time & is_migrant()).alias("migrant"),
        F.count_if(~on_time).alias("dropped"),
        F.max("loaded_at").alias("last_loaded"),
    )
    closed_root = f"{folders.output}/closed"
    months_path = f"{folders.output}/months"

    def close_months(state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        latest = state.agg(F.max("last_loaded")).first()[0]
        if latest is not None:
            closing = state.where(
                (F.col("total") > 0) & (month_close(F.col("year"), F.col("month"), grace_days) <= F.lit(latest))
            ).select("year", "month", "total", "local", "migrant")
            earlier = spark.read.parquet(closed_root).where(F.col("batch") < batch_id).select("year", "month")
            closing = closing.join(earlier, ["year", "month"], "left_anti")
            closing.write.mode("overwrite").parquet(f"{closed_root}/batch={batch_id}")
        publish(state.drop("last_loaded"), months_path)
        state.unpersist()

    # An empty first folder gives the closed table its schema before any month closes.
    spark.createDataFrame([], CLOSED_MONTH_SCHEMA).write.mode("overwrite").parquet(f"{closed_root}/batch=-1")
    _complete(per_month, folders, "on_time_months", close_months, MONTH_PARTITIONS)
    closed = spark.read.parquet(closed_root).select(*[c.split()[0] for c in CLOSED_MONTH_SCHEMA.split(", ")])
    months = read_published(spark, months_path)
    still_open = months.where("total > 0").join(closed, ["year", "month"], "left_anti").select(closed.columns)
    return closed.unionByName(still_open).join(months.select("year", "month", "dropped"), ["year", "month"], "left").select(
        "year", "month", "total", "local", "migrant", F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped")
    )


def run_upsert_admissions(spark: SparkSession, source_dir: str, folders: StreamFolders, files_per_batch: int = 1) -> DataFrame:
    """Keep a current-admissions table by merging every micro-batch by admission number."""
    target = MergeTarget(spark, f"{folders.output}/current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start over with a new checkpoint; the stream's own id tells them apart.
        stream = json.loads(spark.read.text(f"{folders.checkpoint}/upsert/metadata").first()[0])["id"]
        target.merge(f"{stream}-{batch_id:012d}", batch)

    query = (
        admissions_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", f"{folders.checkpoint}/upsert")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return target.current()


def run_validated_ingest(
    spark: SparkSession, source_dir: str, folders: StreamFolders, files_per_batch: int = 1
) -> DataFrame:
    """Validate arriving rows; valid rows go to the admissions table, failures to quarantine."""
    admissions_root = f"{folders.output}/admissions"
    quarantine_root = f"{folders.output}/quarantine"

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = validate_admissions(batch).persist()
        valid = checked.where(F.col("reason").isNull()).drop("reason").withColumn(
            "admission_month", F.date_format("dt_inter", "yyyyMM")
        )
        valid.write.mode("overwrite").partitionBy("admission_month").parquet(f"{admissions_root}/batch={batch_id}")
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
        checked.unpersist()

    query = (
        admissions_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", f"{folders.checkpoint}/validated_ingest")
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    valid = spark.read.schema(ADMISSIONS_SCHEMA).parquet(admissions_root).select(*ADMISSION_COLUMNS).withColumn("reason", F.lit(None).cast("string"))
    failed = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root).select(*ADMISSION_COLUMNS, "reason")
    return valid.unionByName(failed)


def run_hub_received(
    spark: SparkSession, source_dir: str, facilities: DataFrame, specialties: DataFrame,
    folders: StreamFolders, files_per_batch: int = 1,
) -> DataFrame:
    """Migrant rows and distinct home municipalities per (destination, processing month).

    The stream keeps counts per (destination, processing month, origin);
    after each batch the result table is rebuilt from them, which gives
    exact distinct origins without a distinct aggregate in the stream.
    """
    flows = build_flows(admissions_stream(spark, source_dir, files_per_batch), facilities, specialties,
                        keep=("competencia",))
    triples = flows.where(is_migrant()).groupBy("destination", "competencia", "origin").agg(
        F.count(F.lit(1)).alias("n")
    )

    def count_origins(batch: DataFrame, batch_id: int) -> None:
        received = batch.groupBy("destination", "competencia").agg(
            F.sum("n").cast("long").alias("received"), F.count(F.lit(1)).alias("origins")
        )
        publish(received, folders.output)

    _complete(triples, folders, "hub_received", count_origins)
    return read_published(spark, folders.output)


# A facility that sends nothing for this long is silent. Hours, as days may be longer where clocks change.
SILENCE_HOURS = 90 * 24


def _alert_at():
    return F.col("last_seen") + F.make_dt_interval(hours=F.lit(SILENCE_HOURS))


def run_silent_facilities(
    spark: SparkSession, source_dir: str, facilities: DataFrame, folders: StreamFolders, files_per_batch: int = 1
) -> DataFrame:
    """(cnes, last_seen, alert_at, resumed_at): one row for each time that a listed facility sent nothing for 90 days.

    The time is the latest ``loaded_at`` of any row so far, so an alert needs no row of the facility itself.
    ``resumed_at`` is null while the silence lasts. Rows have to arrive in order of ``loaded_at``.

    After every micro-batch the job writes what it knows: when each facility was last seen, its earlier silences, and
    the time (in a row without a cnes). A batch starts from what the one before it wrote, and writes the same if it runs again.
    """
    listed = facilities.select("cnes").where("cnes is not null").distinct()
    schema = "cnes string, last_seen timestamp, resumed_at timestamp"

    def known_after(batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folders.output}/batch={batch_id}")

    def update(batch: DataFrame, batch_id: int) -> None:
        before = known_after(batch_id - 1)
        # A day's rows of a facility leave no silence between them, so its first and last are enough.
        days = batch.where("loaded_at is not null").groupBy("cnes", F.to_date("loaded_at").alias("day")).agg(
            F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
        ).persist()
        open_ = before.where("resumed_at is null").select("cnes", F.col("last_seen").alias("first"), F.col("last_seen").alias("last"))
        clock = days.select("last").union(open_.select("last")).agg(F.lit(None).cast("string").alias("cnes"), F.max("last").alias("last_seen"))
        seen = days.join(listed, "cnes", "left_semi").select("cnes", "first", "last").union(open_.where("cnes is not null"))
        following = F.lead("first").over(Window.partitionBy("cnes").orderBy("first", "last"))
        stretches = seen.select("cnes", F.col("last").alias("last_seen"), following.alias("resumed_at"))
        stretches = stretches.where(F.col("resumed_at").isNull() | (F.col("resumed_at") > _alert_at()))
        after = before.where("resumed_at is not null").unionByName(stretches).unionByName(clock.withColumn("resumed_at", F.lit(None).cast("timestamp")))
        after.repartition(1).write.mode("overwrite").parquet(f"{folders.output}/batch={batch_id}")
        days.unpersist()

    query = (
        admissions_stream(spark, source_dir, files_per_batch)
        .select("cnes", "loaded_at")
        .writeStream.option("checkpointLocation", f"{folders.checkpoint}/silent_facilities")
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return silences(spark, folders)


def silences(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The silences known after the last finished batch of ``run_silent_facilities``."""
    batches = spark.read.parquet(folders.output)
    # A batch that was stopped half-way has written no row yet, not even the time.
    latest = batches.where(F.col("batch") == batches.agg(F.max("batch")).scalar())
    clock = latest.where("cnes is null").agg(F.max("last_seen")).scalar()
    silent = latest.where(F.col("cnes").isNotNull() & (F.col("resumed_at").isNotNull() | (_alert_at() < clock)))
    return silent.select("cnes", "last_seen", _alert_at().alias("alert_at"), "resumed_at")
