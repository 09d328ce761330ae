"""Reproducible shuffle of a table into shards of equal row counts.

Rows get global numbers in key order. A keyed permutation of those numbers
gives each row its place, and the place gives shard and slot by division, so
anyone who knows the row number, the row count and the seed can compute both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.llm.permutation import permuted
from careflow.llm.storage import BROADCAST_ROWS

SHARDS = 16
SEED = 20240
# Rows numbered together by one task.
BUCKET_ROWS = 20_000


def numbered(frame: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Add ``_row``: 0 to ``rows`` - 1, without gaps, depending only on the data.

    Rows go to buckets by a hash of ``keys``; a bucket's rows are numbered in key
    order and start where the buckets before it end. No task sees more than its
    buckets. Rows equal in all ``keys`` are numbered in any order, so the keys
    should tell apart all rows that differ.
    """
    buckets = max(1, -(-rows // BUCKET_ROWS))
    frame = frame.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = frame.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    starts = F.broadcast(starts) if buckets <= BROADCAST_ROWS else starts
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    placed = frame.withColumn("_place", in_bucket).join(starts, "_bucket")
    return placed.withColumn("_row", F.col("_start") + F.col("_place") - 1).drop("_bucket", "_start", "_place")


def sharded(frame: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0 without gaps).

    Shards differ by at most one row. The order is pseudorandom, the same on
    every run, and independent of how the table is partitioned. Null keys are
    allowed. Columns of ``frame`` with these two names are replaced.
    """
    frame = frame.drop("shard", "slot")
    rows = frame.count()
    place = permuted(F.col("_row"), F.lit(max(rows, 1)).cast("long"), F.lit(seed))
    placed = numbered(frame, keys, rows).withColumn("_at", place).drop("_row")
    shard, slot = F.pmod("_at", F.lit(shards)).cast("int"), F.floor(F.col("_at") / shards).cast("long")
    return placed.withColumns({"shard": shard, "slot": slot}).drop("_at")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its stored size (UTF-8 bytes and a separator) and checksum.

    ``law`` names what is balanced (row counts); the layout does not grow in
    place, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    narrow = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(narrow, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
