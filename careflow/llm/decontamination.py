"""Documents that contain benchmark items, by MinHash containment search.

A benchmark item is short and a document may be long, so their overall
similarity says nothing; what counts is the share of the item's word shingles
found in the document. Items keep only their smallest shingle hashes: so many
that a document holding the required share must hold at least one of them.
Items of similar size form a class, and a document's hashes are looked up only
if they are small enough for a class whose items it is long enough to hold.
Each hit is then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.llm.storage import broadcast_if_small, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: str) -> Column:
    """Lower-case words: runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(frame: DataFrame, keys: list[str], width: int) -> DataFrame:
    """One row per shingle of ``words``: its words ``w0``, ``w1`` ... and ``n_words``.

    Fewer words than ``width`` are one shingle, whose missing words are null.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))).alias("i")
    rows = frame.where(F.size("words") > 0).select(*keys, "words", starts)
    return rows.select(*keys, F.size("words").alias("n_words"), *[F.get("words", F.col("i") + k).alias(f"w{k}") for k in range(width)])


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared_shingles, containment) of every document that holds an item.

    A document holds an item if at least ``min_containment`` of the item's
    distinct shingles occur in it. Case and punctuation do not matter. An item
    of fewer words than a shingle is one shingle of its own length, held by every text with the same words in a row.
    Items and documents that are null or without a word match nothing. An
    item_id with several texts is reported once for each text held. Either table may be empty.
    """
    items = stored(benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0).distinct(), "items")
    texts = documents.select("doc_id", "text").where("text is not null")
    found = _held(texts, items.where(F.size("words") >= shingle_words), shingle_words, min_containment)
    # At most one run for each length below a shingle's, and none if there are no such items.
    for (width,) in items.select(F.size("words").alias("width")).where(F.col("width") < shingle_words).distinct().sort("width").collect():
        found = found.union(_held(texts, items.where(F.size("words") == width), width, min_containment))
    return found


def _held(texts: DataFrame, items: DataFrame, shingle_words: int, min_containment: float) -> DataFrame:
    """The items (item_id, words) of at least ``shingle_words`` words that the texts hold, as ``contained_items`` returns them."""
    parts = [f"w{k}" for k in range(shingle_words)]
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    shingles = _shingles(items, ["item", "item_id"], shingle_words).drop("n_words").distinct()
    by_item = Window.partitionBy("item")
    shingles = shingles.withColumn("hash", F.xxhash64(*parts)).withColumn("n", F.count("*").over(by_item))
    shingles = shingles.withColumn("needed", F.ceil(F.col("n") * F.lit(min_containment) - 1e-9).cast("int"))
    rank = F.row_number().over(by_item.orderBy("hash"))
    shingles = stored(shingles.withColumn("in_sketch", rank <= F.col("n") - F.col("needed") + 1), "item-shingles")

    sketch = shingles.where("in_sketch")
    classes = sketch.groupBy(F.floor(F.log2("n")).alias("class")).agg(F.max("hash").alias("top"), F.min("needed").alias("least")).collect()
    # Below the smallest item no hash qualifies; there are as many classes as powers of two up to the longest item.
    longest_top = F.lit(None).cast("long")
    for c in classes:
        fits = F.when(F.col("n_words") >= F.lit(c["least"]), F.lit(c["top"]))
        longest_top = F.coalesce(F.greatest(longest_top, fits), longest_top, fits)

    hashes = _shingles(texts.select("doc_id", _words("text").alias("words")), ["doc_id"], shingle_words)
    hashes = hashes.select("doc_id", F.xxhash64(*parts).alias("hash"), longest_top.alias("top")).where("hash <= top")
    wanted = broadcast_if_small(sketch.select("hash").distinct())
    candidates = stored(hashes.join(wanted, "hash", "left_semi").select("doc_id").distinct(), "candidates")

    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    held = _shingles(candidate_texts.select("doc_id", _words("text").alias("words")), ["doc_id"], shingle_words)
    same = [F.col(f"d.{p}").eqNullSafe(F.col(f"i.{p}")) for p in parts]
    pairs = held.withColumn("hash", F.xxhash64(*parts)).alias("d").join(
        broadcast_if_small(shingles.drop("in_sketch")).alias("i"), [F.col("d.hash") == F.col("i.hash"), *same]
    )
    shared = pairs.select("doc_id", "item", "item_id", "n", "needed", "i.hash", *[f"i.{p}" for p in parts]).distinct()
    counts = shared.groupBy("doc_id", "item", "item_id", "n", "needed").agg(F.count("*").alias("shared_shingles"))
    return counts.where("shared_shingles >= needed").select(
        "doc_id", "item_id", F.col("n").alias("item_shingles"), "shared_shingles", (F.col("shared_shingles") / F.col("n")).alias("containment")
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. They are told apart by text, whatever their doc_id."""
    text = F.xxhash64("text")
    found = contained_items(documents.select(text.alias("doc_id"), "text"), benchmark, **parameters)
    found = stored(found.select(F.col("doc_id").alias("_text")).distinct(), "contaminated-texts")
    return documents.join(broadcast_if_small(found), text == F.col("_text"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share contained."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
