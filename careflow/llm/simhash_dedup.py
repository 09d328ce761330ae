"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits of a fingerprint are cut into blocks. Two fingerprints that differ
in at most ``max_distance`` bits agree on all but that many blocks, so they
share a key made of the remaining blocks. Fingerprints meet on those keys, and
the Hamming distance of each meeting pair is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.components import connected_components, unite
from careflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Blocks of 10 or 11 bits; with three allowed differences a key has three blocks, 32 bits.
BLOCKS = 6
# Members of one key compared in one task; larger keys are compared part against part.
PART_ROWS = 4000
_SLICE = 255 * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; zero without a word.

    Words are separated by ASCII white space, A-Z count as a-z and repeated
    shingles count each time. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    digest = xxhash.xxh64_intdigest
    count = len(words) - width + 1
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SLICE):
        part = hashes[start : start + _SLICE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        # Sums of 255 bits fit a byte, which keeps the addition vectorised.
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) of every row; a null text counts as empty in its fingerprint ``fp``."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), of_text("text").alias("fp"))


def block_masks(blocks: int = BLOCKS, max_distance: int = MAX_DISTANCE) -> list[int]:
    """Signed 64-bit masks, one for each choice of blocks that a close pair may share."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    single = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(single, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that hold together the linked rows of each key, among rows sorted by key."""
    ends, root = np.searchsorted(keys, keys, side="right"), np.arange(len(keys))
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < ends[rows]]):
        bits = np.bitwise_count((fps[rows] ^ fps[rows + step]).view(np.uint64))
        close = rows[bits <= max_distance]
        unite(root, close, close + step)
        step += 1
    moved = root != np.arange(len(keys))
    return nodes[moved], nodes[root[moved]]


def fingerprint_links(unique: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``unique`` has one row (fp, node) per fingerprint. Within a key only the
    edges that hold its connected rows together are returned, not every pair. A
    key with more than ``PART_ROWS`` members is cut into parts, and every two
    parts are compared in a task of their own.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(block_masks(blocks, max_distance))])
    met = unique.select("fp", "node", F.explode(masks).alias("k")).select("fp", "node", "k.mask", "k.bits")
    # Counted before the shuffle and joined back, so that no task has to hold all members of a busy key.
    met = met.join(met.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1"), ["mask", "bits"])
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    against = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least("own", j).alias("p"), F.greatest("own", j).alias("q")))
    met = met.select("fp", "node", "mask", "bits", parts.alias("parts"), own.alias("own"))
    met = met.select("fp", "node", F.explode(against).alias("t"), "mask", "bits")
    met = met.select("fp", "node", F.xxhash64("mask", "bits", "t.p", "t.q").alias("key"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            last = np.searchsorted(rows["key"].values, rows["key"].values[-1])
            rest = rows.iloc[last:]  # its key may go on in the next batch
            yield linked(rows.iloc[:last])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _links(rows["key"].values, rows["fp"].values, rows["node"].values, max_distance)
        return pd.DataFrame({"a": a, "b": b})

    return met.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long").distinct()


def _grouped(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """(fp, group): the same group for all fingerprints that are linked, directly or over others."""
    unique = stored(prints.select("fp").distinct(), "unique-fingerprints")
    groups = connected_components(fingerprint_links(unique.withColumn("node", F.col("fp")), max_distance, blocks))
    return stored(unique.join(groups, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("component", "fp").alias("group")), "fingerprint-groups")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    blocks: int = BLOCKS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_distance`` bits. Copies share a fingerprint and are
    compared once. Texts without a word (null, empty, white space) have
    fingerprint zero and so form one group with each other. Rows that repeat a
    doc_id are all returned. ``component_id`` is null where no row of a group has a doc_id. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("lowest")).join(_grouped(prints, max_distance, blocks), "fp")
    component = lowest.groupBy("group").agg(F.min("lowest").alias("component_id"))
    of_print = stored(lowest.join(component, "group").select("fp", "component_id"), "fingerprint-components")
    text = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return prints.join(of_print, "fp").select("doc_id", text, "component_id")


def keep_one_of_each_group(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    blocks: int = BLOCKS,
) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest doc_id. All columns are returned.

    A row without a doc_id stays only where its group has no other. Different texts stay apart whatever their doc_id. Of
    rows that repeat both doc_id and text, one stays.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = prints.groupBy("fp").agg(first).join(_grouped(prints, max_distance, blocks), "fp").groupBy("group").agg(F.min("first").alias("first"))
    kept = stored(kept.select(F.col("first.doc_id").alias("_doc_id"), F.col("first.text_hash").alias("_hash")), "kept-documents")
    rows = documents.withColumn("_text_hash", F.xxhash64("text"))
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_doc_id"]) & (rows["_text_hash"] == kept["_hash"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "_text_hash"]).select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
