"""Mix documents of several sources to target weights.

The words of each source, in a fixed order of its documents, are cut into
blocks of equal length. The mix is a row of slots, grouped into output shards.
For each shard it is drawn how many slots every source fills; a source's slots
walk through its blocks in pseudorandom order, and start over after a whole pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from careflow.llm.permutation import permuted
from careflow.llm.sharding import BUCKET_ROWS
from careflow.llm.storage import BROADCAST_ROWS, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
SEED = 7


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: int = MAX_PASSES) -> list[float]:
    """Share ``total`` by weight, with no source above ``max_passes`` times its size.

    What a full source cannot take is shared by weight among the others, until none is above its limit.
    """
    out, left, open_ = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] >= max_passes * sizes[k]}
        for k in full or open_:
            out[k] = float(max_passes * sizes[k]) if full else unit * weights[k]
            left -= out[k]
        open_ -= full or open_
    return out


def _source_table(sized: DataFrame, weights: Sequence[float], share: float) -> pd.DataFrame:
    """One row per source, in code-point order with null last. The number of sources must suit the driver."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in rows]
    weight = [w for w, _ in zip(cycle(weights), rows, strict=False)]
    table = pd.DataFrame({"source_no": range(len(rows)), "source": [r["source"] for r in rows], "source_size": sizes})
    table["target"] = targets(sizes, weight, share * sum(sizes))
    table["blocks"] = [-(-s // BLOCK_WORDS) for s in sizes]
    # Slots that carry the target, as the last block of a source may be short.
    table["slots"] = [t * b / s if s else 0.0 for t, b, s in zip(table["target"], table["blocks"], sizes, strict=True)]
    return table


def _positions(sized: DataFrame, rows: int) -> DataFrame:
    """Add ``start``: how many words of the source stand before the document."""
    buckets = max(1, -(-rows // BUCKET_ROWS))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    totals = sized.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(offsets, ["source_no", "bucket"]).withColumn("start", F.col("offset") + F.col("before")).drop("bucket", "before", "offset")


def _drawn_blocks(spark: SparkSession, sources: pd.DataFrame, seed: int) -> DataFrame:
    """(source_no, block, pass): every slot of the mix with the block it holds."""
    slots, share = sources["slots"].to_numpy(), sources["slots"].to_numpy() / max(sources["slots"].sum(), 1)
    total = round(slots.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                # The whole part of each expected count is certain; the rest is drawn.
                counts = np.floor(share * size).astype(np.int64)
                rest = share * size - counts
                if left := size - counts.sum():
                    counts += np.random.default_rng([seed, shard]).multinomial(left, rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(counts)), "n": counts})

    shards = spark.range(-(-total // SHARD_SLOTS)).mapInPandas(draw, "shard long, source_no int, n long").where("n > 0")
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    # The drawn counts are few and small, the slots they stand for are many.
    spread = shards.withColumn("first", first).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "source_no")
    turns = spread.select("source_no", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("turn"))
    blocks = spark.createDataFrame(sources[["source_no", "blocks"]], "source_no int, blocks long")
    turns = turns.join(F.broadcast(blocks), "source_no").withColumn("pass", F.floor(F.col("turn") / F.col("blocks")))
    # Chance may draw a slot more than the passes allowed hold; such a slot stays empty.
    turns = turns.where(F.col("pass") < MAX_PASSES)
    key = F.xxhash64("source_no", "pass", F.lit(seed))
    return turns.select("source_no", "pass", permuted(F.pmod("turn", "blocks"), F.col("blocks"), key).alias("block"))


def mixed(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken, pieces.

    ``weights`` repeat over the sources in code-point order, null last; together
    the sources give ``share`` times all words, none more than ``MAX_PASSES``
    times its size. ``taken`` counts words, ``pieces`` lists them as (pass,
    from, to), word numbers with ``to`` exclusive. Documents without a word
    (null, empty) take part with size 0. Rows that repeat a doc_id are mixed
    each on its own. The result depends only on the data and ``seed``.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", words.alias("size")), "document-sizes")
    sources = _source_table(sized, weights, share)
    columns = "source_no int, source string, source_size long, target double"
    known = spark.createDataFrame([tuple(r) for r in sources[["source_no", "source", "source_size", "target"]].astype(object).itertuples(index=False)], columns)
    known = F.broadcast(known.withColumnRenamed("source", "name")) if len(sources) <= BROADCAST_ROWS else known.withColumnRenamed("source", "name")
    placed = stored(_positions(sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name"), sized.count()), "document-positions")

    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    spans = placed.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)).alias("block"))
    begin = F.greatest(F.col("block") * BLOCK_WORDS - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("start"), "size")
    pieces = spans.join(_drawn_blocks(spark, sources, seed), ["source_no", "block"]).select("source_no", "start", F.struct("pass", begin.alias("from"), end.alias("to")).alias("piece"))
    taken = pieces.groupBy("source_no", "start").agg(F.sum(F.col("piece.to") - F.col("piece.from")).alias("taken"), F.array_sort(F.collect_list("piece")).alias("pieces"))
    # A document without a word may share its start with the next one, but takes nothing.
    taken = taken.withColumn("filled", F.lit(True))
    return placed.withColumn("filled", F.col("size") > 0).join(taken, ["source_no", "start", "filled"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces"
    )


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, sizes: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of each text from every begin to its end; the text itself if that is all of them."""
    out = []
    for text, size, begin, end in zip(texts, sizes, begins, ends, strict=True):
        if (end - begin).sum() < size:
            words = text.encode("utf-8", "surrogatepass").split()
            text = b" ".join(w for b, e in zip(begin, end, strict=True) for w in words[b:e]).decode("utf-8", "surrogatepass")
        out.append(text)
    return pd.Series(out, dtype=object)


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` with a doc_id that tells different texts and sources apart, also where the given one is null or repeated."""
    return documents.withColumn("doc_id", F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.hex(F.xxhash64("source", "text"))))


def mixed_documents(documents: DataFrame, **parameters) -> DataFrame:
    """The mix as documents, with the columns of ``documents``: one row per document and pass.

    A document taken whole in a pass keeps its text. One taken in part has the
    words taken, in order, joined by a space. ``n_chars``, if there, is counted anew. Documents of which
    nothing is taken are left out. Documents need no doc_id, and may share one.
    """
    keyed = with_row_keys(documents.withColumn("_doc_id", F.col("doc_id"))).withColumnsRenamed({"doc_id": "_key", "_doc_id": "doc_id"})
    plan = mixed(keyed.select(F.col("_key").alias("doc_id"), "source", "text"), **parameters).where("taken > 0").select("doc_id", "size", F.explode(F.array_distinct("pieces.pass")).alias("pass"), "pieces")
    own = F.filter("pieces", lambda p: p["pass"] == F.col("pass"))
    plan = plan.select("doc_id", "size", own["from"].alias("begins"), own["to"].alias("ends"))
    plan = plan.withColumnsRenamed({"doc_id": "_key", "size": "_size", "begins": "_begins", "ends": "_ends"})
    # Equal rows have one key, and a share of the plan each.
    rows = keyed.dropDuplicates(["_key"]).join(plan, "_key").withColumn("text", _cut("text", "_size", "_begins", "_ends"))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return rows.select(documents.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with the target of its source."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "source")
