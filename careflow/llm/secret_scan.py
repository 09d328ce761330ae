"""Find secrets in document texts, scanning each distinct text once per rule version.

A ledger in the shared folder records, by content hash and rule version, what
was found in a text. A run scans only pairs that the ledger lacks, adds them,
and joins the findings back to every document that carries the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.llm.storage import shared_path, stored

# Kind, version and pattern of each rule, in the order in which spans of equal start are listed. A new
# pattern needs a new version. The last group is the secret; it must have the given number of characters.
RULES = (
    ("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", 1, r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", 1, r"([0-9a-f]{24,})", 24),
)
LEDGER = "blob binary, spans array<struct<start: bigint, end: bigint>>, rule string"


def _matches(kind: str, version: int, pattern: str, least: int) -> Column:
    """Matches of one rule in ``text``: rule, number, characters before it since the last match, own characters, whether it counts."""
    gaps, found, inner = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.regexp_extract_all("text", F.lit(pattern), F.lit(1))
    rule = f"{kind}-{version}"
    each = F.zip_with(
        F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("chars"))),
        inner,
        lambda s, secret: F.struct(F.lit(rule).alias("rule"), s["gap"].alias("gap"), s["chars"].alias("chars"), (F.length(secret) >= least).alias("counts")),
    )
    each = F.transform(each, lambda m, k: F.struct(m["rule"].alias("rule"), k.alias("k"), m["gap"].alias("gap"), m["chars"].alias("chars"), m["counts"].alias("counts")))
    due = F.array_contains("rules", rule)
    return F.when(due & F.col("text").rlike(pattern), each).otherwise(F.array().cast("array<struct<rule: string, k: int, gap: int, chars: int, counts: boolean>>"))


def scanned(documents: DataFrame, ledger: str, rules=RULES) -> tuple[DataFrame, DataFrame]:
    """Bring the ledger up to date with ``documents``; return their content hashes and the ledger.

    The first frame is (doc_id, blob) for every row; a null text counts as
    empty. The ledger has one row per blob and rule scanned, also where nothing
    was found. ``ledger`` is a path that only one run writes at a time; it need not exist.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    versions = stored(texts.select("doc_id", "blob"), "document-versions")
    spark.createDataFrame([], LEDGER).write.partitionBy("rule").mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)

    names = [f"{kind}-{version}" for kind, version, _, _ in rules]
    pairs = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).withColumn("rule", F.explode(F.array(*map(F.lit, names))))
    unseen = stored(pairs.join(known, ["blob", "rule"], "left_anti"), "unseen-pairs")
    due = unseen.groupBy("blob", "doc_id").agg(F.collect_set("rule").alias("rules"))
    # Hashing the narrow side spares sorting the texts.
    due = due.select(F.col("doc_id").alias("first_id"), F.col("blob").alias("due"), "rules").hint("shuffle_hash")
    rows = texts.join(due, (F.col("blob") == F.col("due")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    hits = rows.select("blob", F.explode(F.concat(*[_matches(*r) for r in rules])).alias("m")).select("blob", "m.*").distinct()
    upto = F.sum(F.col("gap") + F.col("chars")).over(Window.partitionBy("blob", "rule").orderBy("k"))
    spans = hits.withColumn("end", upto).where("counts").withColumn("start", F.col("end") - F.col("chars"))
    found = spans.groupBy("blob", "rule").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    done = unseen.join(found, ["blob", "rule"], "left").select("blob", F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"), "rule")
    done.write.partitionBy("rule").mode("append").parquet(ledger)
    return versions, spark.read.schema(LEDGER).parquet(ledger)


def secrets(documents: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``: spans as structs (start, kind_no, end), in that order.

    Positions count characters, ``end`` is exclusive, ``kind_no`` is the rule's
    place in ``rules``. Documents without a secret have an empty list.
    """
    versions, known = scanned(documents, ledger, rules)
    number = F.create_map(*[x for k, (kind, version, _, _) in enumerate(rules) for x in (F.lit(f"{kind}-{version}"), F.lit(k))])
    hits = known.where(F.col("rule").isin([f"{kind}-{version}" for kind, version, _, _ in rules]) & (F.size("spans") > 0))
    hits = hits.select("blob", number[F.col("rule")].alias("kind_no"), F.explode("spans").alias("s"))
    by_blob = hits.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("s.start", "kind_no", "s.end"))).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, kind_no: int, end: bigint>>")
    return versions.join(by_blob, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _number_of(kind_no: int) -> Column:
    """How many of ``spans`` are of one kind."""
    # The function takes the span alone: Spark fills a second parameter with the span's place in the list.
    return F.size(F.filter("spans", lambda s: s["kind_no"] == kind_no))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document, with a digest of the places."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"), shared_path(spark, "secret-ledger"))
    kinds = F.array(*[F.lit(kind) for kind, *_ in RULES])
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [_number_of(k).cast("long").alias(f"n_{kind}") for k, (kind, *_) in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))
