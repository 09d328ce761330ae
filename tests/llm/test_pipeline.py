"""The pipeline on a table with nulls and repeated texts."""

from pyspark.sql import functions as F

from careflow.llm.storage import stored
from corpus_pipeline import STAGES


def test_stages_keep_the_columns_of_documents(spark, odd):
    source = spark.read.parquet(f"{odd}/documents.parquet")
    docs, counts = source, [source.count()]
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "stage")
        assert docs.columns == source.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    last = stored(STAGES[-1][1](spark, docs, odd), "stage")
    assert last.columns == [*source.columns, "shard", "slot"] and last.count() == counts[4]


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, odd), "stage")
    assert docs.count() == 0


def test_documents_without_own_ids_or_labels(spark, odd):
    source = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) > 200").dropDuplicates(["text"])
    usual = apply_all(spark, source, odd)
    unnamed = apply_all(spark, source.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(7).cast(source.schema["doc_id"].dataType))), odd)
    assert {r["lang"] for r in usual} == {r["lang"] for r in unnamed}
    assert abs(len(usual) - len(unnamed)) <= 0.1 * len(usual)
    assert len(apply_all(spark, source.withColumn("lang", F.lit(None).cast("string")), odd)) >= len(usual) * 0.9


def apply_all(spark, docs, folder):
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs.collect()
