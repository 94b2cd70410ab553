"""N-gram counts of the quality rules."""

from pyspark.sql import functions as F

from heliofeed.llm import quality_rules


def test_every_trusted_document_is_counted_once(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id").where("doc_id < 25000")
    trusted, _ = quality_rules.ngram_counts(docs, labels.union(labels))
    _, expected = quality_rules.ngram_counts(docs.where("doc_id < 25000"), labels)
    assert (trusted == expected).all()
