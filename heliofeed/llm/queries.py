"""Corpus jobs over the tables of a folder, with production parameters.

Each takes a session and the folder that holds ``documents.parquet`` and
``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.llm.curve_packing import pack_along_curve
from heliofeed.llm.digest_index import DigestIndex
from heliofeed.llm.licences import find_licences
from heliofeed.llm.mixing import mix_sources
from heliofeed.llm.packing import pack_documents
from heliofeed.llm.phrases import find_phrases
from heliofeed.llm.quality_model import score_quality, train_quality_model
from heliofeed.llm.quality_rules import judge_quality
from heliofeed.llm.repeats import remove_repeats
from heliofeed.llm.secret_scan import BASE_RULES, find_secrets
from heliofeed.llm.similar_sets import near_duplicates
from heliofeed.llm.token_alignment import align_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

#: Rows that a Python task gets at once; texts can be long.
BATCH_ROWS = 1_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    return near_duplicates(read(spark, folder, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in as few sequences of 2048 as possible."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occur earlier in the corpus."""
    return remove_repeats(read(spark, folder, "documents"), with_text=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by target weight takes from each document."""
    return mix_sources(read(spark, folder, "documents")).drop("copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with its text, by a new digest index."""
    return DigestIndex(spark).add(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the credentials, keys and tokens in each document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = [r.kind for r in BASE_RULES]
    found = find_secrets(read(spark, folder, "documents"))
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of the quality rules for each document."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return judge_quality(read(spark, folder, "documents"), trusted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by a classifier that learned from two thirds of the labels.

    The other third, by the checksum of the document id, is held out to measure
    the classifier: neither its labels nor its texts are used in the fit.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out)
    prior = labels.agg(F.avg("quality")).first()[0]
    model = train_quality_model(docs.where(~held_out), labels.where("quality = 1"), 0.5 if prior is None else prior)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def neighbour_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in full sequences of 4096, next to documents with similar words."""
    return pack_along_curve(read(spark, folder, "documents"), tokenizer_path())


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in each document."""
    return align_tokens(read(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE), tokenizer_path(PIECE_MODEL_FILE))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_phrases(read(spark, folder, "documents"))
