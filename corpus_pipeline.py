"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has left and returns those that it leaves, with the columns
of the documents table; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm import leaks, packing, secret_scan, simhash, toxicity
from modelcycle.llm.corpus import DOCUMENT_COLUMNS, read
from modelcycle.llm.tokens import tokenizer_spec
from modelcycle.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is nearer to none than to the first grade."""
    model = toxicity.fit_severity(docs, read(spark, sf_dir, "labels"), grade_col="toxic")
    return toxicity.severity(docs.select(DOCUMENT_COLUMNS), model).where("severity < 0.5").drop("severity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id are one document, and one of them stays.  Rows without an id all stay, as no result can name them.
    """
    keyed = docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("text_key"))
    found = simhash.near_duplicates(keyed, shingle=3, max_distance=3, columns=["text_key"])
    first = found.where("doc_id = component_id").groupBy("doc_id").agg(F.min("text_key").alias("text_key"))
    named = keyed.join(first, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    return named.select(DOCUMENT_COLUMNS).union(docs.where("doc_id is null").select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return leaks.without_passages(docs.select(DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with asterisks in place of secrets."""
    found = secret_scan.find_secrets(docs, run_dir(spark, "secrets"), columns=DOCUMENT_COLUMNS)
    return found.withColumn("text", secret_scan.mask(F.col("text"), F.col("secrets"))).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_spec("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each to the stored result of the one before."""
    docs, folder = read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
