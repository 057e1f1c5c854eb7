"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.llm.tokens import Counter, tokenizer_spec

#: Characters of text that are counted together.
TOGETHER = 1 << 21


def count_tokens(docs: DataFrame, spec: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs``.

    ``spec`` is the content of a byte-level ``tokenizers`` file.  Counts are those of the library without
    added special tokens.  Missing texts count as empty and have no tokens; other columns are ignored.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(spec)
        for batch in batches:
            counts, some, size = [], [], 0
            for text in batch["text"]:
                some.append(text.as_py())
                size += len(some[-1])
                if size >= TOGETHER:
                    counts += counter.count(some)
                    some, size = [], 0
            counts += counter.count(some)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        of, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 512 tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer_spec("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
