"""Secrets in texts, with a ledger of what has been scanned.

A text is known by the SHA-256 of its content.  The ledger holds one row for each text and rule that met, so
that a text is scanned once however many documents and versions carry it, and a new version of a rule
reads every text once more, for that rule only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.session import data_work_dir

_LEDGER = "blob binary, rule string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned credentials, access key ids, and long hexadecimal numbers.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)


def spans(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Start and end (exclusive) of a rule's matches, in code points."""
    if rule.group == 0 and rule.pattern.endswith("]+"):  # such a run is found in full or not at all
        least = rule.least - len(rule.pattern.partition("[")[0])
        return [m.span() for m in re.finditer(f"{rule.pattern[:-1]}{{{least},}}", text, re.ASCII)]
    return [m.span() for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least]


def find_secrets(docs: DataFrame, ledger: str, *, rules: Sequence[Rule] = RULES, text_col: str = "text",
                 columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The given columns of every row of ``docs``, and ``secrets``: structs of ``start``, ``place``, ``kind`` and ``end``.

    ``secrets`` are sorted by start, then by the rule's place in ``rules``, and count code points.  Missing and
    clean texts have an empty array.  ``ledger`` is a folder that all executors share; it is made if it is missing
    and grows by what this call scans.  Texts that are in it already aren't read by any rule again.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    known = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    due = F.array_except(F.array(*(F.lit(r.name) for r in rules)), F.coalesce("known", F.array().cast("array<string>")))
    unseen = (docs.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.any_value("text").alias("text"))
              .join(known, "blob", "left").select("blob", "text", due.alias("due")).where(F.size("due") > 0))
    by_name = {r.name: r for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out = [(blob, name, [{"start": a, "end": b} for a, b in spans(by_name[name], text.as_py())])
                   for blob, text, due in zip(batch["blob"].to_pylist(), batch["text"], batch["due"].to_pylist(), strict=True) for name in due]
            blobs, names, found = zip(*out, strict=True) if out else ((), (), ())
            yield pa.record_batch({"blob": pa.array(blobs, pa.binary()), "rule": pa.array(names, pa.string()), "spans": pa.array(found, kind)})

    unseen.mapInArrow(scan, _LEDGER).write.mode("append").parquet(ledger)
    place = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    found = (spark.read.schema(_LEDGER).parquet(ledger).where(F.size("spans") > 0).where(F.col("rule").isin(list(by_name)))
             .select("blob", "rule", F.explode("spans").alias("span"))
             .select("blob", F.struct(F.col("span.start").alias("start"), place[F.col("rule")].alias("place"),
                                      F.substring_index("rule", "@", 1).alias("kind"), F.col("span.end").alias("end")).alias("secret"))
             .groupBy(F.col("blob").alias("found_in")).agg(F.array_sort(F.collect_set("secret")).alias("secrets")))
    return (docs.select(F.struct(*columns).alias("row"), blob.alias("blob"))
            .join(found, F.col("blob") == F.col("found_in"), "left")
            .select("row.*", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets")))


def hidden(text: str, starts: Iterable[int], ends: Iterable[int], sign: str) -> str:
    """``text`` with ``sign`` for each character of the spans, which are sorted by start and may overlap."""
    parts, done = [], 0
    for start, end in zip(starts, ends, strict=True):
        if end > done:
            start = max(start, done)
            parts += [text[done:start], sign * (end - start)]
            done = end
    return "".join([*parts, text[done:]])


def mask(text: Column, secrets: Column, sign: str = "*") -> Column:
    """The text with every character of a secret replaced, so that its length stays.  A missing text stays missing."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([hidden(text, a, b, sign) if len(a) else text for text, a, b in zip(texts, starts, ends, strict=True)], dtype=object)

    return masked(text, F.transform(secrets, lambda s: s["start"]), F.transform(secrets, lambda s: s["end"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, where they are, and a digest to compare versions by.

    The ledger stays with what jobs keep about ``data_dir``, so that the next call scans new texts only.
    """
    found = find_secrets(read(spark, data_dir, "documents"), data_work_dir(spark, data_dir, "secret_ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))
