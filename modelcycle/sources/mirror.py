"""The JSON-line mirror files written next to the logging database.

Mirror lines arrive as a table of ``(file, line_no, line)``.  A line is a
record only when it is one complete JSON object; anything else (empty,
truncated, stray text) is kept aside with its file and line number.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import strip_ws
from ..functions.timecol import text_as_utc
from ..operators.joins import join_stats

PREDICTION_FIELDS = (
    "ts STRING, variant STRING, location STRING, sqft STRING, bhk STRING, bath STRING, "
    "prediction STRING, prediction_time_ms STRING, session_id STRING, user_ip STRING, "
    "prediction_id STRING, db_error STRING")
FEEDBACK_FIELDS = (
    "ts STRING, prediction_id STRING, feedback_type STRING, feedback_value STRING, "
    "feedback_text STRING, user_ip STRING, db_error STRING")


def _typed(fields: str) -> str:
    return ", ".join(":".join(f.split()) for f in fields.split(","))


def parse_json_line(line: Column, fields: str) -> tuple[Column, Column]:
    """``(struct, is_record)``: the parsed fields (all text) and whether the line is one JSON object."""
    # As the only element of an array, an object with anything before or after it is malformed or not alone.
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{_typed(fields)}>>",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    body = strip_ws(line)
    ok = (F.size(found) == 1) & found.getItem(0).isNotNull() & body.startswith("{") & body.endswith("}")
    ok = F.coalesce(ok, F.lit(False))
    return F.when(ok, found.getItem(0)), ok


def _num(c: Column, kind: str) -> Column:
    # JSON numbers arrive as their text; keep values as written.
    return c.try_cast(kind)


def prediction_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, malformed)`` from the lines of ``*predictions.jsonl`` files."""
    src = lines.where(F.col("file").endswith("predictions.jsonl"))
    j, ok = parse_json_line(F.col("line"), PREDICTION_FIELDS)
    parsed = src.select("file", "line_no", "line", j.alias("j"), ok.alias("ok"))
    records = parsed.where("ok").select(
        "file", "line_no", text_as_utc(F.col("j.ts")).alias("ts"), F.col("j.variant").alias("variant"),
        F.col("j.location").alias("location"), _num(F.col("j.sqft"), "double").alias("sqft"),
        _num(F.col("j.bhk"), "int").alias("bhk"), _num(F.col("j.bath"), "int").alias("bath"),
        _num(F.col("j.prediction"), "double").alias("prediction"),
        _num(F.col("j.prediction_time_ms"), "double").alias("prediction_time_ms"),
        F.col("j.session_id").alias("session_id"), F.col("j.user_ip").alias("user_ip"),
        _num(F.col("j.prediction_id"), "bigint").alias("prediction_id"),
        F.col("j.db_error").alias("db_error"))
    malformed = parsed.where(~F.col("ok")).select("file", "line_no", "line")
    return records, malformed


def valid_records(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of ``*<kind>.jsonl`` files that are complete JSON objects, with their ts, id and error."""
    fields = PREDICTION_FIELDS if kind == "predictions" else FEEDBACK_FIELDS
    src = lines.where(F.col("file").endswith(f"{kind}.jsonl"))
    j, ok = parse_json_line(F.col("line"), fields)
    return src.where(ok).select(
        "file", "line_no", text_as_utc(j["ts"]).alias("ts"),
        j["prediction_id"].try_cast("bigint").alias("prediction_id"),
        j["db_error"].alias("db_error"), F.col("line").alias("record"))


def numbered_lines(spark: SparkSession, root: str, ending: str = ".jsonl") -> DataFrame:
    """``file, line_no, line`` of all text files below ``root`` with this ending.

    ``file`` is the path below ``root``, and lines count from 1.  A folder with
    the ending is one file, if a job wrote it as one part.  A large file
    is read by several tasks: each numbers the lines of its blocks, and the
    lines of earlier blocks are then added.  Without any file there are no rows.
    """
    try:
        text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "file string, line_no bigint, line string")
    folder = urlparse(root).path.rstrip("/") + "/"
    below = F.substr(F.col("_metadata.file_path"), F.locate(folder, F.col("_metadata.file_path")) + len(folder))
    path = F.regexp_extract(below, rf"^(.*{re.escape(ending)})(/[^/]*)?$", 1)
    lines = text.select(path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("path").alias("_path"), F.col("block").alias("_block"), "first",
                           F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    numbered = join_stats(lines, blocks, (F.col("path") == F.col("_path")) & (F.col("block") == F.col("_block")), "inner")
    return numbered.where(F.col("path") != "").select(F.col("path").alias("file"), (F.col("nth") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def scan_json_log(spark: SparkSession, root: str, kind: str = "predictions") -> tuple[DataFrame, DataFrame]:
    """``(records, malformed)`` read straight from the ``*<kind>.jsonl`` files below ``root``.

    Lines are parsed as the mirror table's lines are: complete JSON objects
    only, anything else goes to ``malformed`` with its file and line number.
    A folder without such files gives two empty frames.
    """
    lines = numbered_lines(spark, root, f"{kind}.jsonl")
    if kind == "predictions":
        return prediction_records(lines)
    j, ok = parse_json_line(F.col("line"), FEEDBACK_FIELDS)
    parsed = lines.select("file", "line_no", "line", j.alias("j"), ok.alias("ok"))
    records = parsed.where("ok").select("file", "line_no", text_as_utc(F.col("j.ts")).alias("ts"),
                                        *[F.col(f"j.{c}").alias(c) for c in
                                          ("prediction_id", "feedback_type", "feedback_value",
                                           "feedback_text", "user_ip", "db_error")])
    return records, parsed.where(~F.col("ok")).select("file", "line_no", "line")


def append_json(df: DataFrame, path: str) -> None:
    """Append records as JSON lines (the mirror's own format)."""
    df.write.mode("append").json(path)
