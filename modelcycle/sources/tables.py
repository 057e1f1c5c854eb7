"""Explicit schemas and readers for the lifecycle tables.

Every table is read with a fixed schema (no inference) from
``<data_dir>/<name>.parquet``, which may be one file or a folder of files.
Filters and projections applied by callers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_listings": (
        "listing_id BIGINT, area_type STRING, availability STRING, location STRING, "
        "size STRING, society STRING, total_sqft STRING, bath DOUBLE, balcony DOUBLE, "
        "price DOUBLE, source_key STRING"),
    "score_requests": (
        "request_id BIGINT, ts TIMESTAMP, session_id STRING, user_ip STRING, "
        "total_sqft STRING, location STRING, bhk STRING, bath STRING"),
    "prediction_logs": (
        "id BIGINT, ts TIMESTAMP, variant STRING, location STRING, sqft DOUBLE, bhk INT, "
        "bath INT, prediction DOUBLE, prediction_time_ms DOUBLE, session_id STRING, "
        "user_ip STRING"),
    "feature_logs": "id BIGINT, prediction_id BIGINT, features STRING, ts TIMESTAMP",
    "user_feedback": (
        "id BIGINT, prediction_id BIGINT, feedback_type STRING, feedback_value DOUBLE, "
        "feedback_text STRING, feedback_ts TIMESTAMP, user_ip STRING, session_id STRING"),
    "log_lines": "file STRING, line_no BIGINT, line STRING",
    "object_keys": "key STRING, size_bytes BIGINT, last_modified TIMESTAMP, etag STRING",
    "host_samples": (
        "sample_ts TIMESTAMP, host STRING, variant STRING, metric STRING, value DOUBLE"),
}

# Tables whose repeated ids are identical copies of one record.
ID_COLUMNS = {"prediction_logs": "id", "feature_logs": "id", "user_feedback": "id"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one lifecycle table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def once_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one row per id of a log whose repeated ids are identical copies.

    Apply filters first: because copies are identical, a row filter keeps or
    drops all copies alike, and filtering before the shuffle lets the
    predicate reach the scan.
    """
    return df.dropDuplicates([id_col])


class Tables:
    """The lifecycle tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw_listings(self) -> DataFrame:
        return self.read("raw_listings")

    def score_requests(self) -> DataFrame:
        return self.read("score_requests")

    def predictions(self) -> DataFrame:
        return self.read("prediction_logs")

    def feature_docs(self) -> DataFrame:
        return self.read("feature_logs")

    def feedback(self) -> DataFrame:
        return self.read("user_feedback")

    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    def object_keys(self) -> DataFrame:
        return self.read("object_keys")

    def host_samples(self) -> DataFrame:
        return self.read("host_samples")
