"""The writes jobs perform: CSV round trip, reports, requests, quarantine and logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from modelcycle.plans import drift, listings, logs, serving


def test_clean_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    clean = listings.clean_listings(spark, sf001, output_path=out)
    back = spark.read.schema("location string, total_sqft double, bath double, price double, bhk int") \
        .option("header", True).csv(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
    listings.clean_listings(spark, sf001, output_path=out)       # replaces, does not add
    assert spark.read.option("header", True).csv(out).count() == clean.count()


def test_drift_report_and_retraining_request(spark, sf001, tmp_path):
    report, events = str(tmp_path / "report"), str(tmp_path / "retrain")
    out = drift.drift_check(spark, sf001, report_path=report, events_path=events)
    assert spark.read.json(report).count() == 4
    if out.first().action == "trigger_retraining":
        drift.drift_check(spark, sf001, events_path=events)
        assert spark.read.parquet(events).count() == 1


def test_feedback_accepted_and_quarantined(spark, sf001, tmp_path):
    acc, quar = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    out = logs.ingest_feedback(spark, sf001, accepted_path=acc, quarantine_path=quar)
    logs.ingest_feedback(spark, sf001, accepted_path=acc, quarantine_path=quar)
    assert spark.read.parquet(acc).count() == out.where("reject_reason IS NULL").count()
    q = spark.read.parquet(quar)
    assert q.count() == out.where("reject_reason IS NOT NULL").count()
    assert q.where(F.col("reject_reason").isNull()).count() == 0


def test_malformed_mirror_lines_kept_aside(spark, sf001, tmp_path):
    side = str(tmp_path / "malformed")
    good = logs.read_log_mirror(spark, sf001, malformed_path=side).count()
    bad = spark.read.parquet(side)
    total = spark.read.parquet(os.path.join(sf001, "log_lines.parquet")) \
        .where(F.col("file").endswith("predictions.jsonl")).count()
    assert good + bad.count() == total and bad.count() > 0


def test_batch_scoring_logs_once(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    scored = serving.batch_score_requests(spark, sf001, log_path=path)
    serving.batch_score_requests(spark, sf001, log_path=path)
    log = spark.read.parquet(path)
    assert log.count() == scored.where("error_type IS NULL").count()
    assert "date" in log.columns
    assert spark.read.parquet(path + "_features").count() == log.count()
    errors = spark.read.parquet(path + "_errors").agg(F.sum("value")).first()[0]
    assert errors == scored.where("error_type IS NOT NULL").count()


def test_json_log_files_scan(spark, tmp_path):
    from modelcycle.sources.mirror import append_json, scan_json_log
    folder = tmp_path / "mirror"
    folder.mkdir()
    # Made-up mirror lines: two records, a truncated one and stray text.
    (folder / "predictions.jsonl").write_text(
        '{"ts": "2026-11-20 10:11:12.5", "variant": "v", "sqft": 1200.0, "prediction_id": 7}\n'
        '{"ts": "2026-11-20 10:11:13", "variant": "v", "db_error": "refused"}\n'
        '{"ts": "2026-11-20 10:11:14", "vari\n'
        'Traceback (most recent call last):\n')
    records, malformed = scan_json_log(spark, str(folder))
    assert records.count() == 2 and malformed.count() == 2
    assert {r.db_error for r in records.collect()} == {None, "refused"}
    out = tmp_path / "copy"
    append_json(records.drop("file", "line_no").withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")),
                str(out))
    lines = spark.read.text(str(out)).count()
    assert lines == 2
    missing, _ = scan_json_log(spark, str(tmp_path / "nothing"))
    assert missing.count() == 0
