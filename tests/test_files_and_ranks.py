"""Jobs that read files in place, the cleaning report, and ranks over many small pieces."""

from __future__ import annotations

import csv
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelcycle.operators.quantiles import exact_quantiles
from modelcycle.operators.ranking import totals_before
from modelcycle.plans import listings, logs, reports
from modelcycle.sources.mirror import numbered_lines
from modelcycle.sources.sink import append_new, overwrite_batch
from modelcycle.sources.tables import Tables

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql, key", [
    (reports.feedback_latency, reports.FEEDBACK_LATENCY_SQL, ["variant", "feedback_type"]),
    (reports.residual_plot_bins, reports.RESIDUAL_PLOT_BINS_SQL, ["variant", "bin"]),
])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def test_csv_files_are_cleaned_one_by_one(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).raw_listings().toPandas()
    keys = sorted(raw.source_key.unique())[-2:]
    for key in keys:
        path = tmp_path / key
        path.parent.mkdir(parents=True, exist_ok=True)
        raw[raw.source_key == key].drop(columns=["listing_id", "source_key"]).to_csv(path, index=False)
    out = str(tmp_path / "clean")
    for _ in range(2):  # the second run replaces the first one's files
        got = listings.preprocess_csv_files(spark, [str(tmp_path / key) for key in keys], out)
    names = ["location", "total_sqft", "bath", "price", "bhk"]
    for key in keys:
        want = sorted(map(tuple, listings.clean_listings(spark, sf001, key).select(names).collect()))
        assert sorted(map(tuple, got.where(F.col("source_key") == key).select(names).collect())) == want
        assert spark.read.option("header", True).csv(f"{out}/{key.rpartition('/')[2]}").count() == len(want)


def test_csv_text_is_kept_as_it_is(spark, tmp_path):
    text = ' "Green, Park"\nPhase 2 '
    path = tmp_path / "train_V3.csv"
    with open(path, "w", newline="") as file:
        rows = csv.writer(file)
        rows.writerow(["area_type", "availability", "location", "size", "society", "total_sqft", "bath", "balcony", "price"])
        rows.writerows([["a", "b", text, "2 BHK", "c", str(1000 + i), "2", "1", "50"] for i in range(12)] + [["NA"] * 9])
    got = {(r.source_key, r.location) for r in listings.read_listing_csv(spark, str(path)).collect()}
    assert got == {("train_V3.csv", text), ("train_V3.csv", None)}


def test_cleaning_report(spark, sf001):
    rows = listings.cleaning_report(spark, sf001).collect()
    files = {}
    for row in sorted(rows, key=lambda r: (r.source_key, r.position)):
        files.setdefault(row.source_key, []).append(row)
    lines = {r.source_key: r["count"] for r in Tables(spark, sf001).raw_listings().groupBy("source_key").count().collect()}
    assert {key: steps[0].lines_in for key, steps in files.items()} == lines
    for steps in files.values():
        assert [s.position for s in steps] == [1, 2, 3, 4, 5, 6]
        assert all(a.kept == b.lines_in for a, b in zip(steps, steps[1:], strict=False))
        assert all(s.kept == s.lines_in - s.dropped >= 0 for s in steps)
    key = max(files)
    assert files[key][-1].kept == listings.clean_listings(spark, sf001, key).count()


def test_lines_of_a_split_file_are_numbered_as_in_the_file(spark, tmp_path):
    rng = random.Random(1)
    lines = [("x" * rng.randrange(200)) + str(i) for i in range(4000)]
    (tmp_path / "host a").mkdir()
    (tmp_path / "host a" / "predictions.jsonl").write_text("\n".join(lines) + "\n")
    (tmp_path / "other.txt").write_text("not a log\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = numbered_lines(spark, str(tmp_path))
        assert found.select(F.spark_partition_id()).distinct().count() > 4
        assert sorted((r.line_no, r.line) for r in found.collect()) == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tail_of_log_files(spark, tmp_path):
    # Made-up log lines: records, an empty one, a truncated one and a record with a NaN token.
    texts = {"h1": ['{"ts":"2026-11-01 10:00:00"}', "", '{"ts":"2026', '{"sqft":NaN}', '{"ts":"2026-10-01 00:00:00"}'], "h2": [""]}
    for host, lines in texts.items():
        (tmp_path / host).mkdir()
        (tmp_path / host / "predictions.jsonl").write_text("\n".join(lines) + "\n")
    tail = lambda root, **more: sorted((r.file, r.line_no, r.record) for r in logs.tail_log_files(spark, str(root), **more).collect())
    assert tail(tmp_path, n=2) == [("h1/predictions.jsonl", 4, '{"sqft":NaN}'), ("h1/predictions.jsonl", 5, texts["h1"][4])]
    assert len(tail(tmp_path)) == 3
    assert tail(tmp_path, n=0) == tail(tmp_path, kind="feedback") == tail(tmp_path / "nothing") == []


def test_totals_and_quantiles_of_a_busy_group(spark):
    rng = np.random.default_rng(6)
    values = {"busy": 1 + rng.integers(0, 5000, 6000) / 1e6, "small": rng.normal(size=7), None: np.arange(5.0)}  # busy: all in one bucket
    rows = [(key, float(v), i) for key, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, v double, i int").repartition(6)
    got = {(r.k, r.i): r.before for r in totals_before(df, ["k"], ["v", "i"]).collect()}
    for key, vs in values.items():
        assert [got[key, i] for i in np.lexsort((np.arange(len(vs)), vs))] == list(range(len(vs)))
    found = {(r.k, r.q): r.v for r in exact_quantiles(df, ["k"], "v", (0.5, 0.99)).collect()}
    for key in ("busy", "small"):
        assert [found[key, q] for q in (0.5, 0.99)] == pytest.approx(np.quantile(values[key], [0.5, 0.99]))


@pytest.mark.parametrize("write", [
    lambda rows, path: append_new(rows, path, ["id"], partition_by=["day"]),
    lambda rows, path: overwrite_batch(rows, path, 0, ["day"]),
])
def test_each_partition_is_written_as_one_file(spark, tmp_path, write):
    rows = spark.range(0, 300, 1, 6).withColumn("day", (F.col("id") % 3).cast("int"))
    write(rows, str(tmp_path / "log"))
    assert len(list((tmp_path / "log").rglob("part-*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "log")).groupBy("day").count().orderBy("day").collect() == [(d, 100) for d in range(3)]
