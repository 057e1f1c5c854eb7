"""Results do not depend on partitioning; the split is disjoint, complete and stable."""

from __future__ import annotations

from pyspark.sql import functions as F

from modelcycle.operators import cleaning as cl
from modelcycle.operators import experiments as ex
from modelcycle.operators import features as ft
from modelcycle.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_ignores_partitioning(spark, odd_dir):
    raw = Tables(spark, odd_dir).raw_listings().where(F.col("source_key") == "data/raw/train_V7.csv")
    a = cl.clean(raw)
    b = cl.clean(raw.repartition(13, "price").sortWithinPartitions(F.rand(3)))
    assert _rows(a) == _rows(b)


def test_decision_ignores_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    a = ex.promotion_decision(t.predictions(), t.feedback(), "2026-11-20")
    b = ex.promotion_decision(t.predictions().repartition(11), t.feedback().repartition(5), "2026-11-20")
    assert _rows(a) == _rows(b)


def test_split_disjoint_complete_stable(spark, odd_dir):
    ids = Tables(spark, odd_dir).raw_listings().select("listing_id").distinct()
    one = ft.with_split(ids).select("listing_id", "split")
    two = ft.with_split(ids.repartition(9)).select("listing_id", "split")
    assert _rows(one) == _rows(two)
    counts = {r.split: r["count"] for r in one.groupBy("split").count().collect()}
    assert sum(counts.values()) == ids.count()
    assert 0.15 < counts["test"] / sum(counts.values()) < 0.25
