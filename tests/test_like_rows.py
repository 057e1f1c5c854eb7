"""Trees fitted on summed-up rows equal trees fitted on the rows, whatever their number."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from modelcycle.operators import training as tr
from modelcycle.operators.like_rows import WEIGHT, LikeRows, like_rows, steps
from modelcycle.plans import training as jobs


@pytest.fixture(scope="module")
def homes(spark):
    """Rows made up for the test: 6,000 homes of 20 sizes, half of them in one place."""
    rows = spark.range(6000).select(
        F.col("id").alias("listing_id"), (F.col("id") % 20 * 100.0).alias("area"), (F.col("id") % 2 * 1.0).alias("place"),
        (F.col("id") % 3).cast("int").alias("fold"))
    rows = rows.withColumn("price", F.col("area") * (1 + F.col("place")) + F.col("listing_id") % 7)
    return VectorAssembler(inputCols=["area", "place"], outputCol="features").transform(rows).cache()


def _summed_up(homes, most):
    return like_rows(homes, ["area"], "features", 2, "price", "fold", most)


def test_groups_hold_every_row_in_bounded_number(homes):
    for most in (60, 1000):
        groups = _summed_up(homes, most).rows
        assert 60 <= groups.count() <= most
        assert groups.agg(F.sum(WEIGHT)).first()[0] == 6000
        assert groups.agg(F.sum(F.col(WEIGHT) * F.col("price"))).first()[0] == pytest.approx(
            homes.agg(F.sum("price")).first()[0])


def test_tree_on_groups_equals_tree_on_rows(homes):
    setting = tr.Setting("decision_tree", (("max_depth", 4),))
    on_rows = tr.fit(setting, homes)
    on_groups = tr.fit(setting, _summed_up(homes, 500))
    assert tr.regressor(on_groups).numNodes == on_rows.numNodes > 10
    assert tr.evaluate(on_groups, homes) == pytest.approx(tr.evaluate(on_rows, homes))


def test_groups_tell_the_error_of_every_row_behind_them(homes):
    groups = _summed_up(homes, 60)
    setting = tr.Setting("decision_tree", (("max_depth", 3),))
    model = tr.fit(setting, groups)
    found, on_rows = tr.squared_error(model, groups), tr.evaluate(model, homes)
    assert found == pytest.approx({name: on_rows[name] for name in ("mse", "r2")})
    held_out = [tr.evaluate(tr.fit(setting, groups.where(F.col("fold") != k)), homes.where(F.col("fold") == k))["mse"]
                for k in range(3)]
    assert tr.cross_validate([setting], groups) == [(setting, pytest.approx(sum(held_out) / 3))]


def test_many_values_become_quantiles_with_the_greatest(spark):
    found = steps(spark.range(10_000).select(F.col("id").cast("double").alias("n")), "n")
    assert len(found) == 32 and found[-1] == 9999


def test_search_fits_trees_on_summed_up_rows_and_saves_them(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(tr, "TREE_ROWS", 100)
    p = replace(jobs.prepare(spark, sf001))
    grid = (("decision_tree", [(("max_depth", d),) for d in (3, 5)]),
            ("random_forest", [(("n_estimators", 5), ("max_depth", 5))]))
    board, models = jobs.run_search(p, grid)
    assert isinstance(p.tree_rows, LikeRows) and p.tree_rows.rows.agg(F.sum(WEIGHT)).first()[0] == p.train().count()
    assert [r["family"] for r in board] == [family for family, _ in grid] and board[1]["params"]["numTrees"] == "5"
    assert all(isinstance(model, PipelineModel) for model in models.values())
    pipeline = PipelineModel(stages=p.encoder.stages + [models["random_forest"]])
    jobs.save_model(pipeline, str(tmp_path), p.feature_names(), {})
    total = [m.transform(p.clean).agg(F.sum("prediction")).first()[0] for m in (pipeline, jobs.load_model(str(tmp_path)))]
    assert total[0] == pytest.approx(total[1]) and total[0] > 0
