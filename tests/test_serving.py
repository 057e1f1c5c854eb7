"""Serving jobs: replay against single decisions, registry events, scoring laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from modelcycle.operators import experiments as ex
from modelcycle.operators import registry as rg
from modelcycle.plans import serving as jobs
from modelcycle.sources.tables import Tables

UTC = dt.timezone.utc


def _naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_replay_equals_single_decisions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    first, last = dt.datetime(2026, 11, 20, tzinfo=UTC), dt.datetime(2026, 12, 1, tzinfo=UTC)
    replay = {_naive(r.as_of): r for r in ex.decision_replay(t.predictions(), t.feedback(), first, last).collect()}
    for hours in (0, 5, 49, 130, 264):
        h = last - dt.timedelta(hours=hours)
        single = ex.promotion_decision(t.predictions(), t.feedback(), h).collect()
        got = replay.get(_naive(h))
        if not single:
            assert got is None
            continue
        s = single[0]
        assert (got.production, got.candidate, got.c_requests, got.decision, got.rule) == \
            (s.production, s.candidate, s.c_requests, s.decision, s.rule)
        assert got.c_rating == pytest.approx(s.c_rating) if s.c_rating is not None else got.c_rating is None
        assert got.p_rating == pytest.approx(s.p_rating) if s.p_rating is not None else got.p_rating is None


def _keys(spark, names):
    return spark.createDataFrame([(k,) for k in names], "key string")


def test_registry_promote_and_rollback_once(spark, tmp_path):
    keys = _keys(spark, ["models/price_check_BO3/model.pickle", "models/price_check_BO4/model.pickle",
                         "models/price_check_CO5/model.pickle", "models/price_check_CO10_trial/x"])
    path = str(tmp_path / "events")
    first = rg.apply_decision(spark, keys, "promote", "2026-12-01", path).collect()
    assert [tuple(r)[:4] for r in first] == [("promote", "BO", 5, 5)]
    again = rg.apply_decision(spark, keys, "promote", "2026-12-01", path).collect()
    assert len(again) == 1
    assert spark.read.parquet(path).count() == 1
    back = rg.apply_decision(spark, keys, "rollback", "2026-12-02", path).collect()
    assert [tuple(r)[:4] for r in back] == [("rollback", "CO", 5, None)]
    nothing = rg.apply_decision(spark, keys, "skip", "2026-12-03", path).collect()
    assert nothing == []
    events = spark.read.parquet(path)
    state = rg.current_state(keys, events).collect()
    assert sorted((r.role, r.version) for r in state) == [("BO", 3), ("BO", 4), ("BO", 5)]


def test_shadow_scores_agree_with_routed_scoring(spark, sf001):
    shadow = {r.request_id: r for r in jobs.shadow_scores(spark, sf001).collect()}
    routed = jobs.batch_score_requests(spark, sf001).where("error_type IS NULL").collect()
    assert len(shadow) == len(routed)
    for r in routed:
        s = shadow[r.request_id]
        assert r.prediction == (s.candidate_prediction if r.variant == "candidate" else s.production_prediction)
        assert s.difference == pytest.approx(s.candidate_prediction - s.production_prediction)


def test_registry_state_rows(spark, sf001):
    state = jobs.registry_state(spark, sf001).collect()
    by_role = {}
    for r in state:
        by_role.setdefault(r.role, []).append(r)
    # The key listing holds production folders 1-4 and candidates 1-4 and 6; the default decision skips.
    assert sorted(r.version for r in by_role["BO"]) == [1, 2, 3, 4]
    assert sorted(r.version for r in by_role["CO"]) == [1, 2, 3, 4, 6]
    assert [r.label for r in by_role["BO"] if r.serving] == ["models/price_check_BO4/"]
    assert [r.version for r in by_role["CO"] if r.serving] == [6]


def _tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()
