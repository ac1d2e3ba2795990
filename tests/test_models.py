"""Learnt audiences beat constant guesses on devices and days they have not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from geoaudience.plans import models
from geoaudience.plans.delivery import first_visits, geofences
from geoaudience.sources.tables import read_table, stored


def log_loss(label: np.ndarray, chance: np.ndarray) -> float:
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    return float(-(label * np.log(chance) + (1 - label) * np.log(1 - chance)).mean())


def test_visitors_are_told_from_their_behaviour_elsewhere(spark, sf001):
    signals, segments = (read_table(spark, sf001, n) for n in ("device_signals", "device_segments"))
    fences = stored(geofences(read_table(spark, sf001, "target_locations")), "geofences")
    visits = first_visits(signals, fences).select("device_id").distinct()
    behaviour = models.device_behaviour(signals, fences)
    labelled = behaviour.join(visits.withColumn("visitor", F.lit(1.0)), "device_id", "left").fillna(0.0, ["visitor"])
    held_out = F.crc32("device_id") % 3 == 0
    scored = models.fit_and_score(labelled.where(~held_out), labelled.where(held_out), ["device_id"], "visitor")
    found = scored.join(labelled.select("device_id", "visitor"), "device_id").toPandas()
    assert len(found) > 200
    label, guess = found.visitor.to_numpy(), np.full(len(found), found.visitor.mean())
    assert log_loss(label, found.score.to_numpy()) < 0.9 * log_loss(label, guess)

    # Every other device is scored, and only those.
    result = models.run_lookalike_model(spark, sf001).toPandas()
    every = signals.select("device_id").union(segments.select("device_id")).where("device_id != '00000000-0000-0000-0000-000000000000'")
    assert set(result.device_id) == {r[0] for r in every.join(visits, "device_id", "left_anti").distinct().collect()}
    assert result.device_id.is_unique and result.score.between(0, 1).all()
    assert 0.05 < result.in_audience.mean() < 0.3


def test_later_visits_are_likelier_where_the_score_is_higher(spark, sf01):
    visits = read_table(spark, sf01, "store_visits")
    scored = models.run_visit_propensity_model(spark, sf01)
    later = models.later_visits(visits, models.SCORING_DAY)
    found = scored.join(later, ["campaign_id", "device_id"], "left").fillna(0.0, ["visited"]).toPandas()
    assert not found.duplicated(["campaign_id", "device_id"]).any()
    rate = found.groupby("campaign_id").visited.transform("mean")
    assert log_loss(found.visited.to_numpy(), found.score.to_numpy()) < log_loss(found.visited.to_numpy(), rate.to_numpy())
    # Calibrated: as many visits are expected as happen.
    assert 0.7 < found.score.sum() / found.visited.sum() < 1.4


def test_models_without_anything_to_learn_from(spark, sf0001):
    tables = [read_table(spark, sf0001, n) for n in ("impressions", "store_visits", "device_segments")]
    assert models.visit_propensity_model(tables[0].limit(0), *tables[1:]).count() == 0
    assert {r.score < 0.01 for r in models.visit_propensity_model(tables[0], tables[1].limit(0), tables[2]).collect()} == {True}
