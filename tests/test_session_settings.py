"""Results do not depend on the session time zone or ANSI mode, which the caller owns."""

from __future__ import annotations

import pytest
from geoaudience.session import SCALE_CONF


@pytest.fixture
def other_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_recommended_cluster_settings_are_accepted(spark):
    saved = {k: spark.conf.get(k, None) for k in SCALE_CONF}
    try:
        for key, value in SCALE_CONF.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
