"""Results do not depend on the caller's session time zone."""

from __future__ import annotations

import pytest

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.plans import queries


@pytest.mark.parametrize("name", ["view_growth", "hourly_growth", "publication_hour_profile"])
def test_same_result_under_another_session_zone(spark, name):
    sf = data_dir("odd")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = normalise(getattr(queries, name)(spark, sf).collect())
    try:
        # A half-hour offset shifts hour buckets if any step used the session zone.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = normalise(getattr(queries, name)(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
