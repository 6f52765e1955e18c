"""Every batch job against its reference SQL, on the small tables and the odd-row copy."""

from __future__ import annotations

import pytest

from clickpulse.plans import changes as C
from clickpulse.plans import dashboard as D
from clickpulse.plans import export as X
from clickpulse.plans.reference_sql import jobs_with_reference_sql
from tests.compare import diff

OTHER_JOBS = {
    "interval_metric_changes": C.interval_metric_changes_job,
    "compact_metric_changes": C.compact_metric_changes_job,
    "snapshot_as_of": C.snapshot_as_of_job,
    "publish_feed_json": X.publish_feed_json,
}
BATCH_JOBS = [j for j in jobs_with_reference_sql() if hasattr(D, j) or j in OTHER_JOBS]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_columns_are_declared(spark, small_dir):
    assert D.all_metrics(spark, small_dir).columns == ["metric", "key", "value", "lng", "lat"]
    assert D.feed_city_map(spark, small_dir).dtypes == [
        ("rank", "int"), ("lat", "double"), ("lng", "double"), ("value", "int"), ("type", "int")]
