"""Plan checks: no nested-loop joins or Python evaluation, one scan of the topic records."""

from __future__ import annotations

import inspect
import re

import pytest

from clickpulse.plans import changes as C
from clickpulse.plans import dashboard as D

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "folder"]


JOBS = [name for name in dir(D) if not name.startswith("_") and callable(getattr(D, name))
        and getattr(getattr(D, name), "__module__", "") == D.__name__
        and _is_job(getattr(D, name))]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_no_nested_loops_or_python(spark, small_dir, job):
    plan = physical_plan(getattr(D, job)(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in plan, f"{job} plans a {name}"


def test_totals_read_the_records_once(spark, small_dir):
    plan = D.all_metrics(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("log_messages.parquet") == 1


def test_interval_changes_read_the_records_once(spark, small_dir):
    plan = physical_plan(C.interval_metric_changes_job(spark, small_dir))
    assert plan.count("log_messages.parquet") == 1


def test_arrival_filter_reaches_the_scan(spark, small_dir):
    df = C.snapshot_as_of_job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*kafka_ts", plan)


def test_totals_project_only_needed_columns(spark, small_dir):
    plan = physical_plan(D.all_metrics(spark, small_dir))
    scan = [line for line in plan.splitlines() if "log_messages.parquet" in line][0]
    assert "msg_key" not in scan


@pytest.mark.parametrize("job", ["top_cities", "top_keywords", "all_cities_ranked",
                                 "feed_city_map", "feed_hot_searches"])
def test_rankings_use_no_single_partition_window(spark, small_dir, job):
    plan = physical_plan(getattr(D, job)(spark, small_dir))
    assert "Window " not in plan
    if job not in {"all_cities_ranked", "feed_city_map"}:
        assert "TakeOrderedAndProject" in plan  # a per-task top-k, not a full sort


@pytest.mark.parametrize("job, parsed", [("feed_hot_searches", "keyword"), ("feed_transaction_amount", "goods_id"),
                                         ("sex_event_counts", "user_id")])
def test_deduplication_moves_only_needed_columns(spark, small_dir, job, parsed):
    df = getattr(D, job)(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*kafka_offset[^\]]*)\]", plan)
    assert moved
    for columns in moved:
        names = [name.split("#")[0] for name in columns.split(", ")]
        assert names == ["topic", "kafka_partition", "kafka_offset", parsed]
