"""The store of a running stream: bounded files, readers at work and answers to requests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import dashboard as D
from clickpulse.plans.export import publish_feed_json
from clickpulse.streaming import serve
from clickpulse.streaming.jobs import serve_dashboard_feeds
from clickpulse.streaming.snapshots import BatchStore


def test_files_stay_bounded_while_readers_work(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), fold_every=4, keep=6)
    fold = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    total = lambda rows: {r["k"]: r["n"] for r in fold(rows).collect()}
    (tmp_path / "stranger").mkdir()
    folders, held = [], None
    for batch in range(32):
        changes = spark.range(2).select((F.col("id") + batch % 2).alias("k"), F.lit(1).cast("long").alias("n"))
        store.write_changes("changes", changes, batch, fold)
        store.write("whole", changes, batch, batch)
        store.write("lasting", changes, batch)
        store.commit(batch)
        if held is not None and batch == held[0] + 6:
            assert total(held[1]) == held[2]  # opened six batches ago, read now
            held = None
        if held is None and batch >= 5:
            rows = store.rows_until("changes", batch)
            held = batch, rows, {0: batch // 2 + 1, 1: batch + 1, 2: (batch + 1) // 2}
        folders.append(sum(len(list((tmp_path / t).iterdir())) for t in ("changes", "changes_base", "whole", "_commits") if (tmp_path / t).exists()))
    assert max(folders[16:]) <= max(folders[:20]) <= 50
    assert total(store.rows_until("changes", 31)) == {0: 16, 1: 32, 2: 16}
    assert len(list((tmp_path / "lasting").iterdir())) == 32 and (tmp_path / "stranger").exists()
    again = BatchStore(spark, str(tmp_path), fold_every=4)
    assert again.newest() == 31 and again.committed().count() == 32 and again.last_committed(before=9) == 8


def test_feeds_of_the_stored_totals(spark, small_dir):
    served = {r["feed"]: json.loads(r["json"]) for r in serve_dashboard_feeds(spark, small_dir).collect()}
    batch = {r["feed"]: json.loads(r["json"]) for r in publish_feed_json(spark, small_dir).collect()}
    for feed in ("citysort", "cityloca", "searchhot"):
        assert served[feed] == batch[feed]
    assert served["transactionamount"] == [{"name": "", "value": D.feed_transaction_amount_live(spark, small_dir).first()["value"]}]
    assert [r["y"] for r in served["sexratio"]] == [r["y"] for r in D.feed_sex_split_live(spark, small_dir).orderBy("rank").collect()]


def test_requests_before_the_first_batch(spark, tmp_path):
    found = {r["feed"]: json.loads(r["json"]) for r in serve.answer_request(spark, str(tmp_path)).collect()}
    assert found == {"citysort": [], "cityloca": [], "searchhot": [], "transactionamount": [{"name": "", "value": 0}],
                     "sexratio": [{"x": "男", "y": 0}, {"x": "女", "y": 0}]}
    assert [r["feed"] for r in serve.answer_request(spark, str(tmp_path), "sexratio").collect()] == ["sexratio"]
    with pytest.raises(ValueError, match="no feed"):
        serve.answer_request(spark, str(tmp_path), "weather")
    with pytest.raises(SystemExit):
        serve.main([])
