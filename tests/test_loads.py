"""Batched, resumable loads give the rows of one full load."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from larder import jobs, schemas
from larder.operators.store import TableStore
from larder.session import run_dir
from larder.sources.raw import Feeds


@pytest.fixture()
def store(spark):
    return TableStore(spark, run_dir(spark, "test-loads"))


def made_up_events(spark, n=200):
    """Events invented for the tests."""
    return spark.range(1, n + 1).select("id", F.expr("TIMESTAMP_NTZ'2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)").alias("event_ts"),
                                        F.lit("user_rank").alias("event_type"), F.lit("{}").alias("event_value"))


def made_up_orders(spark):
    """Versions of 60 orders invented for the tests, three at every moment."""
    rows = spark.range(200).select(F.format_string("order-%02d", F.col("id") % 60).alias("_id"), F.lit("CLOSED").alias("final_status"),
                                   F.expr("TIMESTAMP_NTZ'2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id div 3)").alias("update_ts"))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ORDER_DOCS])


def test_outbox_runs_and_final_empty_run(spark):
    runs = jobs.outbox_catch_up(spark, data_dir("sf0.001"), limit=50).collect()
    n = Feeds.read(spark, data_dir("sf0.001")).bonus_outbox.count()
    assert len(runs) == -(-n // 50) + 1
    assert runs[-1].rows == 0 and runs[-1].cursor == runs[-2].cursor


def test_restart_after_failed_cursor_write(spark):
    for failing in (1, 3):
        got = jobs.restart_after_failed_cursor_write(spark, data_dir("sf0.001"), limit=40, failing_run=failing)
        want = jobs.stage_outbox_events(spark, data_dir("sf0.001"))
        assert got.count() == want.count() == got.select("id").distinct().count()
        assert normalise(got.collect()) == normalise(want.collect())


def test_unreadable_pointer_is_an_error_not_an_empty_table(spark, tmp_path, monkeypatch):
    from larder.operators.store import TableStore
    monkeypatch.setattr(TableStore, "_local", lambda self: None)
    root = f"file://{tmp_path}"
    assert not TableStore(spark, root).exists("t")
    for n in (1, 2):
        TableStore(spark, root).write("t", spark.range(n))
    assert TableStore(spark, root).read("t").count() == 2
    monkeypatch.setattr(TableStore, "_pointer", lambda self, name: "nowhere://host/t")
    with pytest.raises(Exception):
        TableStore(spark, root).exists("t")
