"""Streams stopped and restarted midway end with the rows of the batch load."""

from compare import normalise
from conftest import data_dir
from larder import jobs, schemas
from larder.operators.store import TableStore
from larder.session import run_dir
from larder.sources.raw import Feeds
from larder.streaming import upserts


def test_outbox_stream_equals_batch(spark):
    source = data_dir("sf0.001")
    got = jobs.stream_outbox_upsert(spark, source).collect()
    assert normalise(got) == normalise(jobs.stage_outbox_events(spark, source).collect())


def test_order_stream_with_late_versions_equals_batch(spark):
    source = data_dir("sf0.001")
    got = jobs.stream_order_docs_upsert(spark, source).collect()
    assert normalise(got) == normalise(jobs.stage_order_docs(spark, source).collect())


def test_sales_stream_equals_batch(spark):
    source = data_dir("sf0.001")
    got = jobs.stream_product_sales(spark, source).collect()
    assert normalise(got) == normalise(jobs.fact_product_sales(spark, source).collect())


def test_event_delivered_twice_in_a_batch_is_stored_once(spark):
    store = TableStore(spark, run_dir(spark, "test-redelivery"))
    batch = spark.sql("""SELECT * FROM VALUES
        (1L, TIMESTAMP_NTZ'2023-01-01 10:00:00', 'user_rank', 'old'),
        (1L, TIMESTAMP_NTZ'2023-01-02 10:00:00', 'user_rank', 'new'),
        (2L, TIMESTAMP_NTZ'2023-01-01 10:00:00', 'user_rank', 'same'),
        (2L, TIMESTAMP_NTZ'2023-01-01 10:00:00', 'user_rank', 'same')
        AS t(id, event_ts, event_type, event_value)""")
    for epoch in (0, 1):  # a replayed batch changes nothing
        upserts.events_upsert(store)(batch, epoch)
    stored = store.read("stg_events", schemas.STG_EVENTS).select("id", "event_value").collect()
    assert sorted(map(tuple, stored)) == [(1, "new"), (2, "same")]


def test_payments_wait_for_their_orders_across_a_restart(spark, tmp_path):
    """Imitated arrivals: all payments first, then, after a restart, orders and deliveries in several files."""
    source, where = data_dir("sf0.001"), str(tmp_path)
    feeds = Feeds.read(spark, source)
    for name in ("restaurant_docs", "user_docs"):
        feeds.table(name).write.parquet(f"{where}/{name}.parquet")
    arrive = lambda name, rows, files: rows.repartition(files).write.mode("append").parquet(f"{where}/{name}.parquet")
    arrive("bonus_outbox", feeds.bonus_outbox, 2)
    arrive("order_docs", feeds.order_docs.limit(0), 1)
    arrive("api_pages", feeds.api_pages.limit(0), 1)
    root = run_dir(spark, "test-sales")
    first = upserts.SalesStream(spark, where, root)
    first.run(files_per_batch=1)
    assert first.facts().count() == 0
    arrive("order_docs", feeds.order_docs, 3)
    arrive("api_pages", feeds.api_pages, 2)
    second = upserts.SalesStream(spark, where, root)  # knows only what is stored
    second.run(files_per_batch=2)
    assert normalise(second.facts().collect()) == normalise(jobs.fact_product_sales(spark, source).collect())
    before = second.store.current(upserts.LINES)
    second.run()
    assert second.store.current(upserts.LINES) == before


def test_settlement_stream_over_whole_feeds_equals_the_report(spark):
    source = data_dir("sf0.001")
    assert normalise(jobs.stream_settlement(spark, source).collect()) == normalise(jobs.settlement_report(spark, source).collect())


def test_delivery_stream_equals_batch(spark):
    source = data_dir("sf0.001")
    assert normalise(jobs.stream_delivery_pages(spark, source).collect()) == normalise(jobs.stage_deliveries(spark, source).collect())


def test_many_small_files_make_one_batch(spark, tmp_path):
    """Every micro-batch reads the stored tables, so their number follows from the data, not from its files."""
    events = spark.sql("""SELECT id, TIMESTAMP_NTZ'2023-01-01 10:00:00' AS event_ts, 'user_rank' AS event_type, '{}' AS event_value
                          FROM range(200)""")  # made up for the test
    events.repartition(20).write.parquet(f"{tmp_path}/bonus_outbox.parquet")
    sizes = []
    upserts.run_available(upserts.feed_stream(spark, str(tmp_path), "bonus_outbox"), f"{tmp_path}/checkpoint",
                          lambda batch, _epoch: sizes.append(batch.count()))
    assert sizes == [events.count()]
