"""Tests for the streaming jobs. Each batch is a separate query run that resumes from the checkpoint."""

import os
from datetime import date, datetime

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.helpers import make_arrow_table, collect_sorted_rows, settings, table
from tests.landing import write_landing_files, make_order_record
from tiffinhouse.sources.schemas import TABLE_SCHEMAS
from tiffinhouse.sources.tables import Table
from tiffinhouse.streaming import facts, marts, monitor, sinks
from tiffinhouse.streaming.ingest import ingest_feed
from tiffinhouse.streaming.sinks import run_available_now


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, parent_dir, name):
        self.name, self.folder = name, parent_dir / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.folder)
        )

    def send(self, *rows):
        parquet.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{len(os.listdir(self.folder))}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def orders(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path, "raw_orders")


@pytest.fixture
def crash_once_after(monkeypatch):
    """Return a function that runs a writer and fails it after a table is published, before Spark commits the batch."""

    def run_with_crash(name, writer):
        original_publish = Table.publish

        def publish_and_crash(self, *args, **kwargs):
            original_publish(self, *args, **kwargs)
            if self.path.endswith(name):
                raise InterruptedError
            return self

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            run_available_now(writer)

    return run_with_crash


def make_order(order_id, loaded_at, order_timestamp=None, **overrides):
    return {
        "order_id": order_id,
        "loaded_at": loaded_at,
        "order_timestamp": order_timestamp,
        "order_status": "Delivered",
    } | overrides


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_files_are_ingested_exactly_once_and_bad_file_blocks_later_files(
    tmp_path, warehouse, crash_once_after
):
    def make_writer():
        return ingest_feed(warehouse, str(tmp_path), "orders")

    write_landing_files(tmp_path, "a.csv", orders=[make_order_record(1, 1)])
    crash_once_after("raw_orders", make_writer())
    write_landing_files(tmp_path, "b.csv", orders=[make_order_record(2, 1)])
    os.utime(tmp_path / "orders" / "b.csv", (1, 1))
    run_available_now(make_writer())
    for name, records in {
        "c.csv": [make_order_record(3, 1), make_order_record(4, 32)],
        "d.csv": [make_order_record(5, 1)],
    }.items():
        write_landing_files(tmp_path, name, orders=records)
        with pytest.raises(
            StreamingQueryException, match=r"bad record \(order_timestamp\) in \S+c.csv"
        ):
            run_available_now(make_writer())
    assert collect_sorted_rows(warehouse.read("raw_orders"), "order_id") == [(1,), (2,)]

    write_landing_files(
        tmp_path, "c.csv", orders=[make_order_record(3, 1), make_order_record(4, 31)]
    )
    run_available_now(make_writer())
    assert collect_sorted_rows(warehouse.read("raw_orders"), "order_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_append_writer_compacts_table_periodically(orders, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY_BATCHES", 2)
    for order_id in range(3):
        orders.send(make_order(order_id, "2025-01-01"))
        run_available_now(
            sinks.idempotent_append_writer(orders.stream, warehouse, "copy")
        )
    assert collect_sorted_rows(warehouse.read("copy"), "order_id") == [(0,), (1,), (2,)]
    assert len(warehouse.table("copy").folders) == 2


def test_non_strict_ingest_skips_bad_records(tmp_path, warehouse):
    run_available_now(
        ingest_feed(
            warehouse,
            write_landing_files(tmp_path, "a.csv", food=["d1,Soup,", "d2"]),
            "food",
            strict=False,
        )
    )
    assert collect_sorted_rows(warehouse.read("raw_food")) == [("d1", "Soup", None)]


def test_order_fact_keeps_latest_version_regardless_of_arrival_order(
    orders, warehouse, crash_once_after
):
    orders.send(
        make_order(1, "2025-03-02", "2025-03-01", gst=2),
        make_order(2, "2025-01-02", "2025-01-01", gst=1),
    )
    run_available_now(facts.maintain_order_fact(orders.stream, warehouse))
    orders.send(
        make_order(1, "2025-01-01", gst=1),
        make_order(2, "2025-02-02", "2025-02-01", gst=2),
        make_order(None, "2025-01-01"),
    )
    crash_once_after(
        facts.ORDER_TABLE, facts.maintain_order_fact(orders.stream, warehouse)
    )
    run_available_now(facts.maintain_order_fact(orders.stream, warehouse))
    assert collect_sorted_rows(
        warehouse.read(facts.ORDER_TABLE), "order_id", "gst"
    ) == [(1, 2), (2, 2)]


def test_revenue_deduplicates_rejects_late_rows_and_evicts_expired_state(
    orders, warehouse
):
    def run_batch(*rows):
        orders.send(*(row | {"sales_amount": 10} for row in rows))
        return run_available_now(*marts.track_city_revenue(orders.stream, warehouse))[0]

    run_batch(
        make_order(1, "2025-03-10", "2025-03-09 23:59"),
        make_order(2, "2025-03-12", "2025-03-12"),
    )
    run_batch(
        make_order(1, "2025-03-12", "2025-03-09 23:59"),
        make_order(1, "2025-03-12", "2025-03-09 23:59", order_status="Cancelled"),
        make_order(3, "2025-03-12", "2025-03-09"),
        make_order(4, "2025-03-12", "2025-03-08 23:59:59"),
        make_order(5, "2025-03-12", "2025-04-01"),
        make_order(6, "2025-03-12"),
    )
    revenue_query = run_batch(make_order(7, "2025-06-01", "2025-06-01"))
    assert collect_sorted_rows(warehouse.read(marts.REVENUE_TABLE).drop("city")) == [
        (date(2025, 3, 9), 3, 1, 20),
        (date(2025, 3, 12), 1, 0, 10),
        (date(2025, 6, 1), 1, 0, 10),
    ]
    assert collect_sorted_rows(
        warehouse.read(marts.REJECTED_ORDERS_TABLE), "order_id"
    ) == [(4,), (5,), (6,)]
    assert count_state_rows(revenue_query) == 1


def test_revenue_recovers_from_crash_between_table_write_and_checkpoint_commit(
    orders, warehouse, crash_once_after
):
    first_order, second_order = (
        make_order(order_id, "2025-03-10", "2025-03-09", sales_amount=10)
        for order_id in (1, 2)
    )
    orders.send(first_order)
    crash_once_after(
        marts.REVENUE_TABLE, marts.track_city_revenue(orders.stream, warehouse)[0]
    )
    orders.send(first_order, second_order, second_order)
    run_available_now(*marts.track_city_revenue(orders.stream, warehouse))
    assert collect_sorted_rows(
        warehouse.read(marts.REVENUE_TABLE), "orders", "gmv"
    ) == [(2, 20)]


def test_event_time_intervals_are_preserved_across_dst_transition(spark):
    orders_df = table(
        spark,
        "raw_orders",
        *(make_order(1, f"2025-03-09 {hour:02}:30") for hour in (1, 2, 3)),
    )
    (first,), (second,), (third,) = collect_sorted_rows(
        orders_df.select(sinks.to_event_time("loaded_at").cast("bigint"))
    )
    assert (second - first, third - second) == (3600, 3600)


def test_sla_percentiles_cover_all_batches_with_only_counts_in_state(
    orders, warehouse, crash_once_after
):
    orders.send(
        *(
            make_order(1, "2025-01-01", delivery_time_min=minutes)
            for minutes in (10, 45, None, None)
        )
    )
    crash_once_after(
        marts.SLA_TABLE, marts.track_delivery_sla(orders.stream, warehouse)
    )
    orders.send(
        *(
            make_order(1, "2025-01-02", delivery_time_min=minutes)
            for minutes in (30, 20, None)
        )
    )
    (query,) = run_available_now(marts.track_delivery_sla(orders.stream, warehouse))
    assert (
        collect_sorted_rows(warehouse.read(marts.SLA_TABLE)),
        count_state_rows(query),
    ) == ([(None, None, 7, 25.0, 40.5)], 5)


def test_stream_join_matches_within_exactly_one_week_and_heartbeat_flushes_unmatched_lines(
    spark, tmp_path, orders, warehouse
):
    def make_line(line_id, order_id, loaded_at):
        return {"order_item_id": line_id, "order_id": order_id, "loaded_at": loaded_at}

    def run_batch():
        lines_with_heartbeat_df = lines.stream.withColumn(
            facts.HEARTBEAT, col("order_item_id") < 0
        )
        return run_available_now(
            facts.write_joined_order_lines(
                lines_with_heartbeat_df, orders.stream, warehouse
            )
        )[0]

    # The week before the orders includes the start of daylight saving time in the session time zone.
    lines = ParquetStreamSource(spark, tmp_path, "raw_order_items")
    lines.send(
        make_line(1, 0, "2025-03-04 23:59:59"),
        make_line(2, 0, "2025-03-05"),
        make_line(3, None, "2025-03-12"),
    )
    run_batch()
    orders.send(
        make_order(0, "2025-03-12"),
        make_order(0, "2025-03-12"),
        make_order(None, "2025-03-12"),
        make_order(9, "2025-03-19"),
    )
    run_batch()
    assert collect_sorted_rows(
        warehouse.read(facts.LINE_TABLE).filter("matched"), "order_item_id"
    ) == [(2,), (2,)]
    lines.send(
        make_line(4, 0, "2025-03-19"),
        make_line(5, 0, "2025-03-19 00:00:01"),
        make_line(-1, None, "2025-05-01"),
    )
    orders.send(make_order(None, "2025-05-01"))
    query = run_batch()
    expected = [
        (1, False),
        (2, True),
        (2, True),
        (3, False),
        (4, True),
        (4, True),
        (5, False),
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(facts.LINE_TABLE), "order_item_id", "matched"
        )
        == expected
    )
    assert count_state_rows(query) == 0


def test_reconciliation_finds_late_rows_missed_by_stream_join(
    spark, tmp_path, orders, warehouse
):
    def make_line(order_id, loaded_at):
        return {"order_item_id": order_id, "order_id": order_id, "loaded_at": loaded_at}

    lines = ParquetStreamSource(spark, tmp_path, "raw_order_items")
    lines.send(make_line(1, "2025-01-01"), make_line(2, "2025-06-01"))
    orders.send(make_order(2, "2025-06-01"), make_order(3, "2025-01-01"))
    run_available_now(
        facts.write_joined_order_lines(lines.stream, orders.stream, warehouse)
    )
    lines.send(make_line(3, "2025-01-01"), make_line(4, "2025-06-01"))
    orders.send(make_order(1, "2025-01-01"))
    run_available_now(
        facts.write_joined_order_lines(lines.stream, orders.stream, warehouse)
    )

    source_dfs = [spark.read.parquet(str(source.folder)) for source in (lines, orders)]
    differences = collect_sorted_rows(
        facts.reconcile_stream_join(*source_dfs, warehouse),
        "order_item_id",
        "matched",
        "missing",
    )
    assert differences == [(1, False, -1), (1, True, 1), (3, True, 1), (4, False, 1)]
    assert collect_sorted_rows(facts.build_final_heartbeat(*source_dfs)) == [
        (datetime(2025, 7, 1), True)
    ]


def test_only_hot_orders_are_replicated_in_join_state(
    spark, tmp_path, orders, warehouse
):
    line_records = [
        {"order_item_id": n, "order_id": 1 if n < 300 else n, "loaded_at": "2025-03-12"}
        for n in range(600)
    ]
    hot_order_ids = facts.find_hot_orders(
        table(spark, "raw_order_items", *line_records)
    )
    lines = ParquetStreamSource(spark, tmp_path, "raw_order_items")
    lines.send(*line_records)
    orders.send(
        *(make_order(order_id, "2025-03-12") for order_id in (1, *range(300, 600)))
    )
    (query,) = run_available_now(
        facts.write_joined_order_lines(
            lines.stream, orders.stream, warehouse, hot_orders=hot_order_ids, lanes=8
        )
    )
    assert hot_order_ids == [1] and count_state_rows(query) == 600 + 300 + 8
    assert warehouse.read(facts.LINE_TABLE).filter("matched").count() == 600


def test_monitor_never_evicts_order_ids_and_counts_replayed_batch_once(
    spark, orders, warehouse, crash_once_after
):
    def make_writer():
        return monitor.monitor_orders(
            orders.stream, table(spark, "raw_users", *[{"user_id": 1}] * 2), warehouse
        )

    valid_keys = {"user_id": 1, "r_id": 7}
    orders.send(
        make_order(1, "2024-01-02", **valid_keys),
        make_order(1, "2024-01-01", **valid_keys),
    )
    run_available_now(make_writer())
    orders.send(
        make_order(2, "2024-01-02", user_id=404, order_status="Pending"),
        make_order(1, "2026-01-01", **valid_keys),
    )
    crash_once_after(monitor.REPORT_TABLE, make_writer())
    run_available_now(make_writer())
    orders.send(*[make_order(2, "2026-01-01", **valid_keys)] * 3)
    (query,) = run_available_now(make_writer())
    assert (
        count_state_rows(query),
        query.lastProgress.stateOperators[0].numRowsUpdated,
    ) == (2, 1)
    assert collect_sorted_rows(warehouse.read(monitor.REPORT_TABLE)) == [
        (date(2024, 1, 1), 1, 0, 0, 0, 0),
        (date(2024, 1, 2), 2, 1, 1, 1, 1),
        (date(2026, 1, 1), 4, 0, 0, 0, 4),
    ]
