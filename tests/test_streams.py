"""Tests that streams match batch results when fed incrementally and interrupted during a micro-batch."""

import os
import random
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from daybook.schemas import FEEDS, OPEN_END_DATE
from daybook.sources.datasets import stream_table
from daybook.sources.warehouse import Warehouse
from daybook.streaming import (
    alerts,
    arrivals,
    customers,
)
from daybook.streaming.deliveries import run_until_caught_up
from tests.awkward_data import make_notification_payload
from tests.support import (
    add_parquet_file,
    make_booking,
    make_customer,
    settings,
    values,
    write_tables,
)


def at_random(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def split_with_late_batches(rows):
    """Split rows by batch into two in-order chunks and a late chunk containing every third batch."""
    batches = sorted({row["date_str"] for row in rows})
    chunk_by_batch = {
        batch: 2 * i // len(batches) if i % 3 else 2 for i, batch in enumerate(batches)
    }
    return [
        [row for row in rows if chunk_by_batch[row["date_str"]] == chunk]
        for chunk in range(3)
    ]


@dataclass
class StreamCase:
    job: Callable
    expected: str
    streamed: tuple[str, ...]
    # Failing just before the micro-batch's last commit forces all its other writes to be replayed.
    last_commit: str
    divide: Callable = at_random


BOOKING_FEED = ("booking_feed",)
BOTH_FEEDS = ("booking_feed", "customer_feed")
NOTICES = ("arrival_events",)
BUS = ("bus_events",)


def test_append_is_idempotent_when_micro_batch_is_replayed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", booking_feed=[make_booking()])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    attempts = []

    def process_batch(micro_batch):
        micro_batch.append(warehouse.table("copy"), micro_batch.rows)
        attempts.append(micro_batch.number)
        if len(attempts) == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_until_caught_up(
            stream_table(spark, data_dir, "booking_feed"),
            warehouse.checkpoint("copy"),
            process_batch,
        )
    run_until_caught_up(
        stream_table(spark, data_dir, "booking_feed"),
        warehouse.checkpoint("copy"),
        process_batch,
    )
    assert attempts == [0, 0]
    assert warehouse.table("copy").read().count() == 1


def test_small_state_uses_default_parallelism_and_preserves_shuffle_partitions(
    spark, awkward_dir, warehouse
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        arrivals.stream_pair_readiness(spark, awkward_dir, warehouse.path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_store_dirs = list(
        Path(warehouse.checkpoint("file_pairs"), "state/0").glob("[0-9]*")
    )
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism


def make_arrival_events(batch, day):
    return [
        {
            "event_id": 10 * day + i,
            "received_at": datetime(2025, 3, day),
            "payload": make_notification_payload(feed.key(batch)),
        }
        for i, feed in enumerate(FEEDS)
    ]


def get_table_files(warehouse, table):
    return set(warehouse.table(table).read().inputFiles())


def get_partition_values(files):
    return {Path(file).parent.name.removeprefix("partition=") for file in files}


def test_late_arrival_events_reorder_batches_and_duplicates_are_ignored(
    spark, tmp_path, warehouse
):
    stored_date, date_a, date_b = (date(2025, month, 1) for month in (1, 2, 3))
    data_dir = write_tables(
        tmp_path / "data",
        stored_customers=[make_customer(valid_from=stored_date)],
        booking_feed=[make_booking(date_str="a"), make_booking(date_str="b")],
        customer_feed=[
            make_customer(date_str="a", valid_from=date_a),
            make_customer(date_str="b", valid_from=date_b),
        ],
    )

    def load_and_get_history(events):
        add_parquet_file(data_dir, "arrival_events", events)
        return values(
            arrivals.event_driven_load(spark, data_dir, warehouse.path),
            "valid_from",
            "valid_to",
        )

    assert load_and_get_history(make_arrival_events("b", 3)) == [(stored_date, date_b)]
    assert load_and_get_history(make_arrival_events("a", 2)) == [
        (stored_date, date_a),
        (date_b, OPEN_END_DATE),
    ]
    assert load_and_get_history(make_arrival_events("b", 1)) == [
        (stored_date, date_b),
        (date_a, OPEN_END_DATE),
    ]
    version = warehouse.history().version
    load_and_get_history(make_arrival_events("a", 2))
    assert warehouse.history().version == version and not warehouse.alerts().exists
    assert (
        sorted(warehouse.ledger().batches)
        == values(warehouse.fact().read(), "date_str")
        == ["a", "b"]
    )


def test_arrival_event_rewrites_only_its_batch_partition(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        arrival_events=[*make_arrival_events("a", 1), make_arrival_events("b", 2)[0]],
    )
    arrivals.stream_pair_readiness(spark, data_dir, warehouse.path, state_partitions=3)
    files_before = get_table_files(warehouse, "file_pairs")
    add_parquet_file(data_dir, "arrival_events", make_arrival_events("b", 2)[1:])
    assert (
        values(
            arrivals.stream_pair_readiness(spark, data_dir, warehouse.path), "status"
        )
        == ["ready"] * 2
    )
    assert get_partition_values(
        files_before ^ get_table_files(warehouse, "file_pairs")
    ) == {"b"}
    assert (
        len(list(Path(warehouse.checkpoint("file_pairs"), "state/0").glob("[0-9]*")))
        == 3
    )


def test_late_customer_record_rewrites_only_its_bucket(spark, tmp_path, warehouse):
    customer_rows = [
        make_customer(customer_id=customer_id, date_str="b")
        for customer_id in range(200)
    ]
    data_dir = write_tables(
        tmp_path / "data", stored_customers=customer_rows, customer_feed=customer_rows
    )
    customers.stream_history_late_batches(spark, data_dir, warehouse.path)
    files_before = get_table_files(warehouse, "streamed_history")
    add_parquet_file(
        data_dir,
        "customer_feed",
        [make_customer(date_str="a", valid_from=date(2025, 1, 1))],
    )
    assert (
        customers.stream_history_late_batches(
            spark, data_dir, warehouse.path, buckets=3
        ).count()
        == 202
    )
    rewritten_partitions = get_partition_values(
        files_before ^ get_table_files(warehouse, "streamed_history")
    )
    assert (
        len(get_partition_values(files_before)) == customers.NUM_BUCKETS
        and len({name.split("-")[1] for name in rewritten_partitions}) == 1
    )


def test_alert_rewrites_only_its_weekly_partition_and_bursts_can_span_weeks(
    spark, tmp_path, warehouse
):
    def make_alert(offset_minutes):
        event_time = datetime(2025, 3, 3) + timedelta(minutes=offset_minutes)
        common_fields = {
            "source": "custom.glue",
            "detail_type": "A",
            "detail": '{"job_name": "load"}',
        }
        return {"event_id": offset_minutes, "event_time": event_time, **common_fields}

    def process_alerts(*minute_offsets):
        add_parquet_file(tmp_path, "bus_events", list(map(make_alert, minute_offsets)))
        bursts_df = alerts.stream_alert_bursts(spark, str(tmp_path), warehouse.path)
        return values(bursts_df, "alerts"), get_table_files(warehouse, "burst_parts")

    counts, files_before = process_alerts(-20, 40, 5000)
    assert counts == [1, 1, 1] and process_alerts(40) == (counts, files_before)
    counts, files_after = process_alerts(10)
    assert counts == [1, 3] and get_partition_values(files_before ^ files_after) == {
        "2025-03-03"
    }
