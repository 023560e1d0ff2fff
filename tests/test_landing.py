"""Tests for reading CSV files from a landing folder and an uploads table. All data is synthetic."""

import gzip
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.errors import UnreadableFilesError
from daybook.operators.batches import filter_daily_files
from daybook.operators.csv_records import parse_feed_records
from daybook.plans import uploads
from daybook.schemas import BOOKINGS, CUSTOMERS, OPEN_END_DATE
from daybook.sources import landing
from daybook.sources.landing import LandingFolder
from daybook.sources.scratch import materialize
from tests.support import (
    to_multiset,
    make_booking,
    csv_text,
    make_customer,
    create_input_df,
    write_landing_file,
    settings,
    values,
)


def create_uploads_df(spark, files):
    rows = [
        {"object_key": key, "arrived_at": datetime(2025, 3, 1), "csv_text": files[key]}
        for key in files
    ]
    return create_input_df(spark, "csv_uploads", rows)


def make_feed_csv(feed, *rows):
    header = feed.file_schema.names
    return csv_text(header, [[row[name] for name in header] for row in rows])


@pytest.fixture(params=["folder", "table"])
def parse(request, spark, tmp_path):
    """Return a function that parses per-batch CSV text into typed records, parametrized by reader."""

    def parse_from_folder(feed, **csv_by_batch):
        for batch, text in csv_by_batch.items():
            write_landing_file(tmp_path, feed.key(batch), text)
        # Make every file larger than an input split, as it would be at production scale.
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
            return LandingFolder(spark, str(tmp_path)).records(feed, list(csv_by_batch))

    def parse_from_table(feed, **csv_by_batch):
        uploads_df = create_uploads_df(
            spark, {feed.key(batch): text for batch, text in csv_by_batch.items()}
        )
        return parse_feed_records(filter_daily_files(uploads_df), feed, ["date_str"])

    return parse_from_table if request.param == "table" else parse_from_folder


def test_quoted_fields_preserve_commas_newlines_quotes_and_spaces(parse):
    text = "customer_id,customer_address,phone_number,valid_to\n"
    text += '1,"a, \\"b\\"\n\nc",007,9999-12-31\n\n2, é ,"",'
    columns = ("customer_id", "customer_address", "phone_number", "valid_to", "email")
    assert values(parse(CUSTOMERS, day=text), *columns) == [
        (1, 'a, "b"\n\nc', "007", OPEN_END_DATE, None),
        (2, " é ", None, None, None),
    ]


def test_columns_are_resolved_by_name_per_file(parse):
    records_df = parse(
        BOOKINGS,
        a="booking_id,amount\r\n1,10.5\r\n2\r\n",
        b='"a.b, `c` \\"d\\"",amount, quantity,booking_id\nx,-7,1,3,surplus\n',
        c="Amount,,amount,booking_id,booking_id\n1,2,3,4,5\n",
        header="booking_id,amount\n",
        empty="",
    )
    assert values(records_df, "date_str", "booking_id", "amount") == [
        ("a", 1, Decimal("10.5")),
        ("a", 2, None),
        ("b", 3, -7),
        ("c", 4, 3),
    ]


def test_malformed_value_becomes_null_without_dropping_record(parse):
    text = """booking_id,booking_date,amount,quantity
1,2024-02-29,-0.01,2147483647
2,2025-02-29,1.234,2147483648
3,2025-3-1,1e3, 5
"""
    assert values(
        parse(BOOKINGS, day=text), "booking_id", "booking_date", "amount", "quantity"
    ) == [
        (1, date(2024, 2, 29), Decimal("-0.01"), 2**31 - 1),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_long_field_is_not_truncated(parse):
    address = 'line, "quoted"\n' * 100_000
    records_df = parse(
        CUSTOMERS, day=make_feed_csv(CUSTOMERS, make_customer(customer_address=address))
    )
    assert values(records_df, "customer_address") == [address]


@pytest.mark.parametrize(
    ("escape", "line_end"), [("\\", "\n"), ("\\", "\r\n"), ('"', "\n")]
)
def test_random_quotes_commas_and_newlines_round_trip(
    spark, tmp_path, escape, line_end
):
    rng = random.Random(5)

    def make_random_field():
        value = "".join(rng.choices('aé,\n\n"', k=rng.randrange(12)))
        escaped = value.replace('"', f'{escape}"').replace("\n", line_end)
        return rng.choice(
            [
                ("", None),
                ("plain", "plain"),
                ('5" tall', '5" tall'),
                *[(f'"{escaped}"', value)] * 3,
            ]
        )

    rows = [
        (customer_id, make_random_field(), make_random_field())
        for customer_id in range(500)
    ]
    records = [
        f"{customer_id},{name[0]},{email[0]}" for customer_id, name, email in rows
    ]
    write_landing_file(
        tmp_path,
        CUSTOMERS.key("day"),
        line_end.join(["", "customer_id,customer_name,email", *records]),
    )
    actual_df = LandingFolder(
        spark, str(tmp_path), escape, keep_empty_text=True
    ).records(CUSTOMERS, ["day"])
    expected = [(customer_id, name[1], email[1]) for customer_id, name, email in rows]
    assert values(actual_df, "customer_id", "customer_name", "email") == expected


def test_line_ending_style_does_not_affect_records(spark, tmp_path):
    csv_by_batch = {
        "crlf-then-lf": "booking_id,amount\r\n1,10\n\n2\n3,30\n",
        "lf-then-crlf": 'booking_id,amount\n1,10\r\n\r\n2\r\n3,"30"\r\n',
        "cr": "booking_id,amount\r1,10\r\r2,\r3,30\r",
    }
    for batch, text in csv_by_batch.items():
        write_landing_file(tmp_path, BOOKINGS.key(batch), text)
    records_df = LandingFolder(spark, str(tmp_path)).records(BOOKINGS, csv_by_batch)
    assert to_multiset(records_df.select("booking_id", "amount")) == {
        (1, 10): 3,
        (2, None): 3,
        (3, 30): 3,
    }


def test_reads_batch_from_directory_of_part_files(spark, tmp_path):
    batch = "day [1]+50%"
    for part in (1, 2):
        write_landing_file(
            tmp_path,
            f"{BOOKINGS.key(batch)}/{part}.csv",
            make_feed_csv(BOOKINGS, make_booking(booking_id=part)),
        )
    source = LandingFolder(spark, str(tmp_path))
    assert values(source.listing(), "object_key") == [BOOKINGS.key(batch)]
    assert values(source.records(BOOKINGS, [batch]), "date_str", "booking_id") == [
        (batch, 1),
        (batch, 2),
    ]


def test_each_part_file_uses_its_own_header(spark, tmp_path):
    write_landing_file(
        tmp_path, f"{BOOKINGS.key('day')}/1.csv", "amount,discount\n100,1\n"
    )
    write_landing_file(
        tmp_path, f"{BOOKINGS.key('day')}/2.csv", "discount,amount\n2,200\n"
    )
    records_df = LandingFolder(spark, str(tmp_path)).records(BOOKINGS, ["day"])
    assert values(records_df, "amount", "discount") == [(100, 1), (200, 2)]


def test_reads_mixed_gzip_plain_and_empty_part_files(spark, tmp_path):
    write_landing_file(
        tmp_path, f"{BOOKINGS.key('day')}/1.csv", "amount,hotel_name\n100,Inn\n"
    )
    batch_dir = tmp_path / BOOKINGS.key("day")
    (batch_dir / "2.csv.gz").write_bytes(
        gzip.compress('hotel_name,amount\r\n"Château\nInn",200\r\n'.encode())
    )
    (batch_dir / "3.csv.gz").write_bytes(gzip.compress(b""))
    (batch_dir / "4.csv.gz").write_bytes(b"")
    records_df = LandingFolder(spark, str(tmp_path)).records(BOOKINGS, ["day"])
    assert values(records_df, "amount", "hotel_name") == [
        (100, "Inn"),
        (200, "Château\nInn"),
    ]


@pytest.mark.parametrize("kept_share", [0.001, 0.9])
def test_truncated_gzip_part_fails_only_its_batch(spark, tmp_path, kept_share):
    compressed = gzip.compress(
        csv_text(
            ["booking_id"], [[booking_id] for booking_id in range(50_000)]
        ).encode()
    )
    # Simulate corruption by truncating the compressed file.
    for batch, content in {
        "sound": compressed,
        "cut": compressed[: int(len(compressed) * kept_share)],
    }.items():
        (tmp_path / BOOKINGS.key(batch)).mkdir(parents=True)
        (tmp_path / BOOKINGS.key(batch) / "1.csv.gz").write_bytes(content)
    with pytest.raises(UnreadableFilesError) as exc_info:
        LandingFolder(spark, str(tmp_path)).records(BOOKINGS, ["sound", "cut"])
    assert list(exc_info.value.reasons) == ["cut"]


def test_unterminated_quote_fails_its_batch_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LONGEST_FIELD_CHARACTERS", 1000)
    write_landing_file(
        tmp_path, BOOKINGS.key("sound"), "booking_id,hotel_name\n1,Inn\n"
    )
    write_landing_file(
        tmp_path,
        BOOKINGS.key("open"),
        'booking_id,hotel_name\n1,"Inn\n' + "2,Inn\n" * 500,
    )
    with pytest.raises(UnreadableFilesError) as exc_info:
        LandingFolder(spark, str(tmp_path)).records(BOOKINGS, ["sound", "open"])
    assert list(exc_info.value.reasons) == ["open"]


def test_reads_doubled_quotes_and_byte_order_mark(spark, tmp_path):
    write_landing_file(
        tmp_path,
        CUSTOMERS.key("day"),
        '\ufeffcustomer_id,customer_name\n1,"Ada ""Q"" \\ Quill"\n',
    )
    records_df = LandingFolder(spark, str(tmp_path), escape='"').records(
        CUSTOMERS, ["day"]
    )
    assert values(records_df, "customer_id", "customer_name") == [
        (1, 'Ada "Q" \\ Quill')
    ]


def test_malformed_records_are_quarantined_with_object_key(spark, warehouse):
    key = f"offices/7/{BOOKINGS.key('day')}"
    uploads.quarantine_malformed_records(
        create_uploads_df(spark, {key: "booking_id,amount\n1,5\n2\n3,5,5\n4,five\n"}),
        warehouse,
    )
    quarantined_df = warehouse.table("csv_quarantine").read()
    assert values(quarantined_df, "object_key", "record_no", "record") == [
        (key, 2, "2"),
        (key, 3, "3,5,5"),
        (key, 4, "4,five"),
    ]


def test_ingested_table_supports_partition_pruning_by_batch(spark, warehouse):
    files = {
        f"offices/7/{BOOKINGS.key(batch)}": make_feed_csv(BOOKINGS, make_booking())
        for batch in "ab"
    }
    uploads.ingest(create_uploads_df(spark, files), BOOKINGS, warehouse)
    batch_df = warehouse.table("office_bookings").read(["b"])
    assert values(batch_df, "date_str") == ["b"] and len(batch_df.inputFiles()) == 1


def test_office_pair_loads_once_and_late_file_completes_pair(spark, warehouse):
    pair = {
        feed.key("d"): make_feed_csv(feed, make_booking() | make_customer())
        for feed in (BOOKINGS, CUSTOMERS)
    }
    files = {
        f"offices/{office}/{key}": text
        for office in ("east", "west")
        for key, text in pair.items()
    }
    first_load_df = uploads.load_office_batches(
        create_uploads_df(spark, dict(list(files.items())[:3])), warehouse
    )
    assert values(first_load_df, "office") == ["east"]

    second_load_df = uploads.load_office_batches(
        create_uploads_df(spark, files), warehouse
    )
    assert values(second_load_df, "office", "total_amount_sum") == [
        ("east", 90),
        ("west", 90),
    ]
    assert to_multiset(warehouse.table("office_ledger").read()) == {
        ("east", "d"): 1,
        ("west", "d"): 1,
    }
    (alert,) = warehouse.alerts().read().collect()
    assert (
        alert.error == "Missing paired file for d" and '"office":"west"' in alert.detail
    )


def test_loaded_and_unchanged_rejected_office_pairs_are_not_reparsed(spark, warehouse):
    pair = {
        feed.key("d"): make_feed_csv(feed, make_booking() | make_customer())
        for feed in (BOOKINGS, CUSTOMERS)
    }
    files = {
        f"offices/{office}/{key}": text
        for office in ("east", "west")
        for key, text in pair.items()
    }
    uploads_df = create_uploads_df(
        spark, files | {f"offices/west/{BOOKINGS.key('d')}": ""}
    )
    uploads.load_office_batches(uploads_df, warehouse)
    fail_on_parse_df = materialize(uploads_df).withColumn(
        "csv_text", F.expr("CAST(raise_error(object_key) AS STRING)")
    )
    assert values(
        uploads.load_office_batches(fail_on_parse_df, warehouse), "office"
    ) == ["east"]
    assert warehouse.alerts().read().count() == 1

    corrected_df = create_uploads_df(spark, files).withColumn(
        "arrived_at", F.expr("arrived_at + INTERVAL 1 HOUR")
    )
    assert values(uploads.load_office_batches(corrected_df, warehouse), "office") == [
        "east",
        "west",
    ]
