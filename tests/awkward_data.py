"""Small input tables that are dense with edge cases.

All data is synthetic, including the people, their contact details, and the malformed CSV and JSON.
Values are drawn from small sets so that ties, duplicates and collisions are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache

from daybook.schemas import BOOKINGS, CUSTOMERS, FEEDS, OPEN_END_DATE, Feed
from tests.support import make_booking, csv_text, make_customer

AGENCY_CUSTOMER_ID = 1
START_TIME = datetime(2025, 3, 1)
CUSTOMER_IDS = [*range(1, 25), -3, 2**40]
VALID_BATCHES = [
    *(f"2025-03-{day:02d}" for day in range(1, 11)),
    "20250311",
    "2025-02-30",
    "late 50%+",
]
# Otherwise valid batches with one extra invalid row, specified as overrides of a valid row.
BOOKING_VIOLATIONS = {
    "2025-04-01": {"booking_id": 1},
    "2025-04-02": {"booking_status": None, "amount": Decimal(-1)},
    "2025-04-03": {"discount": Decimal("-0.01")},
}
CUSTOMER_VIOLATIONS = {
    "2025-04-04": {"customer_id": AGENCY_CUSTOMER_ID},
    "2025-04-05": {"valid_from": None},
}
CORRUPTED_BATCHES = ["2025-04-06", "2025-04-07"]
NO_BOOKINGS, NO_CUSTOMERS, NO_ROWS, FEW_NAMES, UNPAIRED = (
    f"2025-04-{day}" for day in range(10, 15)
)
LEDGER = ["2025-01-01", "2025-03-01", "2025-01-01", "2025-04-01", "2025-01-09"]

NAMES = [
    "Ada Quill",
    "ada quill ",
    "Ada Quil",
    "Zoë Ñ",
    "Zoë Ñ",
    "Ａ",
    "\U0001f334",
    "",
    " ",
]
ADDRESSES = [
    "1 Pier Road\nSaltby, QB 12345",
    'c/o "Mill", back\\door\r\nSaltby, QB 12345',
    "2 Hill\nOxton, XK 00001",
    "3 Hill\nOxton, XK 00001\n",
    "Oxton, xk 00001",
]
PHONES = ["999 100", "(999) 100", "999-200x1", "n/a", None, None]
HOTELS = ["Harbour Inn"] * 12 + [
    " harbour inn",
    'Villa "Ré", Sud',
    "ホテル",
    "\t",
    "  ",
    "",
    None,
]


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for each of the nine input tables."""
    rng = random.Random(seed)
    bookings, customers = _make_feeds(rng)
    batches = sorted({row["date_str"] for row in bookings + customers} | {NO_ROWS})
    keys = [feed.key(batch) for batch in batches for feed in FEEDS]
    keys.remove(CUSTOMERS.key(UNPAIRED))
    unexpected_keys = [CUSTOMERS.key(UNPAIRED) + suffix for suffix in (".tmp", "\n")]
    unexpected_keys += [
        "old/" + CUSTOMERS.key(UNPAIRED),
        BOOKINGS.key("2025-03-01_v2"),
        BOOKINGS.key("a").upper(),
    ]
    return {
        "booking_feed": bookings,
        "customer_feed": customers,
        "stored_fact": _make_stored_fact(rng),
        "stored_customers": _make_stored_customers(rng),
        "landing_files": [
            {"object_key": key, "arrived_at": _random_timestamp(rng)}
            for key in keys + unexpected_keys
        ],
        "ledger_versions": _make_ledger_versions(),
        "csv_uploads": _make_uploads(rng),
        "arrival_events": _make_notifications(rng, keys + unexpected_keys),
        "bus_events": _make_bus_events(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        minutes=15 * rng.randrange(120), microseconds=rng.choice([0, 0, 1])
    )


def _make_booking(rng: random.Random, booking_id: int, batch: str) -> dict:
    booking_type = rng.choice(["Hotel"] * 5 + ["Flight"] * 4 + ["hotel", "Car", ""])
    return make_booking(
        booking_id=rng.choice([booking_id] * 9 + [None]) if booking_id != 1 else 1,
        customer_id=rng.choice([AGENCY_CUSTOMER_ID] * 12 + CUSTOMER_IDS + [500, 501]),
        booking_date=date(2024, 10, 20) + timedelta(rng.randrange(200)),
        amount=Decimal(
            rng.choice(
                [99, 100, 101, 102, 105] * 5 + [0, "0.01", "655.36", 10_000, 10**12]
            )
        ),
        booking_type=booking_type,
        quantity=rng.choice([1, 1, 1, 2, 0, None]),
        discount=rng.choice([Decimal(0), Decimal("9.99"), Decimal(150), None]),
        booking_status=rng.choice(["Completed", "Cancelled", "Pending", "cancelled"]),
        hotel_name=rng.choice(HOTELS) if booking_type != "Flight" else None,
        flight_number=(
            rng.choice(["XC1", "xc1 ", "ZF2"]) if booking_type == "Flight" else None
        ),
        date_str=batch,
    )


def _make_customer(rng: random.Random, customer_id: int | None, batch: str) -> dict:
    def maybe_replace(default, alternatives):
        return rng.choice(alternatives) if rng.random() < 0.12 else default

    id_or_zero = customer_id or 0
    return make_customer(
        customer_id=customer_id,
        customer_name=maybe_replace(NAMES[id_or_zero % 4], NAMES),
        customer_address=maybe_replace(ADDRESSES[id_or_zero % 5], ADDRESSES),
        phone_number=rng.choice(PHONES) if id_or_zero % 2 else f"777 {customer_id}",
        email=maybe_replace(
            f"{customer_id}@mail.example",
            [f" {id_or_zero + 2}@MAIL.example", "", "999100"],
        ),
        valid_from=maybe_replace(
            date(2024, 1, 1), [date(2023, 1, 1), date(2025, 1, 1), OPEN_END_DATE]
        ),
        valid_to=maybe_replace(OPEN_END_DATE, [date(2025, 1, 1)]),
        date_str=batch,
    )


def _make_valid_batch(
    rng: random.Random, batch: str, size: int
) -> tuple[list[dict], list[dict]]:
    booking_ids = [*range(1, size), 63, 64, -1, -64, 2**63 - 1, -(2**63)]
    customer_ids = [
        AGENCY_CUSTOMER_ID,
        *rng.sample(CUSTOMER_IDS[1:], size // 2),
        None,
        None,
    ]
    return [_make_booking(rng, i, batch) for i in booking_ids], [
        _make_customer(rng, i, batch) for i in customer_ids
    ]


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_nulls = [{**row, rng.choice(list(row)[:-1]): None} for row in rows]
    return rows[::3] + rows_with_nulls + rows_with_nulls[:5]


def _make_feeds(rng: random.Random) -> tuple[list[dict], list[dict]]:
    all_bookings, all_customers = [], []
    special_batches = [NO_BOOKINGS, NO_CUSTOMERS, FEW_NAMES, UNPAIRED]
    for batch in [
        *VALID_BATCHES,
        *BOOKING_VIOLATIONS,
        *CUSTOMER_VIOLATIONS,
        *CORRUPTED_BATCHES,
        *special_batches,
    ]:
        bookings, customers = _make_valid_batch(
            rng, batch, rng.choice([6, 30, 30, 30, 40])
        )
        if batch in BOOKING_VIOLATIONS:
            bookings.append(
                make_booking(
                    **{"booking_id": 99, "date_str": batch, **BOOKING_VIOLATIONS[batch]}
                )
            )
        if batch in CUSTOMER_VIOLATIONS:
            customers.append(
                make_customer(
                    **{
                        "customer_id": 99,
                        "date_str": batch,
                        **CUSTOMER_VIOLATIONS[batch],
                    }
                )
            )
        if batch in CORRUPTED_BATCHES:
            resent_bookings = [{**row, "date_str": batch} for row in all_bookings[:6]]
            bookings = _corrupt_rows(rng, bookings) + resent_bookings
            customers = _corrupt_rows(rng, customers)
        if batch == FEW_NAMES:
            hotel_names = enumerate(["Inn"] + [" "] * 31)
            bookings = [
                make_booking(booking_id=i, hotel_name=name, date_str=batch)
                for i, name in hotel_names
            ]
        all_bookings += bookings if batch != NO_BOOKINGS else []
        all_customers += customers if batch != NO_CUSTOMERS else []
    return all_bookings, all_customers


def _make_stored_fact(rng: random.Random) -> list[dict]:
    return [
        {
            "booking_type": booking_type,
            "customer_id": customer_id,
            "date_str": batch,
            "total_amount_sum": rng.choice(
                [Decimal(100), Decimal(100), Decimal("-5.50"), None]
            ),
            "total_quantity_sum": rng.choice([1, 2]),
        }
        for batch in [
            "2025-01-01",
            "2025-01-02",
            "2025-03-01",
            "2025-03-02",
            "2025-04-01",
        ]
        for booking_type in ["Hotel", "Flight", "hotel"]
        for customer_id in range(1, 130 if booking_type == "Hotel" else 20)
        if rng.random() < 0.6
    ]


def _make_stored_customers(rng: random.Random) -> list[dict]:
    rows = [
        _make_customer(rng, customer_id, "")
        for customer_id in [*range(1, 16), *range(1, 8), 500, None]
    ]
    for customer_id in [AGENCY_CUSTOMER_ID] * 90 + [*range(2, 20), None] * 2:
        start = date(2024, 9, 1) + timedelta(4 * rng.randrange(50))
        end = rng.choice(
            [start + timedelta(days) for days in (-4, 0, 4, 4, 8, 20, 100)]
            + [OPEN_END_DATE]
        )
        rows.append(
            {
                **_make_customer(rng, customer_id, ""),
                "valid_from": start,
                "valid_to": end,
            }
        )
    return rows + rows[::9]


def _make_ledger_versions() -> list[dict]:
    bodies = [
        "{}",
        '{"processed_dates": ["a", "b", "a", null, 7]}',
        '{"processed_dates": ["b"]}',
        '{"processed_dates": ["a", "b"',
        '{"processed_dates": ["b", "a", "c"]}',
        '{"processed_dates": ["a"]}}',
        '{"processed_dates": "a"}',
        json.dumps({"processed_dates": [*LEDGER[:2], None, *LEDGER[2:]]}),
    ]
    return [
        {
            "version_id": 3 * index,
            "written_at": START_TIME - timedelta(index),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def _make_upload_csv(
    rng: random.Random, feed: Feed, rows: list[dict], corruption: str
) -> str:
    header = feed.file_schema.names[:]
    if corruption == "columns":
        other_feed_column = "valid_to" if feed is BOOKINGS else "amount"
        header = [*rng.sample(header, len(header) - 1), "Amount", other_feed_column]
    if corruption == "order":
        header = [*reversed(header), "channel"]
    records = [[row.get(name, "web") for name in header] for row in rows]
    records = [
        [v.replace("\\", "/") if isinstance(v, str) else v for v in record]
        for record in records
    ]
    if corruption == "values":
        edge_values = [
            " 5",
            "5 ",
            "+5",
            "1e3",
            "1.234",
            "1.",
            "-",
            "007",
            "-2.5",
            "9" * 17,
            "9" * 20,
            "٣",
        ]
        edge_values += [
            "5\n",
            "2025-02-30",
            "2025-3-01",
            "0000-01-01",
            "2025-03-01T00",
            "2024-02-29",
        ]
        edge_values += ["3000000000"]
        for record in records * 3:
            record[rng.randrange(len(header))] = rng.choice(edge_values)
    if corruption == "lengths":
        records = [
            rng.choice([fields, fields[:-1], fields[:2], [*fields, None], [" "]])
            for fields in records
        ]
    text = csv_text(
        header,
        records if corruption != "no records" else [],
        rng.choice(["\n", "\r\n"]),
    )
    return (
        ""
        if corruption == "empty"
        else rng.choice([text, text.rstrip("\r\n"), text + "\n\r\n"])
    )


def _make_uploads(rng: random.Random) -> list[dict]:
    corruptions = [
        "none",
        "order",
        "columns",
        "values",
        "lengths",
        "no records",
        "empty",
    ]
    files = {}
    for office, corruption in enumerate(corruptions * 2):
        for batch, corrupted_feed in [
            ("2025-03-01", BOOKINGS),
            ("2025-03-02", CUSTOMERS),
            ("x", None),
        ]:
            for feed, rows in zip(FEEDS, _make_valid_batch(rng, batch, 8), strict=True):
                text = _make_upload_csv(
                    rng, feed, rows, corruption if feed is corrupted_feed else "none"
                )
                files[f"offices/o_{office}/{feed.key(batch)}"] = text
    valid_csv = files.pop(f"offices/o_0/{BOOKINGS.key('x')}")
    for prefix in ("", "offices//", "offices/a/b/"):
        files[prefix + BOOKINGS.key("x")] = valid_csv
    return [
        {"object_key": key, "arrived_at": START_TIME, "csv_text": text}
        for key, text in files.items()
    ]


def make_notification_payload(*keys) -> str:
    """Build an S3 event notification payload for the given object keys."""
    return json.dumps({"Records": [{"s3": {"object": {"key": key}}} for key in keys]})


def _make_notifications(rng: random.Random, keys: list[str]) -> list[dict]:
    payloads = [make_notification_payload(key) for key in keys + keys[::3]]
    payloads += [make_notification_payload(f"offices/7/{key}") for key in keys[:3]] + [
        make_notification_payload(f"my{keys[0]}")
    ]
    payloads += [
        make_notification_payload("logs/x_2025-03-02.csv.csv"),
        make_notification_payload("plain"),
        make_notification_payload(""),
        make_notification_payload("a", keys[0]),
    ]
    payloads += [
        make_notification_payload(),
        make_notification_payload(None),
        make_notification_payload(7),
        make_notification_payload(keys[0])[:-2],
        make_notification_payload(keys[0]) + "x",
    ]
    payloads += ["", "[]", "{}"]
    malformed_records = [
        None,
        {},
        [None],
        [{}],
        [{"s3": None}],
        [{"s3": {}}],
        [{"s3": {"object": []}}],
    ]
    payloads += [
        json.dumps({"Records": records})
        for records in [*malformed_records, [{"s3": {"object": {}}}]]
    ]
    rows = [
        {"event_id": i, "received_at": _random_timestamp(rng), "payload": text}
        for i, text in enumerate(payloads)
    ]
    return rows + rows[::4]


def _make_bus_events(rng: random.Random) -> list[dict]:
    states = [
        "RUNNING",
        "RUNNING",
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "TIMEOUT",
        "STOPPED",
        "failed",
        None,
    ]
    rows = []
    for event_id in range(400):
        detail = {"job_name": rng.choice(["load", "load", "Load", "other", None])}
        if rng.random() < 0.5:
            source = rng.choice(["scheduler"] * 9 + ["custom.glue"])
            detail_type = "Glue Job State Change"
            detail |= {
                "run_id": rng.choice([*"abcdefghijklmn", None]),
                "state": rng.choice(states),
            }
        else:
            source = rng.choice(["custom.glue"] * 9 + ["backup"])
            detail_type = rng.choice(["A", "B"])
            detail |= {
                "date_str": rng.choice(["d1", "d2", "d3", None]),
                "state": "FAILED",
            }
            counts = {
                "row_count_before": 2**40,
                "row_count_after": 9,
                "expected_max": 8,
            }
            detail |= rng.choice(
                [{"error": 'a "long"\n' * 500}, counts, {"nested": {"error": "x"}}]
            )
        text = rng.choice(
            [json.dumps(detail)] * 12 + [json.dumps(detail)[:-1], "{}", "", None]
        )
        event = {
            "event_id": event_id,
            "event_time": _random_timestamp(rng),
            "source": source,
        }
        rows.append({**event, "detail_type": detail_type, "detail": text})
    return rows + rows[::5]
