"""Tests for data quality validation at, above and below each rule's threshold, and for quarantining."""

from itertools import count

import pytest

from daybook.operators.quality import QualityValidator, has_min_completeness
from daybook.plans.quarantine import quarantine
from daybook.schemas import BOOKINGS, CUSTOMERS
from daybook.sources.datasets import read_table
from tests.support import (
    to_multiset,
    make_booking,
    make_customer,
    create_input_df,
    values,
)

VALID_ROWS = [{}]


def make_partially_named_bookings(column, booking_type, num_populated, num_rows):
    blanks = [None, "", "  "] * num_rows
    names = ["\t"] * num_populated + blanks[: num_rows - num_populated]
    return [{"booking_type": booking_type, column: name} for name in names]


def make_hotel_bookings(num_populated, num_rows):
    return make_partially_named_bookings("hotel_name", "Hotel", num_populated, num_rows)


def make_flight_bookings(num_populated, num_rows):
    return make_partially_named_bookings(
        "flight_number", "Flight", num_populated, num_rows
    )


# Each case lists its rows as overrides of a valid row, followed by the expected error.
BOOKING_CASES = {
    "no rows": ([], "Size is 0"),
    "repeated id": ([{"booking_id": -65}] * 2, "booking_id is not unique"),
    "ids 64 apart": (
        [{"booking_id": booking_id} for booking_id in (-64, 0, 64, 2**40)],
        None,
    ),
    "null ids": ([{"booking_id": None}] * 2, None),
    "optional nulls": ([{"quantity": None, "discount": None}], None),
    "zeros": ([{"amount": 0, "quantity": 0, "discount": 0}], None),
    "blank type and status": ([{"booking_type": "", "booking_status": " "}], None),
    **{
        f"null {column}": ([{}, {column: None}], f"{column} has null values")
        for column in (
            "customer_id",
            "booking_date",
            "amount",
            "booking_type",
            "booking_status",
        )
    },
    **{
        f"negative {column}": ([{}, {column: -1}], f"{column} has negative values")
        for column in ("amount", "quantity", "discount")
    },
    "half the hotels": (make_hotel_bookings(50, 100), None),
    "too few hotels": (
        make_hotel_bookings(49, 100),
        "hotel_name completeness is 49.00%",
    ),
    "four flights in five": (make_flight_bookings(4, 5), None),
    "too few flights": (
        make_flight_bookings(79, 100),
        "flight_number completeness is 79.00%",
    ),
    "no named flight": (
        make_flight_bookings(0, 1),
        "flight_number completeness is 0.00%",
    ),
    "a tie goes down to even": (
        make_hotel_bookings(1, 32),
        "hotel_name completeness is 3.12%",
    ),
    "a tie goes up to even": (
        make_hotel_bookings(3, 32),
        "hotel_name completeness is 9.38%",
    ),
    "another spelling of the type": (
        make_partially_named_bookings("hotel_name", "hotel", 0, 3),
        None,
    ),
    "the first broken rule": (
        [{"amount": -1}, {"booking_status": None}],
        "booking_status has null values",
    ),
}
CUSTOMER_CASES = {
    "no rows": ([], "Size is 0"),
    "repeated id": ([{"customer_id": 5}] * 2, "customer_id is not unique"),
    "null ids and phones": ([{"customer_id": None, "phone_number": None}] * 2, None),
    **{
        f"null {column}": ([{}, {column: None}], f"{column} has null values")
        for column in (
            "customer_name",
            "customer_address",
            "email",
            "valid_from",
            "valid_to",
        )
    },
}
CASES = {
    **{
        f"bookings: {name}": (
            rows,
            VALID_ROWS,
            error and f"Booking Data Check Failed: {error}",
        )
        for name, (rows, error) in BOOKING_CASES.items()
    },
    **{
        f"customers: {name}": (
            VALID_ROWS,
            rows,
            error and f"Customer Data Check Failed: {error}",
        )
        for name, (rows, error) in CUSTOMER_CASES.items()
    },
    "both without rows": ([], [], "Booking Data Check Failed: Size is 0"),
}


@pytest.fixture(scope="module")
def feeds(spark):
    """Return booking and customer DataFrames with one batch per test case."""
    ids = count(1000)
    bookings, customers = [], []
    for batch, (booking_rows, customer_rows, _) in CASES.items():
        bookings += [
            make_booking(booking_id=next(ids), date_str=batch) | row
            for row in booking_rows
        ]
        customers += [
            make_customer(customer_id=next(ids), date_str=batch) | row
            for row in customer_rows
        ]
    return create_input_df(spark, "booking_feed", bookings), create_input_df(
        spark, "customer_feed", customers
    )


@pytest.fixture(scope="module")
def errors(spark, feeds):
    batches_df = spark.createDataFrame(
        [(batch, "ready") for batch in CASES], "date_str STRING, status STRING"
    )
    return dict(
        values(QualityValidator().verdicts(batches_df, *feeds), "date_str", "error")
    )


@pytest.mark.parametrize("case", CASES)
def test_validator_reports_expected_error(errors, case):
    assert errors[case] == CASES[case][2]


def test_validator_accepts_custom_rules(feeds):
    report_df = QualityValidator(
        [has_min_completeness("hotel_name", "Hotel", percent=51)]
    ).report(*feeds)
    half_complete_df = report_df.filter("date_str = 'bookings: half the hotels'")
    assert values(half_complete_df, "ordinal", "metric", "passed", "first_failure") == [
        (1, 0.5, False, True)
    ]


@pytest.mark.parametrize(
    ("feed", "table"), [(BOOKINGS, "booking_feed"), (CUSTOMERS, "customer_feed")]
)
def test_each_input_row_is_either_clean_or_quarantined(
    spark, awkward_dir, warehouse, feed, table
):
    input_df = read_table(spark, awkward_dir, table)
    quarantined = to_multiset(quarantine(input_df, feed, warehouse).drop("reasons"))
    clean = to_multiset(warehouse.table(f"clean_{feed.name}").read())
    assert clean and quarantined and not clean & quarantined
    assert clean + quarantined == to_multiset(input_df)
