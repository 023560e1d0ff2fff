"""Column expressions for booking cost, product, status and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import MONEY_TOTAL


def net_cost() -> Column:
    """Return amount minus discount for the whole booking. May be negative; null if either input is null."""
    return F.expr("amount - discount")


def is_sale() -> Column:
    """Return true for bookings with a positive quantity, regardless of status."""
    return F.expr("quantity > 0")


def is_cancelled() -> Column:
    """Return true for status 'Cancelled' and false for any other status, including null."""
    return F.expr("booking_status <=> 'Cancelled'")


def booked_product() -> Column:
    """Return the hotel name for Hotel bookings, the flight number for Flight bookings, otherwise null."""
    return F.expr(
        "CASE booking_type WHEN 'Hotel' THEN hotel_name WHEN 'Flight' THEN flight_number END"
    )


def booking_month() -> Column:
    """Truncate the booking date to the first day of its month."""
    return F.trunc("booking_date", "month").alias("booking_month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return F.months_between(
        F.trunc(end_date, "month"), F.trunc(start_date, "month")
    ).cast("int")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
