"""Explicit input and output schemas, which avoid an extra scan for schema inference."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Sentinel valid_to for a customer's current version.
OPEN_END_DATE = date(9999, 12, 31)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """Location and schema of one of the two source files in a batch."""

    name: str
    label: str
    folder: str
    id_column: str
    file_schema: StructType

    @property
    def schema(self) -> StructType:
        """The file schema plus ``date_str``, the batch identifier from the file name."""
        return StructType([*self.file_schema, StructField("date_str", TEXT)])

    @property
    def key_start(self) -> str:
        """The object key prefix that precedes the batch identifier."""
        return f"{self.folder}/{self.name}_"

    def key(self, batch: str) -> str:
        """Return the object key of this feed's file for the given batch."""
        return f"{self.key_start}{batch}.csv"


BOOKINGS = Feed(
    name="bookings",
    label="Booking",
    folder="source/booking-data",
    id_column="booking_id",
    file_schema=build_schema(
        booking_id=LONG,
        customer_id=LONG,
        booking_date=DATE,
        amount=MONEY,
        booking_type=TEXT,
        quantity=INT,
        discount=MONEY,
        booking_status=TEXT,
        hotel_name=TEXT,
        flight_number=TEXT,
    ),
)

CUSTOMERS = Feed(
    name="customers",
    label="Customer",
    folder="source/customer-data",
    id_column="customer_id",
    file_schema=build_schema(
        customer_id=LONG,
        customer_name=TEXT,
        customer_address=TEXT,
        phone_number=TEXT,
        email=TEXT,
        valid_from=DATE,
        valid_to=DATE,
    ),
)

FEEDS = (BOOKINGS, CUSTOMERS)

HISTORY_SCHEMA = CUSTOMERS.file_schema

FACT_KEY = ("booking_type", "customer_id", "date_str")
FACT_SCHEMA = build_schema(
    booking_type=TEXT,
    customer_id=LONG,
    date_str=TEXT,
    total_amount_sum=MONEY,
    total_quantity_sum=LONG,
)

# Input tables, each stored as NAME.parquet in the data directory.
INPUT_SCHEMAS = {
    "booking_feed": BOOKINGS.schema,
    "customer_feed": CUSTOMERS.schema,
    "stored_fact": FACT_SCHEMA,
    "stored_customers": HISTORY_SCHEMA,
    "landing_files": build_schema(object_key=TEXT, arrived_at=TIMESTAMP),
    "ledger_versions": build_schema(version_id=LONG, written_at=TIMESTAMP, body=TEXT),
    "csv_uploads": build_schema(object_key=TEXT, arrived_at=TIMESTAMP, csv_text=TEXT),
    "arrival_events": build_schema(event_id=LONG, received_at=TIMESTAMP, payload=TEXT),
    "bus_events": build_schema(
        event_id=LONG, event_time=TIMESTAMP, source=TEXT, detail_type=TEXT, detail=TEXT
    ),
}
