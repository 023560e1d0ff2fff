"""Helpers for building test tables and comparing results with each other and with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.schemas import FEEDS, INPUT_SCHEMAS, OPEN_END_DATE
from daybook.session import session_builder
from daybook.sources.files import VersionedDocument

_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.log.level": "OFF",
}


def get_test_session() -> SparkSession:
    """Return a local SparkSession with the library's configuration, sized for tests."""
    return (
        session_builder("daybook-tests")
        .master("local[*]")
        .config(map=_TEST_SPARK_CONF)
        .getOrCreate()
    )


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_booking(**changes) -> dict:
    """Build a booking record from valid defaults, overridden by ``changes``."""
    return {
        "booking_id": 1,
        "customer_id": 1,
        "booking_date": date(2025, 2, 1),
        "amount": Decimal("100.00"),
        "booking_type": "Hotel",
        "quantity": 1,
        "discount": Decimal("10.00"),
        "booking_status": "Completed",
        "hotel_name": "Harbour Inn",
        "flight_number": None,
        "date_str": "2025-03-01",
        **changes,
    }


def make_customer(**changes) -> dict:
    """Build a customer record from valid defaults, overridden by ``changes``."""
    return {
        "customer_id": 1,
        "customer_name": "Ada Quill",
        "customer_address": "1 Pier Road\nSaltby, QB 12345",
        "phone_number": "999 100",
        "email": "ada@mail.example",
        "valid_from": date(2024, 1, 1),
        "valid_to": OPEN_END_DATE,
        "date_str": "2025-03-01",
        **changes,
    }


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    schema = INPUT_SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Sequence[dict]
) -> Path:
    """Append one Parquet file to a table in ``data_dir`` and return the file's path."""
    path = Path(data_dir, f"{table_name}.parquet", f"{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )
    return path


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``data_dir``; tables not provided are written empty."""
    for table_name in INPUT_SCHEMAS:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def csv_text(
    header: list[str], records: list[list], line_terminator: str = "\n"
) -> str:
    """Format a header and records in the CSV dialect of the daily feeds."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        if value == "" or set(text) & set(',"\r\n'):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    return "".join(
        ",".join(map(format_field, row)) + line_terminator for row in [header, *records]
    )


def write_landing_file(root: Path | str, key: str, text: str) -> None:
    """Write text to the given object key in a landing directory."""
    path = Path(root, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_landing_batch(
    root: Path | str,
    batch: str,
    bookings: list[dict] | None,
    customers: list[dict] | None,
) -> None:
    """Write a batch's CSV files to a landing directory, skipping any feed passed as None."""
    for feed, rows in zip(FEEDS, (bookings, customers), strict=True):
        if rows is not None:
            header = feed.file_schema.names
            write_landing_file(
                root,
                feed.key(batch),
                csv_text(header, [[row[column] for column in header] for row in rows]),
            )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[dict]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row.values()
        )
        for row in rows
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as tuples (scalars for a single column), sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    return actual.num_rows


@contextmanager
def stopped_before_commit_to(name: str):
    """Inject a failure just before a commit to the named table or ledger, and expect the block to raise it."""
    original_write = VersionedDocument.write

    def write_or_fail(document, version, content):
        if f"/{name}/" in document.path_of(version):
            raise RuntimeError("stopped by the test")
        original_write(document, version, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedDocument, "write", write_or_fail)
        yield
