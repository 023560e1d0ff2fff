"""Read input tables from a data directory using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from daybook.schemas import INPUT_SCHEMAS

# Split a large backlog into micro-batches of this size to limit reprocessing after an interruption.
MAX_BYTES_PER_TRIGGER = 256 * 1024**3


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the booking and customer feeds for all batches."""
    return read_tables(spark, data_dir, "booking_feed", "customer_feed")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    delivery_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a file stream. ``delivery_bytes`` limits micro-batch size; None means no limit."""
    reader = create_file_stream_reader(spark).schema(INPUT_SCHEMAS[table_name])
    if delivery_bytes:
        reader = reader.option("maxBytesPerTrigger", delivery_bytes)
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def list_batches(df: DataFrame) -> list[str]:
    """Collect the distinct batch identifiers in ascending order. There is one batch per day."""
    return sorted(row.date_str for row in df.select("date_str").distinct().collect())
