"""Parsing of typed records from CSV files stored in a text column, one file per row.

Spark's CSV reader expects files and ``from_csv`` expects a single record, so the text is split with
regular expressions. All parsing runs in generated JVM code.

CSV dialect: a header line followed by comma-separated records terminated by LF or CRLF. Empty lines are
skipped. Double-quoted fields may contain commas, line breaks and ``\\"``. Empty fields are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from daybook.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN, parse_as
from daybook.schemas import DATE, FEEDS, TEXT, Feed

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?s)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"(?s)({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(
            field.startswith('"') & field.endswith('"'),
            F.regexp_replace(unquoted, r'\\(["\\])', "$1"),
        )
        .otherwise(field)
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` (the column names) and ``records`` (the raw records)."""
    lines = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1), ""
    )
    header = F.transform(
        _split_fields(F.get("lines", 0)),
        lambda name: F.coalesce(_unquote_field(name), F.lit("")),
    )
    return (
        files.withColumn("lines", lines)
        .withColumn("header", F.coalesce(header, F.array().cast("array<string>")))
        .withColumn("records", F.slice("lines", 2, F.size("lines")))
        .drop("csv_text", "lines")
    )


def _extract_raw_columns(files: DataFrame, column_names: list[str]) -> DataFrame:
    """Explode ``split_files`` output to one row per ``record`` and extract the named columns as strings.

    A file with no records yields one row with a null record.
    """
    column_indices = {
        name: F.array_position("header", name).cast("int") - 1 for name in column_names
    }
    return (
        files.withColumns(column_indices)
        .select("*", F.posexplode_outer("records").alias("record_index", "record"))
        .drop("records")
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumns(
            {name: _unquote_field(F.get("fields", name)) for name in column_names}
        )
    )


def parse_feed_records(
    files: DataFrame, feed: Feed, metadata_columns: list[str]
) -> DataFrame:
    """Parse one feed's files into its declared schema, preceded by the files' ``metadata_columns``.

    Columns are matched by header name. Missing, empty or unparsable values become null, and the
    rest of the record is kept.
    """
    return _parse_records(
        files.filter(F.col("kind") == feed.name),
        feed.file_schema.fields,
        metadata_columns,
    )


def parse_all_feed_records(files: DataFrame, metadata_columns: list[str]) -> DataFrame:
    """Parse all files in one pass like ``parse_feed_records``, returning ``kind`` and the columns of both feeds."""
    fields = {field.name: field for feed in FEEDS for field in feed.file_schema}
    return _parse_records(files, list(fields.values()), ["kind", *metadata_columns])


def _parse_records(
    files: DataFrame, fields: list[StructField], metadata_columns: list[str]
) -> DataFrame:
    records = _extract_raw_columns(
        split_files(files.select(*metadata_columns, "csv_text")),
        [field.name for field in fields],
    )
    return records.filter("record_index IS NOT NULL").select(
        *metadata_columns,
        *(
            parse_as(F.col(field.name), field.dataType).alias(field.name)
            for field in fields
        ),
    )


def audit_records(files: DataFrame) -> DataFrame:
    """Return each raw ``record`` with counts of schema violations in the record and its file's header.

    ``surplus_fields`` is negative if a record has too few fields. ``bad_values`` counts unparsable numbers
    and dates. A file with no records yields one row with a null record.
    """
    kind = F.col("kind")
    expected_columns = F.coalesce(
        *(F.when(kind == feed.name, F.lit(feed.file_schema.names)) for feed in FEEDS)
    )
    non_string_types = {
        f.name: f.dataType
        for feed in FEEDS
        for f in feed.file_schema
        if f.dataType != TEXT
    }
    headers = split_files(files.select("object_key", "kind", "csv_text")).withColumns(
        {
            "missing_columns": F.size(F.array_except(expected_columns, "header")),
            "header": F.transform(
                "header",
                lambda name: F.when(F.array_contains(expected_columns, name), name),
            ),
        }
    )
    headers = headers.withColumn("extra_columns", F.size(F.filter("header", F.isnull)))
    bad_value_count = sum(
        (F.col(name).isNotNull() & parse_as(F.col(name), data_type).isNull()).cast(
            "int"
        )
        for name, data_type in non_string_types.items()
    )
    return _extract_raw_columns(headers, list(non_string_types)).select(
        "object_key",
        "kind",
        "missing_columns",
        "extra_columns",
        (F.col("record_index") + 1).alias("record_no"),
        "record",
        (F.array_size("fields") - F.size("header")).alias("surplus_fields"),
        bad_value_count.alias("bad_values"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column position."""
    value = F.col("value")
    parsed_files = split_files(files.select("object_key", "kind", "csv_text"))
    cells = (
        parsed_files.select(
            "object_key", "kind", "header", F.explode_outer("records").alias("record")
        )
        .select(
            "object_key",
            "kind",
            "header",
            _split_fields(F.col("record")).alias("fields"),
        )
        .select(
            "object_key",
            "kind",
            "fields",
            F.posexplode_outer("header").alias("index", "column_name"),
        )
        .withColumn("value", _unquote_field(F.get("fields", "index")))
    )
    inferred_type = (
        F.when(F.bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(F.bool_and(value.rlike(DECIMAL_PATTERN)), "decimal")
        .when(
            F.bool_and(F.when(value.isNotNull(), parse_as(value, DATE).isNotNull())),
            "date",
        )
        .otherwise("string")
    )
    return (
        cells.filter("index IS NOT NULL")
        .groupBy(
            "object_key", "kind", (F.col("index") + 1).alias("column_no"), "column_name"
        )
        .agg(inferred_type.alias("inferred_type"))
    )
