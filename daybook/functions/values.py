"""Value-level predicates and strict parsing of strings into numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_not_blank(text: Column | str) -> Column:
    """Return true if the text contains a non-space character, or null for null input."""
    return F.trim(text) != ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that manually entered names can be compared."""
    return F.lower(F.trim(text))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or doesn't fit the type.

    A plain cast would accept ``" 5"``, ``"1e3"`` or ``"2025-3"`` and drop excess decimal places,
    hiding malformed values from the data quality rules.
    """
    match data_type:
        case StringType():
            return text
        case IntegralType():
            pattern = INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"\A-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
        case DateType():
            pattern = _ISO_DATE_PATTERN
        case _:
            raise TypeError(f"no spelling is defined for {data_type.simpleString()}")
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_batch_date(batch: Column | str) -> Column:
    """Parse a batch name as a yyyy-MM-dd or yyyyMMdd date, returning null for other names."""
    return parse_as(
        F.regexp_replace(batch, _COMPACT_DATE_PATTERN, "$1-$2-$3"), DateType()
    )
