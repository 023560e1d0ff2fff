"""Batch sources for the daily load: CSV files in a landing folder, or typed feed tables."""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import UnreadableFilesError
from daybook.functions.values import parse_as
from daybook.schemas import BOOKINGS, FEEDS, INPUT_SCHEMAS, TEXT, Feed, build_schema
from daybook.sources.datasets import create_dataframe, read_table
from daybook.sources.files import Folder
from daybook.sources.scratch import materialize

# Exceeding these limits indicates a non-CSV file or an unclosed quote. The batch fails; nothing is truncated.
MAX_HEADER_BYTES = 16 * 1024
LONGEST_FIELD_CHARACTERS = 4 * 1024**2

# Spark reads a quoted empty field as null unless nullValue is set to some other string.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"
_FIRST_LINE = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*([^\r\n]*)(\r\n|\r|\n|)")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_JVM_ERRORS = (Py4JJavaError, PySparkException)


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


class _FilePart(NamedTuple):
    layout: _CsvLayout
    path: str


class BatchSource(Protocol):
    """Interface for listing daily files and reading their typed records."""

    def listing(self) -> DataFrame:
        """Return ``object_key`` and ``arrived_at`` for every entry in the two source folders."""

    def records(self, feed: Feed, batches: Collection[str]) -> DataFrame:
        """Return a feed's records for the given batches as a DataFrame that is cheap to re-read.

        Raises ``UnreadableFilesError`` for any batches whose files can't be read.
        """


@dataclass(frozen=True)
class FeedTableSource:
    """Batch source backed by the typed feed tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        """Read the ``landing_files`` table."""
        return read_table(self.spark, self.data_dir, "landing_files")

    def records(self, feed: Feed, batches: Collection[str]) -> DataFrame:
        """Read the given batches. The filter is pushed down to the Parquet scan."""
        table_name = "booking_feed" if feed is BOOKINGS else "customer_feed"
        return read_table(self.spark, self.data_dir, table_name).filter(
            F.col("date_str").isin(*batches)
        )


@dataclass(frozen=True)
class LandingFolder:
    """Batch source for CSV files under ``root/source/booking-data`` and ``root/source/customer-data``.

    Quoted fields may contain line breaks. ``escape`` escapes a quote inside a quoted field: a
    backslash, or ``"`` for RFC 4180. With ``keep_empty_text``, a quoted empty field is read as an empty
    string rather than null.

    Records end with any mix of LF and CRLF, or all with CR if the header does. Multiline CSV is not
    splittable, so Spark reads each file in a single task. A large batch should therefore land as a folder
    of part files, named like the file it replaces. Each part has its own header and is treated as
    gzipped if its name ends in ``.gz``.
    """

    spark: SparkSession
    root: str
    escape: str = "\\"
    keep_empty_text: bool = False

    def listing(self) -> DataFrame:
        """List the entries in both source folders (two entries per day)."""
        files = [
            (f"{feed.folder}/{name}", modified_at)
            for feed in FEEDS
            for name, modified_at in Folder(self.spark, f"{self.root}/{feed.folder}")
            .change_times()
            .items()
        ]
        return create_dataframe(self.spark, files, INPUT_SCHEMAS["landing_files"])

    def records(self, feed: Feed, batches: Collection[str]) -> DataFrame:
        """Parse the given batches once and materialize them as Parquet for validation and loading."""
        parts = self._parts(feed, batches)
        try:
            return self._parse(
                feed, [part for batch_parts in parts.values() for part in batch_parts]
            )
        except _JVM_ERRORS as error:
            failures = _is_read_failure(error) and self._read_failures(feed, parts)
            if not failures:
                raise
            raise UnreadableFilesError(failures) from error

    def _parts(
        self, feed: Feed, batches: Collection[str]
    ) -> dict[str, list[_FilePart]]:
        """List each batch's part files, skipping those without a header."""
        folder = Folder(self.spark, f"{self.root}/{feed.folder}")
        batch_by_key = {feed.key(batch): batch for batch in batches}
        parts, failures = defaultdict(list), {}
        for name in folder.names():
            if (batch := batch_by_key.get(f"{feed.folder}/{name}")) is None:
                continue
            try:
                for part in folder.parts(name):
                    layout = self._layout(
                        folder.head(part, MAX_HEADER_BYTES, unpack=True)
                    )
                    if layout.header:
                        parts[batch].append(
                            _FilePart(layout, f"{self.root}/{feed.folder}/{part}")
                        )
            except (*_JVM_ERRORS, ValueError) as error:
                failures[batch] = _format_root_cause(feed, batch, error)
        if failures:
            raise UnreadableFilesError(failures)
        return parts

    def _layout(self, leading_bytes: bytes) -> _CsvLayout:
        first_line = _FIRST_LINE.match(leading_bytes)
        if first_line.end() == MAX_HEADER_BYTES:
            raise ValueError("the header line doesn't end")
        reader = csv.reader(
            [first_line[1].decode()],
            escapechar=None if self.escape == '"' else self.escape,
        )
        return _CsvLayout(tuple(next(reader)), first_line[2].decode())

    def _parse(self, feed: Feed, parts: Sequence[_FilePart]) -> DataFrame:
        """Parse part files with one read per layout, since Spark applies an explicit schema by position."""
        paths = defaultdict(list)
        for layout, path in parts:
            paths[layout].append(_GLOB_CHARACTER.sub(r"\\\g<0>", path))
        if not paths:
            return create_dataframe(self.spark, [], feed.schema)
        dfs = (
            _apply_feed_schema(
                self._read_fields(layout, paths[layout]), layout.header, feed
            )
            for layout in paths
        )
        return materialize(reduce(lambda acc, df: acc.unionByName(df), dfs))

    def _read_failures(
        self, feed: Feed, parts: Mapping[str, Sequence[_FilePart]]
    ) -> dict[str, str]:
        """Parse each batch in isolation and return an error message for each unreadable one."""
        failures = {}
        for batch, batch_parts in parts.items():
            try:
                self._parse(feed, batch_parts)
            except _JVM_ERRORS as error:
                if not _is_read_failure(error):
                    raise
                failures[batch] = _format_root_cause(feed, batch, error)
        return failures

    def _read_fields(self, layout: _CsvLayout, paths: list[str]) -> DataFrame:
        """Read each record's source ``file`` and its fields as strings named ``field_0``, ``field_1``, etc.

        By default, Spark assumes the first line ending it finds is used throughout. To support mixed
        endings, split records on LF and drop any CR left in the last field or as a blank line.
        """
        names = [f"field_{index}" for index in range(len(layout.header))]
        raw_df = self.spark.read.csv(
            paths,
            build_schema(**dict.fromkeys(names, TEXT)),
            header=True,
            multiLine=True,
            escape=self.escape,
            nullValue=_UNUSED_NULL_MARKER if self.keep_empty_text else "",
            maxCharsPerColumn=LONGEST_FIELD_CHARACTERS,
            **(
                {"lineSep": "\r"}
                if layout.line_end == "\r"
                else {"lineSep": "\n", "comment": "\r"}
            ),
        )
        cleaned_exprs = []
        for index, name in enumerate(names):
            is_last = f"coalesce({', '.join([*names[index + 1 :], 'NULL'])}) IS NULL"
            trimmed = f"nullif(left({name}, length({name}) - 1), '')"
            field_expr = rf"IF(endswith({name}, '\r') AND {is_last}, {trimmed}, {name})"
            # Normalize embedded CRLF so a sender switching line endings doesn't register as an address change.
            cleaned_exprs.append(
                rf"replace({field_expr}, '\r\n', '\n')"
                if layout.line_end == "\r\n"
                else field_expr
            )
        return raw_df.selectExpr("_metadata.file_path", *cleaned_exprs).toDF(
            "file", *names
        )


def _is_read_failure(error: Exception) -> bool:
    return "FAILED_READ_FILE" in str(error)


def _format_root_cause(feed: Feed, batch: str, error: Exception) -> str:
    """Build an error message from the first line of the exception's root cause."""
    cause = re.split(r"\nCaused by: |\n: ", str(error))[-1].partition("\n")[0]
    return f"Unreadable file {feed.key(batch)}: {cause}"


def _apply_feed_schema(
    raw_df: DataFrame, header: Sequence[str], feed: Feed
) -> DataFrame:
    """Cast raw fields to the feed schema by header name, and derive ``date_str`` from the file path."""

    def get_raw_column(name: str) -> Column:
        return (
            F.col(f"field_{header.index(name)}")
            if name in header
            else F.lit(None).cast(TEXT)
        )

    encoded_batch = F.regexp_extract(
        F.substring_index("file", feed.key_start, -1), r"\A([^/]*)\.csv", 1
    )
    return raw_df.select(
        *(
            parse_as(get_raw_column(field.name), field.dataType).alias(field.name)
            for field in feed.file_schema
        ),
        F.url_decode(F.replace(encoded_batch, F.lit("+"), F.lit("%2B"))).alias(
            "date_str"
        ),
    )
