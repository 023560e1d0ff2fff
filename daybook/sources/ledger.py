"""Ledger of processed batches, stored as the JSON document ``{"processed_dates": [...]}``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import LedgerNotUpdatedError
from daybook.functions.json_documents import parse_processed_batches
from daybook.schemas import INT, TEXT, build_schema
from daybook.sources.datasets import create_dataframe
from daybook.sources.files import Folder, VersionedDocument

_PROCESSED_DATES_KEY = "processed_dates"
_ENTRY_SCHEMA = build_schema(entry_no=INT, date_str=TEXT)


class Ledger:
    """A snapshot of the ledger taken at construction, plus any changes made through this instance.

    The ledger has one entry per day. A missing ledger is treated as empty. An unreadable one raises
    an error, because treating it as empty would reload every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._document = VersionedDocument(spark, path)
        self.version = self._document.latest()
        self._content = self._document.read(self.version)

    @property
    def batches(self) -> list[str]:
        """The processed batches, in ledger order."""
        return self._content.get(_PROCESSED_DATES_KEY, [])

    def start_from(self, batches: Sequence[str]) -> None:
        """Seed the ledger with entries from a previous installation, unless it already exists."""
        if not self.version:
            self._save(batches)

    def adopt(self, document_path: str) -> None:
        """Seed the ledger from an external ledger document, unless it already exists."""
        folder, _, name = Folder(self._spark, document_path).locate().rpartition("/")
        self.start_from(
            Folder(self._spark, folder).read_json(name).get(_PROCESSED_DATES_KEY, [])
        )

    def record(self, batches: Sequence[str]) -> None:
        """Append any batches not yet in the ledger and verify that they were persisted."""
        new_batches = [
            batch for batch in dict.fromkeys(batches) if batch not in self.batches
        ]
        if new_batches:
            self._save([*self.batches, *new_batches])
        missing_batches = [batch for batch in new_batches if batch not in self.batches]
        if missing_batches:
            raise LedgerNotUpdatedError(*missing_batches)

    def remove(self, batches: Collection[str]) -> None:
        """Remove batches from the ledger so they can be reprocessed."""
        remaining_batches = [batch for batch in self.batches if batch not in batches]
        if remaining_batches != self.batches:
            self._save(remaining_batches)

    def listed_after(self, version: int) -> set[str]:
        """Return the batches listed in any ledger version after ``version``."""
        later_versions = range(version + 1, self.version + 1)
        return {
            batch
            for v in later_versions
            for batch in self._document.read(v).get(_PROCESSED_DATES_KEY, [])
        }

    def read(self) -> DataFrame:
        """Read the persisted entries as ``entry_no`` (1-based) and ``date_str``."""
        if not self.version:
            return create_dataframe(self._spark, [], _ENTRY_SCHEMA)
        json_df = self._spark.read.text(
            self._document.path_of(self.version), wholetext=True
        )
        entries_df = json_df.select(
            F.posexplode(parse_processed_batches("value")).alias(*_ENTRY_SCHEMA.names)
        )
        return entries_df.withColumn("entry_no", F.col("entry_no") + 1)

    def _save(self, batches: Sequence[str]) -> None:
        """Write a new version, then reload the latest version from storage."""
        self._document.write(
            self.version + 1, {**self._content, _PROCESSED_DATES_KEY: list(batches)}
        )
        self.version = self._document.latest()
        self._content = self._document.read(self.version)
