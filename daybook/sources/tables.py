"""Versioned Parquet tables with atomic commits.

Spark can't overwrite plain Parquet while reading it, and a failed overwrite loses both the old
and the new data. Every write therefore goes to a new folder, and a small JSON manifest, committed
last, lists the folders that make up the table. Files are immutable, and data written by an earlier
run is never deleted.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.errors import DaybookError, SchemaMismatchError
from daybook.sources.datasets import create_dataframe
from daybook.sources.files import Folder, VersionedDocument

# Spark's folder name for an empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Data folders created by the current run, keyed by table path.
_created_by_current_run: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed, with the folder for each partition."""

    table: "Table"
    schema: StructType
    folders: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.read_folders(self.folders.values(), self.schema)


class Table:
    """A snapshot of a table taken at construction, plus any changes made through this instance.

    ``partition_by`` is a SQL expression that evaluates to a string. Reading or replacing partitions
    touches only those partitions' files. ``notes`` is metadata committed atomically with the data,
    which lets a restarted job check whether its write was committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str = "'all'",
    ):
        self.spark = spark
        self.path = path
        self._manifests = VersionedDocument(spark, f"{path}/manifest")
        self.version = self._manifests.latest()
        self._manifest = self._manifests.read(self.version) or {
            "schema": (schema or StructType()).jsonValue(),
            "partition_by": partition_by,
            "folders": {},
            "adopted": None,
            "notes": {},
        }
        # Schema evolution: columns declared after the table was created are null in existing rows.
        new_fields = [
            field for field in schema or () if field.name not in self.schema.names
        ]
        self._manifest["schema"] = StructType([*self.schema, *new_fields]).jsonValue()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version > 0

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data files, either managed or adopted from an external location."""
        return not (self._manifest["folders"] or self._manifest["adopted"])

    @property
    def schema(self) -> StructType:
        """The table schema. If none was declared, it is taken from the first write."""
        return StructType.fromJson(self._manifest["schema"])

    @property
    def notes(self) -> Mapping:
        """The commit metadata, with the latest value for each key."""
        return self._manifest["notes"]

    def adopt(self, parquet_path: str) -> "Table":
        """Initialize the table from external Parquet data without copying it. No-op if the table exists."""
        if not self.exists:
            self._commit(
                adopted={
                    "path": Folder(self.spark, parquet_path).locate(),
                    "replaced": [],
                }
            )
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Columns missing from older files are null."""
        if not self.schema:
            raise DaybookError(f"there is no table at {self.path}")
        folders = self._folders(partitions)
        external_df = self._adopted_rows(partitions)
        if external_df is None:
            return self.read_folders(folders, self.schema)
        return (
            external_df.unionByName(self.read_folders(folders, self.schema))
            if folders
            else external_df
        )

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        paths = sorted({f"{self.path}/{folder}" for folder in folders})
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_dataframe(self.spark, [], schema)
        )

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage rows without committing them. Extra columns are allowed, for validating the staged data."""
        column_types = {field.name: field.dataType for field in df.schema}
        mismatched_columns = [
            field.name
            for field in self.schema
            if column_types.get(field.name) != field.dataType
        ]
        if mismatched_columns:
            raise SchemaMismatchError(
                f"rows for {self.path} lack or mistype {', '.join(mismatched_columns)}"
            )
        root = f"data/{uuid4().hex}"
        folders = self._write_folders(df, root)
        _created_by_current_run[self.path].add(root)
        return StagedWrite(self, df.schema, folders)

    def publish(
        self,
        staged: StagedWrite,
        replace: Collection[str] = (),
        notes: Mapping | None = None,
        add_columns: Collection[str] = (),
    ) -> "Table":
        """Commit a staged write, replacing the partitions listed in ``replace``.

        ``add_columns`` lists extra staged columns to add to the table schema.
        """
        folders = self._without(replace)
        for partition, folder in staged.folders.items():
            folders[partition] = [*folders.get(partition, []), folder]
        external_source = self._manifest["adopted"]
        if external_source:
            external_source = {
                **external_source,
                "replaced": sorted({*external_source["replaced"], *replace}),
            }
        schema = self.schema or staged.schema
        new_fields = [
            staged.schema[name] for name in add_columns if name not in schema.names
        ]
        self._commit(
            notes,
            schema=StructType([*schema, *new_fields]).jsonValue(),
            folders=folders,
            adopted=external_source,
        )
        return self

    def write(
        self, df: DataFrame, replace: Collection[str] = (), notes: Mapping | None = None
    ) -> "Table":
        """Stage and commit in one call. Appends unless ``replace`` is given."""
        return self.publish(self.draft(df), replace, notes)

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> "Table":
        """Overwrite the entire table with ``df``, which may be derived from the table itself."""
        staged = self.draft(df)
        folders = {partition: [folder] for partition, folder in staged.folders.items()}
        self._commit(
            notes,
            schema=(self.schema or staged.schema).jsonValue(),
            folders=folders,
            adopted=None,
        )
        return self

    def note(self, notes: Mapping) -> "Table":
        """Commit metadata without changing any data."""
        self._commit(notes)
        return self

    def as_of(self, version: int) -> "Table":
        """Return a read-only view of an earlier version and its metadata. Writes are rejected as stale."""
        table = self.rewound(version)
        table._manifest["notes"] = self._manifests.read(version).get("notes", {})
        table.version = version
        return table

    def rewound(self, version: int) -> "Table":
        """Return a copy with its data rolled back to an earlier version, whose folders must still exist.

        The rollback is not persisted until the next commit through the copy, which builds on that data.
        """
        target_manifest = self._manifests.read(version)
        table = copy(self)
        files = {
            "folders": target_manifest.get("folders", {}),
            "adopted": target_manifest.get("adopted"),
        }
        table._manifest = self._manifest | files
        return table

    def unused_folders(self) -> list[str]:
        """List data folders that were replaced or never committed, for manual cleanup."""
        used = set(self._folders())
        used_roots = self._used_roots()
        unused = []
        for root in (f"data/{name}" for name in self._names_in("data")):
            if root not in used_roots:
                unused.append(root)
            elif root not in used:
                unused.extend(
                    {f"{root}/{name}" for name in self._names_in(root)} - used
                )
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def remove_own_leftovers(self) -> None:
        """Delete data folders that the current run created and that contain no referenced data."""
        for root in _created_by_current_run[self.path] - self._used_roots():
            Folder(self.spark, f"{self.path}/{root}").remove_now()

    def _used_roots(self) -> set[str]:
        return {folder.partition("/partition=")[0] for folder in self._folders()}

    def _partition(self) -> Column:
        return F.expr(self._manifest["partition_by"])

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            folder
            for partition, folders in self._manifest["folders"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def _adopted_rows(self, partitions: Collection[str] | None) -> DataFrame | None:
        """Read the given partitions from the external data, excluding any that have been replaced."""
        external_source = self._manifest["adopted"]
        if not external_source:
            return None
        if partitions is None:
            partition_filter = ~self._partition().isin(external_source["replaced"])
        elif remaining := set(partitions) - set(external_source["replaced"]):
            partition_filter = self._partition().isin(sorted(remaining))
        else:
            return None
        return (
            self.spark.read.schema(self.schema)
            .parquet(external_source["path"])
            .filter(partition_filter)
        )

    def _without(self, partitions: Collection[str]) -> dict[str, list[str]]:
        return {
            name: folders
            for name, folders in self._manifest["folders"].items()
            if name not in partitions
        }

    def _names_in(self, folder: str) -> list[str]:
        return Folder(self.spark, f"{self.path}/{folder}").names()

    def _write_folders(self, df: DataFrame, root: str) -> dict[str, str]:
        output_df = df.withColumn("partition", self._partition())
        output_df.write.partitionBy("partition").parquet(f"{self.path}/{root}")
        folders = {}
        for name in self._names_in(root):
            partition = unquote(name.removeprefix("partition="))
            folders["" if partition == _DEFAULT_PARTITION else partition] = (
                f"{root}/{name}"
            )
        return folders

    def _commit(self, notes: Mapping | None = None, **changes) -> None:
        manifest = {
            **self._manifest,
            **changes,
            "notes": {**self.notes, **(notes or {})},
        }
        self._manifests.write(self.version + 1, manifest)
        self._manifest = manifest
        self.version += 1


class AppendOnlyTable(Table):
    """An append-only table. Each write creates one folder, listed under every partition it contains.

    Rows are written without a shuffle or sort. This suits streaming, where a micro-batch usually
    spans only one or two daily batches, so reading a daily batch still skips unrelated micro-batches.
    """

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        df = super().read(partitions)
        return (
            df
            if partitions is None
            else df.filter(self._partition().isin(list(partitions)))
        )

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` touches."""
        return self.read(self._partitions_of(df) if self.exists else [])

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self._partition()).distinct().collect()]

    def _write_folders(self, df: DataFrame, root: str) -> dict[str, str]:
        df.write.parquet(f"{self.path}/{root}")
        return dict.fromkeys(
            self._partitions_of(self.read_folders([root], df.schema)), root
        )

    def _without(self, partitions: Collection[str]) -> dict[str, list[str]]:
        if partitions:
            raise DaybookError(f"the journal at {self.path} can only be appended to")
        return super()._without(partitions)
