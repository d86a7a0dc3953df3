"""Parquet tables with atomic writes, so that a failed job never exposes partial data.

Each write, called a load, goes to a new folder under its table and becomes visible only once it
is published with an empty commit marker. Files are never modified or deleted, so a job can
overwrite the table it is reading, and retried tasks see the same files. Each table supports only
one writer at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wattshed.files import Folder
from wattshed.operators.frames import create_literal_df
from wattshed.operators.staging import get_checkpoint_dir
from wattshed.session import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING
from wattshed.sinks import catalog

DEFAULT_NAMESPACE = "energy"

_LOAD_COLUMN = "load_id"
_PUBLISHED = "_PUBLISHED"

WriteMode = Literal["replace", "append", "partitions"]


@dataclass(frozen=True)
class Load:
    """A single write to a table, identified by its sequence number, write mode and label."""

    number: int
    mode: WriteMode
    label: str

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]*", self.label, re.ASCII):
            raise ValueError(
                f"A label is part of a folder name, so it cannot be {self.label!r}."
            )

    @classmethod
    def from_folder(cls, folder: str) -> "Load":
        """Parse a load from its folder name."""
        number, mode, *label = folder.removeprefix(f"{_LOAD_COLUMN}=").split("-", 2)
        return cls(int(number), mode, "".join(label))

    @property
    def folder(self) -> str:
        """The name of the load's folder."""
        name = f"{_LOAD_COLUMN}={self.number:08d}-{self.mode}"
        return f"{name}-{self.label}" if self.label else name


@dataclass
class WrittenLoad:
    """A load whose files are fully written, whether or not it has been published."""

    load: Load
    schema: StructType
    read: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows. Files are listed lazily, on first access."""
        return self.read()


class Warehouse:
    """A folder of tables, registered in the catalog under one namespace."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = DEFAULT_NAMESPACE
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.namespace = namespace
        # Published loads are immutable, so their partition listings are cached per table.
        self.published: dict[str, dict[Load, list[str]]] = defaultdict(dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared checkpoint directory, for dry runs."""
        name = f"wattshed_{uuid.uuid4().hex}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist."""
        catalog.create_namespace(self.spark, self.namespace, self.folder.location)

    def table(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> "Table":
        """Return a table, which need not exist yet. ``partition_by`` is the schema's last column, a date."""
        return Table(self, name, schema, partition_by)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and return the written rows."""
        return self.table(name).replace(df).rows

    def attach(self, name: str, schema: str, location: str) -> None:
        """Register external Parquet data under the namespace without copying it."""
        self.create_namespace()
        catalog.register_folder(
            self.spark,
            f"{self.namespace}.{name}",
            StructType.fromDDL(schema),
            Folder(self.spark, location).location,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog, as a SQL query would."""
        return self.spark.table(f"{self.namespace}.{name}")


class Table:
    """A warehouse table, stored as a sequence of immutable loads."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str | None,
        partition_by: str | None,
    ):
        self.qualified_name = f"{warehouse.namespace}.{name}"
        self.partition_by = partition_by
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = warehouse.folder / name
        self._schema = schema
        self._partitions_of_published = warehouse.published[name]

    def exists(self) -> bool:
        """Return whether any load has been published."""
        return bool(self._current_loads())

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table reads as empty if it has a declared schema."""
        return self._read(self._current_folders(), self._schema)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        if self._schema is None:
            raise FileNotFoundError(f"{self.qualified_name} has not been written yet.")
        return create_literal_df(self._spark, [], self._schema)

    def partitions(self) -> list[date]:
        """Return the non-null partition dates."""
        return [
            partition_date
            for partition_date in self._folders_by_partition()
            if partition_date is not None
        ]

    def read_partitions(self, partition_dates: Iterable[date | None]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        folders_by_date = self._folders_by_partition()
        return self._read(
            [
                folder
                for day in partition_dates
                for folder in folders_by_date.get(day, [])
            ],
            self._schema,
        )

    def labels(self) -> list[str]:
        """Return the labels of the loads since the last full overwrite, oldest first."""
        return [load.label for load in self._current_loads() if load.label]

    def read_labelled(self, prefix: str) -> DataFrame:
        """Read the loads whose label starts with ``prefix``, as originally written."""
        loads = [
            load for load in self._current_loads() if load.label.startswith(prefix)
        ]
        return self._read([load.folder for load in loads], self._schema)

    def size_bytes(self) -> int:
        """Return the total size of the files written since the last full overwrite."""
        return sum(
            (self._folder / load.folder).size_bytes() for load in self._current_loads()
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that a retention policy may delete while no job is writing to the table.

        These are unpublished drafts, loads that predate the last full overwrite, and partitions
        superseded by a later load.
        """
        current_loads = self._current_loads()
        active_folders = set(self._current_folders())
        obsolete = [
            load.folder for load in self._all_loads() if load not in current_loads
        ]
        for load in current_loads if self.partition_by else ():
            partition_folders = (
                f"{load.folder}/{name}"
                for name in (self._folder / load.folder).partitions()
            )
            obsolete += [
                folder for folder in partition_folders if folder not in active_folders
            ]
        return [f"{self._folder.location}/{folder}" for folder in sorted(obsolete)]

    def replace(self, df: DataFrame) -> WrittenLoad:
        """Overwrite the whole table, regardless of its previous schema."""
        return self.publish(self.draft(df))

    def replace_partitions(
        self, df: DataFrame, *, gathered: bool = False
    ) -> WrittenLoad:
        """Overwrite only the partitions present in ``df``."""
        return self.publish(self.draft(df, "partitions", gathered=gathered))

    def append(self, df: DataFrame, label: str = "") -> WrittenLoad:
        """Append rows. The write is skipped if ``label`` already exists, which makes retries idempotent."""
        for load in self._current_loads() if label else ():
            if load.label == label:
                # The earlier attempt may have failed before updating the catalog.
                self._register(df.schema)
                return self._written(load, df.schema)
        return self.publish(self.draft(df, "append", label))

    def append_if_any(self, df: DataFrame, label: str = "") -> None:
        """Like :meth:`append`, but skip the write if ``df`` is empty and the table already exists."""
        if not (self.exists() and df.isEmpty()):
            self.append(df, label)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, so a small partition gets one task and a large one several."""
        return df.hint("rebalance", self.partition_by)

    def draft(
        self,
        df: DataFrame,
        mode: WriteMode = "replace",
        label: str = "",
        *,
        gathered: bool = False,
    ) -> WrittenLoad:
        """Stage a load without making it visible to readers.

        Set ``gathered`` if ``df`` comes from :meth:`gather`, or was read without a shuffle from a
        table with the same partitioning. The rebalance before the write is then skipped.
        """
        load = Load(
            max((load.number for load in self._all_loads()), default=0) + 1, mode, label
        )
        location = f"{self._folder.location}/{load.folder}"
        if self.partition_by:
            rebalanced_df = df if gathered else self.gather(df)
            with _concurrent_file_writers(df.sparkSession):
                rebalanced_df.write.partitionBy(self.partition_by).parquet(location)
        else:
            df.write.parquet(location)
        return self._written(load, df.schema)

    def publish(self, draft: WrittenLoad) -> WrittenLoad:
        """Commit a draft by writing its marker file, then update the catalog."""
        self._folder.mark(f"{draft.load.folder}/{_PUBLISHED}")
        self._register(draft.schema)
        return draft

    def register(self) -> None:
        """Register the table in a catalog that lacks it, such as that of a new session."""
        self._register(self.read().schema)

    def _written(self, load: Load, schema: StructType) -> WrittenLoad:
        return WrittenLoad(load, schema, partial(self._read, [load.folder], schema))

    def _all_loads(self) -> list[Load]:
        return [Load.from_folder(name) for name in self._folder.partitions()]

    def _current_loads(self) -> list[Load]:
        """Return the published loads from the last full overwrite onward, oldest first."""
        loads = []
        for load in reversed(self._all_loads()):
            if self._is_published(load):
                loads.append(load)
                if load.mode == "replace":
                    break
        return loads[::-1]

    def _is_published(self, load: Load) -> bool:
        partition_cache = self._partitions_of_published
        if load not in partition_cache and self._folder.has(
            f"{load.folder}/{_PUBLISHED}"
        ):
            partition_cache[load] = (self._folder / load.folder).partitions()
        return load in partition_cache

    def _folders_by_partition(self) -> dict[date | None, list[str]]:
        folders_by_date: dict[date | None, list[str]] = {}
        for load in self._current_loads():
            for name in self._partitions_of_published[load]:
                value = name.partition("=")[2]
                partition_date = (
                    None
                    if value == catalog.NULL_PARTITION
                    else date.fromisoformat(value)
                )
                retained_folders = (
                    folders_by_date.get(partition_date, [])
                    if load.mode == "append"
                    else []
                )
                folders_by_date[partition_date] = [
                    *retained_folders,
                    f"{load.folder}/{name}",
                ]
        return folders_by_date

    def _current_folders(self) -> list[str]:
        """Return the leaf folders of the current snapshot, relative to the table root."""
        if not self.partition_by:
            return [load.folder for load in self._current_loads()]
        return [
            folder
            for folders in self._folders_by_partition().values()
            for folder in folders
        ]

    def _read(
        self, folders: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        if not folders:
            return self.no_rows()
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        locations = [f"{self._folder.location}/{folder}" for folder in folders]
        if not self.partition_by:
            return reader.parquet(*locations)
        reader = reader.option("basePath", self._folder.location)
        return reader.parquet(*locations).drop(_LOAD_COLUMN)

    def _register(self, schema: StructType) -> None:
        """Sync the catalog with the current snapshot, using the declared schema if there is one."""
        schema = StructType.fromDDL(self._schema) if self._schema else schema
        self._warehouse.create_namespace()
        name = self.qualified_name
        location = self._folder.location
        folders = self._current_folders()
        if not self.partition_by and len(folders) == 1:
            catalog.register_folder(
                self._spark, name, schema, f"{location}/{folders[0]}"
            )
            return
        data_fields = [field for field in schema if field.name != self.partition_by]
        partition_fields = [StructField(_LOAD_COLUMN, StringType())]
        partition_fields += [
            field for field in schema if field.name == self.partition_by
        ]
        partition_columns = [field.name for field in partition_fields]
        catalog.register_partitions(
            self._spark,
            name,
            StructType(data_fields + partition_fields),
            location,
            partition_columns,
            folders,
        )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers to avoid sorting partitioned writes, unless already configured."""
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(MAX_OPEN_FILES_SETTING)
