"""Parquet tables with atomic commits and snapshot isolation for readers.

A plain overwrite deletes the old rows before the new ones exist, and a plain append can fail partway.
Here Spark writes every change to a new folder, and the change is committed once the table's journal references that
folder. Committed folders are immutable, so concurrent writes do not affect a reader's snapshot.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from tiffinhouse.functions.columns import quoted
from tiffinhouse.operators.partitions import rebalance_for_write
from tiffinhouse.sources import files
from tiffinhouse.sources.journal import Journal

# Uses Hive-style partition naming so that Spark reads the partitions of multiple writes as one table.
_WRITE_PREFIX = "table_write=rows"

# Compresses ids and timestamps much better than Spark's default, Snappy. Codecs are per file, so a table may mix both.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class StagedWrite:
    """Data that is fully written but not yet committed to its table."""

    location: files.ManagedFolder
    folders: list[str]
    schema: StructType


class Table:
    """A table snapshot as of opening, or at an earlier ``version``, plus the commits made through this object.

    With ``partition_by``, the table is partitioned by that column: filters on it prune partitions, and a merge
    rewrites only the affected ones. ``notes`` are small metadata values that are committed atomically with the
    data and persist until overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._journal = Journal(spark, files.join(self.path, "_journal"), version)
        self.partition_by = (
            self._journal.state.get("partition_by") if self.exists else partition_by
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._journal.version

    @property
    def schema(self) -> StructType:
        """The table schema, which is empty if the table does not exist."""
        return (
            StructType.fromJson(self._journal.state["schema"])
            if self.exists
            else StructType()
        )

    @property
    def folders(self) -> list[str]:
        """The data folders of the current snapshot, relative to the table path."""
        return list(self._journal.state.get("folders", []))

    @property
    def notes(self) -> dict:
        """The metadata committed with the data."""
        return dict(self._journal.state.get("notes", {}))

    @property
    def noted_folders(self) -> list[str]:
        """The folders added by the most recent commit that set notes."""
        return list(self._journal.state.get("noted_folders", []))

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given folders."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        selected_folders = self.folders if folders is None else folders
        if not (
            paths := [
                files.escape_glob(files.join(self.path, folder))
                for folder in selected_folders
            ]
        ):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*map(quoted, self.schema.names))
        )

    def read_with_folder(self, *columns: str) -> DataFrame:
        """Read the given columns plus ``folder``, the entry of ``folders`` that contains each row."""
        depth = 2 if self.partition_by else 1
        path = col("_metadata.file_path") if self.folders else lit("")
        folder = substring_index(substring_index(path, "/", -depth - 1), "/", depth)
        return self.read().select(*columns, folder.alias("folder"))

    def read_since(self, snapshot: "Table") -> DataFrame:
        """Read the rows written after an earlier ``snapshot``. For an append-only table, these are the new rows."""
        previous_folders = set(snapshot.folders)
        return self.read(
            folder for folder in self.folders if folder not in previous_folders
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist."""
        return self.read() if self.exists else create_empty_df(self.spark, schema)

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._record(schema=schema.jsonValue())
        return self

    def replace(self, df: DataFrame, **notes) -> "Table":
        """Atomically overwrite the table."""
        return self.publish(
            self.draft(df), dropping=self.folders, keep_columns=False, **notes
        )

    def append(self, df: DataFrame, **notes) -> "Table":
        """Atomically append rows, creating the table if needed. New columns are null for existing rows."""
        return self.publish(self.draft(df), **notes)

    def rewrite(self, folders: Collection[str], df: DataFrame, **notes) -> "Table":
        """Replace the rows in the given folders with ``df``, leaving all other files untouched."""
        return self.publish(self.draft(df), dropping=folders, **notes)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage rows in a folder that is invisible to readers, to be committed or discarded later.

        Rows for a partitioned table are first rebalanced, which splits large partitions and coalesces small ones,
        and sorted by their first column, the key, so that key lookups can skip row groups.
        """
        location = files.ManagedFolder(self.spark, self.path, _WRITE_PREFIX)
        if not self.partition_by:
            df.write.parquet(location.path, compression=_COMPRESSION)
            return StagedWrite(location, [location.name], df.schema)
        sorted_df = rebalance_for_write(df, self.partition_by).sortWithinPartitions(
            self.partition_by, df[0]
        )
        sorted_df.write.partitionBy(self.partition_by).parquet(
            location.path, compression=_COMPRESSION
        )
        partitions = files.list_names(self.spark, location.path)
        return StagedWrite(
            location,
            [files.join(location.name, name) for name in partitions],
            df.schema,
        )

    def publish(
        self,
        staged: StagedWrite,
        dropping: Collection[str] = (),
        keep_columns: bool = True,
        **notes,
    ) -> "Table":
        """In one atomic commit, add the staged folders, unlist those in ``dropping`` and record the notes."""
        schema = _merge_schemas(
            self.schema if keep_columns else StructType(), staged.schema
        )
        dropped = set(dropping)
        folders = [
            folder for folder in self.folders if folder not in dropped
        ] + staged.folders
        note_updates = (
            {"notes": self.notes | notes, "noted_folders": staged.folders}
            if notes
            else {}
        )
        self._record(schema=schema.jsonValue(), folders=folders, **note_updates)
        return self

    def _record(self, **changes) -> None:
        self._journal.record(
            self._journal.state | changes | {"partition_by": self.partition_by}
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(0)
        .limit(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )


def get_source_folders(df: DataFrame) -> list[str]:
    """Return the distinct folders in a DataFrame from ``Table.read_with_folder``."""
    return [folder for (folder,) in df.select("folder").distinct().collect()]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    fields = {field.name: field for field in existing}
    for field in incoming:
        existing_type = fields.setdefault(field.name, field).dataType.simpleString()
        incoming_type = field.dataType.simpleString()
        if existing_type != incoming_type:
            raise ValueError(
                f"column {field.name} is stored as {existing_type}, not {incoming_type}"
            )
    return StructType(list(fields.values())).toNullable()
