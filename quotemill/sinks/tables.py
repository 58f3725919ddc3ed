"""File-based tables with idempotent writes, for jobs that may stop and restart at any point.

Each write has a version number (the batch ID when streaming) and creates one directory::

    <path>/batches/version=7/      rows appended by version 7
    <path>/snapshots/version=5/    full snapshot as of version 5

Already committed versions are skipped, and nothing is overwritten in place.
A table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quotemill.sinks.folders import FolderWriter

_BATCHES, _SNAPSHOTS = "batches", "snapshots"
_TOMBSTONE_COLUMN = "is_removed"


class TableLayers(NamedTuple):
    """The latest snapshot and later batches, with a ``version`` column, plus the version count."""

    snapshot: DataFrame
    batches: DataFrame
    versions: int


class VersionedTable:
    """A table that supports batch appends and full replacement with a snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.path = path
        self._spark = spark
        self._schema = _as_schema(schema)
        self._partition_by = tuple(partition_by)
        self._format = file_format
        self._writer = FolderWriter(spark, path)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(self._versions(_SNAPSHOTS) + self._versions(_BATCHES), default=None)

    def next_version(self) -> int:
        """Return the version assigned to a write that does not specify one."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def holds(self, version: int) -> bool:
        """Return whether this version is committed or covered by a later snapshot."""
        return self._writer.exists(self._folder(_BATCHES, version)) or any(
            snapshot_version >= version
            for snapshot_version in self._versions(_SNAPSHOTS)
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows unless this version is already committed."""
        version = self.next_version() if version is None else version
        if not self.holds(version):
            self._write(df, self._folder(_BATCHES, version))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with a new snapshot.

        Superseded directories are retained for active readers. The next replacement deletes
        those that this instance wrote; :meth:`superseded` lists the rest.
        """
        version = self.next_version() if version is None else version
        for directory in self.superseded():
            self._writer.discard(directory)
        self._write(df, self._folder(_SNAPSHOTS, version))

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        snapshot, batches, _ = self.layers()
        return snapshot.unionByName(batches).drop("version")

    def batch(self, version: int) -> DataFrame:
        """Return the rows appended by a version, or an empty DataFrame if it has no batch."""
        versions = (
            [version] if self._writer.exists(self._folder(_BATCHES, version)) else []
        )
        return self._load(_BATCHES, versions).drop("version")

    def layers(self) -> TableLayers:
        """Return the latest snapshot and the batches committed after it."""
        snapshots, batches = self._current()
        count = len(snapshots) + len(batches)
        return TableLayers(
            self._load(_SNAPSHOTS, snapshots), self._load(_BATCHES, batches), count
        )

    def layer_count(self) -> int:
        """Return the number of version directories a reader has to open."""
        return sum(map(len, self._current()))

    def superseded(self) -> list[str]:
        """List the version directories that new readers no longer need."""
        return [
            self._folder(layer, version)
            for layer, active_versions in zip((_SNAPSHOTS, _BATCHES), self._current())
            for version in sorted(set(self._versions(layer)) - set(active_versions))
        ]

    def _folder(self, layer: str, version: int) -> str:
        return f"{self.path}/{layer}/version={version}"

    def _versions(self, layer: str) -> list[int]:
        parts = [
            name.partition("=") for name in self._writer.names(f"{self.path}/{layer}")
        ]
        return sorted(int(value) for column, _, value in parts if column == "version")

    def _current(self) -> tuple[list[int], list[int]]:
        latest = self._versions(_SNAPSHOTS)[-1:]
        return latest, [
            v for v in self._versions(_BATCHES) if not latest or v > latest[0]
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        output_df = df.select(self._schema.names)
        self._writer.commit(
            self._writer.stage(output_df, self._partition_by, self._format), path
        )

    def _load(self, layer: str, versions: list[int]) -> DataFrame:
        schema = StructType([*self._schema, StructField("version", LongType())])
        paths = [self._folder(layer, version) for version in versions]
        if self._format == "text":
            # The text reader rejects partition columns unless the partitions contain a file.
            paths = [path for path in paths if self._writer.visible_names(path)]
        if not paths:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).format(self._format)
        return reader.load(paths, basePath=f"{self.path}/{layer}").select(schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads return
    the latest row per key, and every ``compact_every`` versions are compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 64,
    ):
        log_schema = StructType(
            [*_as_schema(schema), StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        self.keys = list(keys)
        self._log = VersionedTable(spark, path, log_schema)
        self._compact_every = compact_every

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.latest_version() is not None

    def holds(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return self._log.holds(version)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version -1, which precedes a stream's first batch."""
        if self.exists():
            raise FileExistsError(f"The table exists already: {self._log.path}")
        self._log.replace(df.withColumn(_TOMBSTONE_COLUMN, F.lit(False)), version=-1)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows and delete the ``removed`` keys. Each key may appear only once."""
        version = self._log.next_version() if version is None else version
        changes = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if removed is not None:
            tombstones = removed.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._log.append(changes, version)
        if self._log.layer_count() > self._compact_every:
            compacted = self.read().withColumn(_TOMBSTONE_COLUMN, F.lit(False))
            self._log.replace(compacted, self._log.latest_version())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtering to the keys in ``matching`` first."""
        snapshot, changes, version_count = self._log.layers()
        if matching is not None:
            lookup_keys = matching.select(self.keys).distinct()
            snapshot, changes = (
                layer.join(lookup_keys, self.keys, "left_semi").select(layer.columns)
                for layer in (snapshot, changes)
            )
        if version_count > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            changes = changes.withColumn("_age", row_num).where("_age = 1").drop("_age")
            snapshot = snapshot.join(changes, self.keys, "left_anti").select(
                snapshot.columns
            )
        return (
            snapshot.unionByName(changes)
            .where(~F.col(_TOMBSTONE_COLUMN))
            .drop("version", _TOMBSTONE_COLUMN)
        )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows is empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
