"""A streaming table partitioned by day, so the cost per batch does not grow with its history."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.times import utc_date
from quotemill.sinks.folders import FolderWriter
from quotemill.sinks.tables import empty_dataframe

_CHANGES, _WHOLE = "changes", "whole"


def epoch_day(time: str) -> Column:
    """Return a timestamp column's :class:`DailyTable` partition, in UTC days since the epoch."""
    return F.unix_date(utc_date(F.col(time)))


class DailyTable:
    """A Parquet table partitioned by the UTC epoch day of the ``time`` column::

        <path>/days/day=19786/layer=changes/version=7/    batch 7's changes to the partition
        <path>/days/day=19786/layer=whole/version=5/      snapshot of the partition as of batch 5
        <path>/batches/version=7/                         empty commit marker for batch 7

    If ``keys`` is set, a row replaces the earlier row with the same key in its partition. Reads,
    writes and compaction touch only the relevant partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        keys: Sequence[str] = (),
        compact_every: int = 64,
    ):
        self._spark = spark
        self._path = path
        self._time = time
        self._keys = list(keys)
        self._names = StructType.fromDDL(schema).names
        self._stored = StructType.fromDDL(
            f"{schema}, is_removed boolean, day int, version bigint"
        )
        self._compact_every = compact_every
        self._writer = FolderWriter(spark, path)

    def holds(self, version: int) -> bool:
        """Return whether this batch has been committed to all of its partitions."""
        return self._writer.exists(f"{self._path}/batches/version={version}")

    def days(self) -> list[int]:
        """List the day partitions that have been written."""
        return self._days_in(f"{self._path}/days")

    def append(self, df: DataFrame, version: int) -> None:
        """Append a batch to a table without keys."""
        self.upsert(df, version)

    def upsert(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """:meth:`write` a batch, then compact the affected partitions with :meth:`fold`."""
        self.fold(self.write(df, version, removed), version)

    def write(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> list[int]:
        """Delete ``removed`` keys from their partitions, add rows and return the affected days.

        Writing an already committed version is a no-op.
        """
        if self.holds(version):
            return []
        changes = df.select(*self._names, F.lit(False).alias("is_removed"))
        if removed is not None:
            tombstones = removed.select(
                *{*self._keys, self._time}, F.lit(True).alias("is_removed")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("day", epoch_day(self._time))
        staging_dir = self._writer.stage(changes, partition_by=["day"])
        days = self._days_in(staging_dir)
        for day in days:
            # An interrupted attempt at this batch may have already written some partitions.
            if not self._writer.exists(
                target_dir := self._folder(day, _CHANGES, version)
            ):
                self._writer.commit(f"{staging_dir}/day={day}", target_dir)
        self._writer.make_folder(f"{self._path}/batches/version={version}")
        self._writer.discard(staging_dir)
        return days

    def fold(
        self, days: Iterable[int], version: int, expired: Column | None = None
    ) -> None:
        """Compact any of ``days`` with too many layers, dropping their ``expired`` rows."""
        for day in days:
            if len(self._layers(day)) > self._compact_every:
                self._rewrite(
                    day, version, F.lit(False) if expired is None else expired
                )

    def read(
        self,
        days: Iterable[int] | None = None,
        matching: DataFrame | None = None,
        without: int | None = None,
    ) -> DataFrame:
        """Read the given days (all by default), optionally semi-joined with ``matching``.

        ``without`` excludes the changes of one version, which must not be compacted yet.
        """
        layers = [
            self._layers(day, without)
            for day in (self.days() if days is None else days)
        ]

        def load_partitions(multi_layer: bool) -> DataFrame:
            paths = [
                path
                for dirs in layers
                if (len(dirs) > 1) == multi_layer
                for path in dirs
            ]
            if not paths:
                return empty_dataframe(self._spark, self._stored)
            reader = self._spark.read.schema(self._stored).option(
                "basePath", f"{self._path}/days"
            )
            df = reader.parquet(*paths).drop("layer")
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        changed = load_partitions(multi_layer=True)
        if self._keys:
            window = Window.partitionBy(*self._keys, "day").orderBy(
                F.desc("version"), "is_removed"
            )
            changed = changed.withColumn("_age", F.row_number().over(window)).where(
                "_age = 1"
            )
        current = load_partitions(multi_layer=False).unionByName(changed.drop("_age"))
        return current.where("NOT is_removed").select(self._names)

    def _rewrite(self, day: int, version: int, expired: Column) -> None:
        """Compact a partition into a snapshot.

        Layers superseded by the previous compaction are deleted if this instance wrote them.
        """
        active_paths = self._layers(day)
        for layer in (_CHANGES, _WHOLE):
            for layer_version in self._versions(day, layer):
                if self._folder(day, layer, layer_version) not in active_paths:
                    self._writer.discard(self._folder(day, layer, layer_version))
        snapshot = (
            self.read([day]).where(~expired).withColumn("is_removed", F.lit(False))
        )
        self._writer.commit(
            self._writer.stage(snapshot), self._folder(day, _WHOLE, version)
        )

    def _layers(self, day: int, without: int | None = None) -> list[str]:
        """List a partition's active layer directories, excluding any uncommitted batch."""
        snapshots = self._versions(day, _WHOLE)[-1:]
        changes = [
            v
            for v in self._versions(day, _CHANGES)
            if not snapshots or v > snapshots[0]
        ]
        if changes and not self.holds(changes[-1]):
            changes.pop()
        versions = {_WHOLE: snapshots, _CHANGES: [v for v in changes if v != without]}
        return [
            self._folder(day, layer, v) for layer in versions for v in versions[layer]
        ]

    def _versions(self, day: int, layer: str) -> list[int]:
        names = self._writer.visible_names(f"{self._path}/days/day={day}/layer={layer}")
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _days_in(self, directory: str) -> list[int]:
        names = self._writer.visible_names(directory)
        return sorted(int(name.removeprefix("day=")) for name in names)

    def _folder(self, day: int, layer: str, version: int) -> str:
        return f"{self._path}/days/day={day}/layer={layer}/version={version}"
