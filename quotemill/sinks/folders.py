"""Atomic writes of output directories."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import FileSystem


class FolderWriter(FileSystem):
    """Stages output under ``<root>/_staging``, which readers ignore, and commits it by renaming.

    Like a streaming checkpoint, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._root = root
        self._made: set[str] = set()

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        """Write a DataFrame to a new staging directory and return its path."""
        staging_dir = f"{self._root}/_staging/{uuid.uuid4().hex}"
        df.write.format(file_format).partitionBy(*partition_by).save(staging_dir)
        self._made.add(staging_dir)
        return staging_dir

    def date_in_order(self, staging_dir: str) -> None:
        """Give staged files increasing modification times so a stream reads them in task order."""
        for name in sorted(
            self.visible_names(staging_dir), key=lambda name: (len(name), name)
        ):
            time.sleep(0.001)
            self._files.setTimes(
                self._path(f"{staging_dir}/{name}"), time.time_ns() // 10**6, -1
            )

    def commit(self, staging_dir: str, target_dir: str) -> None:
        """Rename a staging directory to ``target_dir``, which must not exist yet."""
        if self.exists(target_dir):
            raise FileExistsError(f"Another writer has already committed {target_dir}")
        self.make_folder(target_dir.rsplit("/", 1)[0])
        if not self._files.rename(self._path(staging_dir), self._path(target_dir)):
            raise OSError(f"Could not move {staging_dir} to {target_dir}")
        if self._made & {staging_dir, staging_dir.rpartition("/")[0]}:
            self._made.discard(staging_dir)
            self._made.add(target_dir)

    def discard(self, directory: str) -> None:
        """Delete a directory only if this writer instance created it."""
        if directory in self._made:
            self._files.delete(self._path(directory), True)
            self._made.remove(directory)
