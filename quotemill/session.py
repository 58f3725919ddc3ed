"""SparkSession defaults and helpers for checkpoints and workspaces on shared storage."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
WORKSPACE_SETTING = "spark.quotemill.workspace"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each stream runs in its own session. These settings let them share and cache generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike INT96, this type has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in a single process may leave it unset. It gets a temporary folder, which is
    removed when the program ends.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="quotemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession, name: str) -> str:
    """Return the directory for a job's tables and checkpoints.

    If ``spark.quotemill.workspace`` is set, the path is stable across runs, so the job resumes
    where it left off. Otherwise each run gets a new path under the checkpoint directory.
    """
    persistent_root = spark.conf.get(WORKSPACE_SETTING, None)
    if persistent_root:
        return f"{persistent_root.rstrip('/')}/{name}"
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/quotemill/{name}-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    with eager_shuffle_cleanup(spark):
        # A DataFrame reads the cleanup setting at creation, so create a new one with select("*").
        return rows.select("*").checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files right after each action. Use for actions that store their result."""
    return setting_by_default(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def setting_by_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
