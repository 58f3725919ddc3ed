"""Replay a landing table over several streaming runs to simulate restarts."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import start_of_day
from quotemill.sinks.folders import FolderWriter


def stage_three_runs(
    df: DataFrame, arrival_column: str, second_run_from: date, path: str
) -> Iterator[int]:
    """Yield run numbers 1 to 3, each after staging that run's input in a subdirectory of ``path``.

    Run 1 gets the rows that arrived before ``second_run_from``, run 2 the rest, run 3 nothing new.
    Each increment is written only once. Calling again resumes from the most recently started run.
    """
    writer = FolderWriter(df.sparkSession, path)
    is_backlog = F.col(arrival_column) < start_of_day(second_run_from)
    for run_no, run_filter in enumerate([is_backlog, ~is_backlog], start=1):
        if not writer.exists(f"{path}/{run_no}"):
            writer.commit(writer.stage(df.where(run_filter)), f"{path}/{run_no}")
        if not writer.exists(f"{path}/{run_no + 1}"):
            yield run_no
    yield 3
