"""Test helpers for building small tables and comparing results with expected rows."""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.tables import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, seconds=seconds)


def format_timestamp(seconds: float = 0, days: int = 0) -> str:
    """Format the timestamp from :func:`at` as a ``time_now`` string."""
    return at(seconds, days).strftime("%Y-%m-%d %H:%M:%S")


def make_message(offset: int, value: dict | bytes | None, **columns) -> dict:
    """Build a ``topic_messages`` row."""
    return {
        "topic": "financial_data",
        "partition_no": 0,
        "msg_offset": offset,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "logged_at": START,
        **columns,
    }


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a landing table's schema; omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`arrow_table` as a DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def append_rows(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a landing table as one new Parquet file."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables; omitted tables are written with no rows."""
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read a landing table as a list of dictionaries."""
    return parquet.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_duckdb_query(folder: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the landing tables in a folder and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, map(_to_utc, row))) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries."""
    rows = df.toArrow().to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], ignore: Sequence[str] = ()
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    rows = [
        {name: value for name, value in row.items() if name not in ignore}
        for row in rows
    ]
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        is_equal = row.keys() == expected_row.keys() and all(
            _values_equal(row[name], expected_row[name]) for name in row
        )
        assert is_equal, f"{row} instead of {expected_row}"


def assert_quantile(
    estimate: float, sorted_values: list[float], q: float, slack: float
) -> None:
    """Assert that an estimate is the ``q`` quantile within a relative rank error of ``slack``."""
    count = len(sorted_values)
    low = max(1, math.floor((q - slack) * count))
    high = min(count, math.ceil((q + slack) * count))
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return list(map(_to_utc, value)) if isinstance(value, list) else value


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return non_float_keys, [
        f"{value + 0.0:.7e}" for value in values if isinstance(value, float)
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
