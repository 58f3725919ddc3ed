"""Predictions and evaluation metrics for a held-out period."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Evaluation:
    """Mean held-out loss of a model and a naive baseline; both are None if there are no rows."""

    metric: str
    rows: int
    model: float | None
    baseline: float | None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a single-row DataFrame."""
        schema = "metric string, rows bigint, model double, baseline double"
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)]), schema)


@dataclass(frozen=True)
class BacktestResult:
    """Test-period predictions and metrics for a model trained on an earlier period."""

    predictions: DataFrame
    evaluation: Evaluation
