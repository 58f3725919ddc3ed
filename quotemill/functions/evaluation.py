"""Helpers that make Spark evaluate an expensive expression, such as a JSON parse, once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(expr), func), 0)


def with_non_inlined_column(df: DataFrame, alias: str, expr: Column) -> DataFrame:
    """Add a column via a generator so that Catalyst does not inline it into downstream filters."""
    return df.select("*", F.explode_outer(F.array(expr)).alias(alias))
