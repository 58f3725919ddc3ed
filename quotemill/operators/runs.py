"""Run-length encoding of consecutive equal values in ordered groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ordered import OrderedGroups, running_sum


def run_length_encode(groups: OrderedGroups, value_col: str) -> DataFrame:
    """Return one row per run of consecutive rows with the same non-null ``value_col``.

    Each row has the keys, the value, ``run_no`` (1-based) and ``length``. For each order column
    ``c``, it also has ``first_c``, ``last_c`` and ``next_c``. ``next_c`` comes from the first row
    of the next run, if there is one.
    """

    def detect_boundaries(window):
        current = F.col(value_col)
        return {
            "_starts": ~current.eqNullSafe(F.lag(value_col).over(window)),
            "_ends": ~current.eqNullSafe(F.lead(value_col).over(window)),
            **{f"next_{name}": F.lead(name).over(window) for name in groups.order},
        }

    def get_value_at(boundary_col: str, name: str):
        return F.max(F.when(F.col(boundary_col), F.col(name)))

    numbered = groups.look_around(detect_boundaries, before=1, after=1).accumulate(
        run_no=running_sum(F.col("_starts").cast("long"))
    )
    return numbered.rows.groupBy(*groups.keys, "run_no").agg(
        F.max(value_col).alias(value_col),
        F.count("*").alias("length"),
        *[
            get_value_at("_starts", name).alias(f"first_{name}")
            for name in groups.order
        ],
        *[get_value_at("_ends", name).alias(f"last_{name}") for name in groups.order],
        *[
            get_value_at("_ends", f"next_{name}").alias(f"next_{name}")
            for name in groups.order
        ],
    )
