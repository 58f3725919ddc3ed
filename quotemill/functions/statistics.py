"""Statistics with well-defined results for constant input, where rounding error would dominate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(value: Column) -> Column:
    """Return an aggregate that is true if the values are not all equal."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of a group, or null if either column is constant."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y) & ~F.isnan(pearson_r), pearson_r)


def slope(y: Column, x: Column) -> Column:
    """Compute the least-squares slope of a group: null for constant x, else 0 for constant y."""
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(has_variation(x), F.when(has_variation(y), ols_slope).otherwise(0.0))


def array_median(values: Column) -> Column:
    """Return the median of a small array without nulls, or null if it is empty."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1)) / 2
        + F.get(ordered, F.shiftright(size, 1)) / 2
    )
