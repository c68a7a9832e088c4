"""Column expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Catalyst would otherwise re-evaluate it per element in lambdas."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count - 1`, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def windows(items: Column, width: int, separator: str) -> Column:
    """Return each sliding window of `width` strings, concatenated with `separator`."""
    starts = index_range(F.size(items) - (width - 1))
    return F.transform(
        starts,
        lambda start: F.concat_ws(separator, *(items[start + k] for k in range(width))),
    )
