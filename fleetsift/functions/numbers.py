"""Nullable numeric expressions. NaN becomes null early because Spark sorts it highest and propagates it in sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept Java literals, such as "1d" and "0x1p3".
_NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\s*$"


def is_finite(number: Column | str) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(number) < float("inf")


def finite_or_null(expression: str) -> Column:
    """Cast a column or SQL expression to double, replacing NaN and infinities with null."""
    return F.expr(
        f"CASE WHEN abs({expression}) < double('Infinity') THEN double({expression}) END"
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal or infinity string as a double, returning null for NaN and any other input."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
