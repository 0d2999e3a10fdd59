"""Column expressions for parsing and validating numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, split, when

# Spark's cast also accepts "NaN", "1d", hex floats and control characters. Rejecting their
# characters first leaves only decimals, and is much cheaper than regex-matching every field.
_DECIMAL_CHARACTERS = r"\A[-+0-9.eE, \t\r]*+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def all_finite(values: Column | str) -> Column:
    """Return true if every element of the array is finite; otherwise false or null.

    NaN sorts above infinity, and ``array_contains`` returns null when it finds no match in an array
    with nulls, so two codegen array functions cover every case without an interpreted lambda.
    """
    return (array_max(values) < math.inf) & ~array_contains(values, -math.inf)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, ignoring surrounding spaces, tabs and CR; null if invalid."""
    return when(
        text.rlike(_DECIMAL_CHARACTERS), finite_or_null(text.try_cast("double"))
    )


def parse_numbers(text: Column) -> Column:
    """Parse comma-separated decimals. The array passes ``all_finite`` only if all are valid."""
    return when(
        text.rlike(_DECIMAL_CHARACTERS), split(text, ",").try_cast("array<double>")
    )
