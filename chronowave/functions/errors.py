"""Aggregate expressions for prediction metrics. All rows are weighted equally."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, stddev_pop, stddev_samp, when


def rmse(error: Column) -> Column:
    """Root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(error))


def accuracy(error: Column) -> Column:
    """Fraction of predictions with zero error."""
    return avg((error == 0).cast("double"))


def population_sd(value: Column | str) -> Column:
    """Population standard deviation, exactly 0 for constant values."""
    return _zero_if_constant(stddev_pop(value), value)


def sample_sd(value: Column | str) -> Column:
    """Sample standard deviation, exactly 0 for constant values and null for fewer than two."""
    return _zero_if_constant(stddev_samp(value), value)


def _zero_if_constant(stddev: Column, value: Column | str) -> Column:
    # Merging partial aggregates leaves floating-point error, which a later division would amplify.
    return when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )
