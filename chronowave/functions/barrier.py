"""Optimizer barrier that prevents an expensive expression from being recomputed."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, for use in ``withColumn``.

    The optimizer inlines a plain column's expression into every filter that references it, but it
    cannot inline a generator. Filters on other columns are still pushed down to the scan.
    """
    return explode(array(value))
