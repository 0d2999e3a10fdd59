"""Filtered views of the sample table used as input by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chronowave.defaults import SPLITS
from chronowave.operators.samples import SampleSets, filter_usable
from chronowave.sources.tables import read_table


def read_usable(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the samples in the given splits that have a finite age and 24 finite channels."""
    return filter_usable(read_table(spark, data_dir, "eeg_samples"), splits)


def read_sets(spark: SparkSession, data_dir: str) -> SampleSets:
    """Read the usable samples as train and eval sets."""
    return SampleSets.of(read_usable(spark, data_dir))
