"""Deterministic randomness from hashed row keys, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from chronowave.defaults import SEED


def random_order(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a sort key that puts distinct keys in uniform pseudorandom order."""
    return xxhash64(lit(seed), *key_cols)


def random_bucket(
    num_buckets: Column | int, *key_cols: Column | str, seed: int = SEED
) -> Column:
    """Hash each key uniformly to a bucket from 0 to ``num_buckets - 1``."""
    return pmod(random_order(*key_cols, seed=seed), lit(num_buckets))
