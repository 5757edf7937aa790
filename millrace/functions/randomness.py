"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on partitioning and row order, so a retried task may produce different values. These
expressions are reproducible across runs and retries. Different ``salt`` strings give independent samples.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42


def random_sort_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for sorting keys in pseudorandom order."""
    return xxhash64(lit(seed), lit(salt), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_sort_key(seed, salt, *key_cols), 12) + 0.5
    ) / 2.0**52


def choice(n_options: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample an integer uniformly from 0 to ``n_options - 1``, inclusive."""
    return pmod(random_sort_key(seed, salt, *key_cols), lit(n_options)).cast("int")


def normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{salt} radius", *key_cols)))
    return radius * cos(2 * math.pi * uniform(seed, f"{salt} angle", *key_cols))
