"""Deterministic random values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning, so results are reproducible across task
retries and clusters.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}/{salt}"), key), 64 - _MANTISSA_BITS
    )
    return bits * 2.0**-_MANTISSA_BITS


def normal(key: Column, seed: int, salt: str, mean: float, stddev: float) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log1p(-uniform(key, seed, f"{salt}/radius")))
    angle = math.tau * uniform(key, seed, f"{salt}/angle")
    return mean + stddev * radius * F.cos(angle)
