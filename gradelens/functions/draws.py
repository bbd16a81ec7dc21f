"""Deterministic, hash-based random values.

Spark's `rand` and `randn` depend on how rows are partitioned. These functions hash the seed and the row key
instead, so a row gets the same value in every run, on any cluster and after any task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform sample in the open interval (0, 1). Different salts give independent samples for a row."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), *key_cols), 12)
    return (bits + 0.5) / 2.0**52


def standard_normal(salt: str, *key_cols: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(f"{salt} radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(f"{salt} angle", *key_cols))
