"""Seeded, partition-independent uniform numbers.

``uniform(seed, salt, key)`` hashes ``'<seed>:<salt>:<key>'`` with MD5 and maps
the first 32 bits to (0, 1): ``(h + 0.5) / 2**32``. The value depends only on
the row's key, never on partitioning, row order or task retries, so splits,
samples and draws are reproducible at any cluster size. ``rand()`` is not used
because its values depend on the partition layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def hash32(seed: int, salt: str, key: Column) -> Column:
    """First 32 bits of md5('<seed>:<salt>:<key>') as a non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform double in (0, 1) determined by seed, salt and key."""
    return (hash32(seed, salt, key) + F.lit(0.5)) / F.lit(TWO_32)


def standard_normal(seed: int, salt: str, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, salt + ":n1", key)
    u2 = uniform(seed, salt + ":n2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
