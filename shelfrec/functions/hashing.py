"""Partition-independent pseudo-random numbers derived from a key.

``DataFrame.sample`` picks different rows for the same seed when the input
partitioning changes, so every sample and split in this package instead hashes
the key: u = first 8 hex digits of md5('salt:seed:key') / 2^32. The value only
depends on the key, so it is the same on any cluster layout and is easy to
reproduce in other engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(text: Column) -> Column:
    """The first 32 bits of md5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(salt: str, seed: int, key: Column) -> Column:
    """A uniform value in [0, 1) for ``key`` under ``salt`` and ``seed``.

    The key is rendered as decimal text, so integer ids hash the same whether
    they are stored as int or bigint.
    """
    text = F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    return hash32(text) / F.lit(TWO_POW_32)
