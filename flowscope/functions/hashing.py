"""Deterministic pseudo-random values derived from the MD5 of ``<seed>:<key>``.

Unlike ``rand(seed)``, the result does not depend on partitioning, row order or task retries,
and duplicate records get the same value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

from flowscope.functions.columns import column

DEFAULT_SEED = 42


def seeded_hash(key_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the key's seeded hash as 32 hex digits. A null key is hashed as an empty string."""
    return md5(concat_ws("", lit(f"{seed}:"), column(key_column).cast("string")))


def hash_to_long(
    key_column: str, seed: int = DEFAULT_SEED, *, digits: int, start: int = 1
) -> Column:
    """Convert up to 15 hex digits of the hash, from position ``start`` (1-based), to a long."""
    return conv(substring(seeded_hash(key_column, seed), start, digits), 16, 10).cast(
        "bigint"
    )


def hash_to_unit_interval(key_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a value uniformly distributed on [0, 1)."""
    return hash_to_long(key_column, seed, digits=8) / 16**8
