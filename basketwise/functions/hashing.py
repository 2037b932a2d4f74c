"""Hash buckets and pseudo-random numbers derived only from row values, so task retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash the key to a bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def random_vector(length: int, scale: float, seed: int, key: Column | str) -> Column:
    """Return a vector of values uniformly distributed in ``[-scale / 2, scale / 2)``."""
    positions = F.sequence(F.lit(1), F.lit(length))
    return F.transform(
        positions, lambda position: (uniform(seed, key, position) - 0.5) * scale
    )
