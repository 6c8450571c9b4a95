"""Hash-based pseudo-random numbers that are deterministic across clusters and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_BITS = 52


def uniform(key: Column | str, *seeds: int | Column) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on the key and seeds."""
    digest = xxhash64(*map(lit, seeds), key)
    return (shiftrightunsigned(digest, 64 - _BITS) + 0.5) / float(2**_BITS)
