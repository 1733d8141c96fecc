"""Deterministic hash-based sampling, independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 32


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes. A per-partition top-k avoids a full sort."""
    return df.orderBy(xxhash64(lit(seed), *df.columns), *df.columns).limit(size)


def is_in_sample(fraction: float, seed: int, *key_columns: str) -> Column:
    """Return a predicate that deterministically selects about ``fraction`` of all keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1: {fraction}")
    return (
        pmod(xxhash64(lit(seed), *key_columns), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )
