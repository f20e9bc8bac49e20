"""Deterministic, bounded-size sampling for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_key_hash(
    df: DataFrame, key: str, target_size: int, n_rows: int
) -> DataFrame:
    """Sample rows by key hash, keeping up to about `2 * target_size` keys and almost always at least `target_size`.

    Apply this filter before a sort with a limit. Otherwise each task sends its own top rows, and the total grows
    with the number of tasks.
    """
    return df.filter(pmod(xxhash64(key), lit(max(n_rows, 1))) < 2 * target_size + 20)
