"""Deterministic sampling by a hash of the row key, so batch runs, streams and retries select the same rows."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5

# The fraction of traffic sampled for monitoring, and the seed for all reproducible randomness.
SAMPLE_RATE = 0.1
SEED = 42


def in_sample(key_col: str, rate: float = SAMPLE_RATE, seed: int = SEED) -> Column:
    """Return true if the MD5 of "<seed>:<key>" falls in the lowest `rate` fraction of the hash space."""
    if not 0 <= rate <= 1:
        raise ValueError(f"A sampling rate lies between 0 and 1, not {rate}")
    threshold = math.ceil(rate * 2**32)
    if threshold == 2**32:
        return lit(True)
    return (
        md5(concat(lit(f"{seed}:"), col(key_col).cast("string"))) < f"{threshold:08x}"
    )
