"""Hash fingerprints that replace wide values to reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def fingerprint(*cols: Column | str) -> list[Column]:
    """Return a null-safe 128-bit hash of the columns as the two `FINGERPRINT_COLUMNS`.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    # Spark's hash functions skip nulls, so without null flags (a, null) would collide with (null, a).
    hash_inputs = [expr for col in cols for expr in (isnull(col), col)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
