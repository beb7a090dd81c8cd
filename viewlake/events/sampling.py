"""Preview and sample large tables to explore data and reproduce failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_SAMPLING_BUCKETS = 1_000_000_000


def preview(events: DataFrame, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary rows, scanning only as many files as needed."""
    return events.limit(rows)


def sample_users(events: DataFrame, chance: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample users with probability ``chance`` and return all of their events.

    Sampling uses a hash of the seed and user ID, so it is deterministic and needs no shuffle.
    """
    if not 0 <= chance <= 1:
        raise ValueError(f"chance must lie between 0 and 1, not {chance}")
    bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_SAMPLING_BUCKETS))
    return events.filter(
        col("user_id").isNotNull() & (bucket < round(chance * _SAMPLING_BUCKETS))
    )
