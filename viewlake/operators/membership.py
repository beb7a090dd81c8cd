"""Key-based filtering of wide rows, such as documents, without shuffling them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot, materialize

# Words are 64 bits, so this caps the Bloom filter at 8 MB.
_MOST_WORDS = 1 << 20
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 4


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return, unchanged, the rows of ``df`` that match a row of ``keys`` on all of its columns. Null keys match.

    A plain semi join shuffles every row once the key set is too large to broadcast. Here a Bloom filter
    of bounded size drops non-matching rows map-side. Its few false positives are identified from the
    key columns alone and removed, so the result is exact. Rows are shuffled only if the false positives
    are also too many to broadcast, and then only the rows that passed the filter.

    ``df`` is read twice, the first time only for its keys, so it must return the same rows both times.
    """
    key_cols = keys.columns
    with Snapshot(keys) as target_keys:
        n_words = min(
            math.ceil((target_keys.count() or 1) / _KEYS_PER_WORD), _MOST_WORDS
        )
        word_idx = pmod(xxhash64(*key_cols), lit(n_words))
        bitmask = _bloom_bitmask(key_cols)
        bloom = materialize(
            target_keys.groupBy(word_idx.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            )
        )
        might_contain = (word_idx == col("_word")) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        candidates = df.join(broadcast(bloom), might_contain, "left_semi")
        false_positives = materialize(
            skew_aware_join(
                candidates.select(*key_cols).distinct(),
                target_keys,
                key_cols,
                "left_anti",
            )
        )
    return skew_aware_join(candidates, false_positives, key_cols, "left_anti")


def _bloom_bitmask(key_cols: list[str]) -> Column:
    """Return the bitmask that a key sets in its Bloom filter word."""
    bitmask = lit(0)
    for seed in range(_BITS_PER_KEY):
        bit_idx = pmod(F.hash(lit(seed), *key_cols), lit(64))
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_idx)
        )
    return bitmask
