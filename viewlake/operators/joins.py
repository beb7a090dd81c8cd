"""Joins for skewed data, where one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from viewlake.operators.columns import key_hash

HOT_KEY_ROWS = 100_000

_SALTED_KEYS_PER_TASK = 4
_SALTS_PER_TASK = 16
_ROWS_PER_SALT = 1_000


def skew_join_condition(key_pairs: Mapping[str, str]) -> Column:
    """Build a null-safe join condition that lets Spark split hot keys. Paired columns must have the same type.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join on an aggregate's
    grouping keys reuses its partitioning and can never be split. Also joining on the key hash forces
    a new shuffle.
    """
    same_hash = key_hash(*key_pairs.keys()) == key_hash(*key_pairs.values())
    return reduce(
        and_,
        [col(left).eqNullSafe(col(right)) for left, right in key_pairs.items()],
        same_hash,
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join rows to a lookup with few rows per key, such as an aggregate. Null keys match, as in ``groupBy``."""
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = skew_join_condition(key_aliases)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Run a salted inner ``skew_aware_join``, for duplicate-heavy rows that compress too well for AQE to detect skew.

    Rows with hot keys are salted by input partition ID, which is stable across task retries.
    Their lookup rows are replicated once per salt, and hotter keys get more salts. Both ``counts``
    and ``lookup``, which is usually derived from it, must have each key's ``row_count``.

    At most four hot keys per shuffle partition are broadcast. This covers all significant skew:
    any remaining key has less than a quarter of an average partition's rows.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col("row_count") > HOT_KEY_ROWS
    hot_key_salts = least(
        ceil(col("row_count") / _ROWS_PER_SALT), lit(_SALTS_PER_TASK * n_partitions)
    )
    n_salts = when(is_hot, hot_key_salts).otherwise(1)
    hot_keys = (
        counts.filter(is_hot)
        .orderBy(desc("row_count"), *counts.columns)
        .limit(_SALTED_KEYS_PER_TASK * n_partitions)
    )
    with_salt_count = rows.join(
        broadcast(hot_keys.select(*keys, n_salts.alias("_salts"))), list(keys), "left"
    )
    salt = spark_partition_id() % coalesce("_salts", lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    joined = skew_aware_join(
        with_salt_count.withColumn("_salt", salt),
        lookup.withColumn("_salt", all_salts),
        [*keys, "_salt"],
    )
    return joined.drop("_salts", "_salt")
