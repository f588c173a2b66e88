"""Lookup joins that handle data skew by broadcasting the table or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from wardtally.session import get_broadcast_threshold, materialize, get_skew_threshold

# At most this many keys can each hold 1/10,000 of the rows; the rest need no salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its measured size is within the threshold."""
    return broadcast(df) if _is_small(df) else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    matches: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a computed ``lookup_df`` that has only a few rows per join key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled,
    and the hottest keys are salted with the hash of the ``spread_by`` column of ``df``.
    ``matches`` names the lookup column that estimates each key's row count in ``df``.
    """
    join_keys = list(join_keys)
    lookup_df = materialize(lookup_df)
    if _is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    required_salts = ceil(col(matches) / get_skew_threshold(df.sparkSession))
    hot_keys = materialize(
        lookup_df.filter(required_salts > 1)
        .groupBy(*join_keys)
        .agg(least(F.max(required_salts), lit(_MAX_SALTS)).alias("salts"))
        .orderBy(desc("salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_count = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), join_keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = add_salt(df, pmod(xxhash64(spread_by), salt_count))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def _is_small(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)
