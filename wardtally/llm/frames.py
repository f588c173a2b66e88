"""Shared DataFrame helpers for the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, md5, struct, unhex

from wardtally.session import (
    get_broadcast_threshold,
    default_settings,
    new_scratch_path,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZATION_CONF = {
    # Shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Keep row groups small: each is read whole, and text decompresses to several times its stored size.
_ROW_GROUP_BYTES = 16 * 2**20


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage so that they survive executor loss."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with default_settings(spark, _MATERIALIZATION_CONF):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass
class ScratchStore:
    """Temporary storage for an operator's intermediate tables."""

    folder: str
    _numbers: Iterator[int] = field(default_factory=count)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is readable until the scratch space is closed."""
        return store(rows, f"{self.folder}/{next(self._numbers)}")

    def lookup(self, rows: DataFrame, row_bytes: Column | int) -> DataFrame:
        """Materialize an aggregate for joining back to its source, with a broadcast hint if small.

        Spark applies skew join handling to a stored table, but not to an aggregate.
        """
        return broadcast_if_small(self.store(rows), row_bytes)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchStore]:
    """Create a temporary directory in shared storage and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    try:
        yield ScratchStore(scratch_dir)
    finally:
        file_system.delete(hadoop_path, True)


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the threshold."""
    total_bytes = table.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(table)
        if total_bytes <= get_broadcast_threshold(table.sparkSession)
        else table
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    rows: DataFrame, table: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join ``table``, adding its non-key columns as the struct ``name`` (null if unmatched).

    Each keyword maps a join key in ``table`` to an expression over ``rows``, and ``table`` must be
    unique on those keys. The join is null-safe, and column names in ``table`` cannot collide with
    those in ``rows``.
    """
    right_keys = {key: unique_column_name(rows, f"{name}_their_{key}") for key in keys}
    left_keys = {key: unique_column_name(rows, f"{name}_our_{key}") for key in keys}
    payload = struct(*(column for column in table.columns if column not in keys))
    right_df = table.select(
        *(col(key).alias(right_keys[key]) for key in keys), payload.alias(name)
    )
    left_df = rows.withColumns({left_keys[key]: value for key, value in keys.items()})
    conditions = [col(left_keys[key]).eqNullSafe(col(right_keys[key])) for key in keys]
    return left_df.join(right_df, conditions, "left").drop(
        *left_keys.values(), *right_keys.values()
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the ``text`` column, treating null as empty."""
    return unhex(md5(text_bytes()))


def doc_id_sort_key() -> Column:
    """Return a bigint sort key that orders documents by ``doc_id``, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def num_chunks(total: int | None, chunk_size: int) -> int:
    """Return the number of chunks of ``chunk_size`` needed to cover ``total``, at least one."""
    return max(1, math.ceil((total or 0) / chunk_size))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
