"""Live consumer service that writes to a document store and a key-value cache."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, map_from_entries

from wardtally.functions.text import null_if_empty
from wardtally.operators.running import metrics_to_counters
from wardtally.schemas import ARRIVAL_COLUMNS, POSITION_COLUMNS
from wardtally.sources.tables import StoredTable
from wardtally.streaming.consumer import Consumer


class KeyValueStore(Protocol):
    """A sink that upserts rows by key. Writes must be idempotent."""

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert the rows of one micro-batch."""


@dataclass(frozen=True)
class ConnectorStore:
    """An external store that the executors write to through its Spark connector.

    The connector must upsert by key: ``_id`` for documents and ``key`` for the cache.
    """

    format: str
    options: Mapping[str, str]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert one micro-batch. ``label`` is unused because keyed writes are idempotent."""
        df.write.format(self.format).options(**self.options).mode("append").save()


def document_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table that serves as the document store when no server is available."""
    fields = ", ".join(f"{column} string" for column in ARRIVAL_COLUMNS)
    schema = f"_id string, {fields}, extra map<string, string>, stored_at timestamp"
    return StoredTable(spark, path, schema, keys=("_id",))


def cache_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table that serves as the key-value cache when no server is available."""
    return StoredTable(
        spark, path, "key string, value double", keys=("key",), compact_after=16
    )


class LiveService(Consumer):
    """Stores each arrival as a document with a wall-clock timestamp and caches the counters.

    External stores do not track batches. To make replays idempotent, documents are keyed by
    ``<partition>:<offset>`` and the cache receives totals instead of increments. Department
    counts use the key ``department_counts:<name>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: KeyValueStore,
        cache: KeyValueStore,
    ):
        super().__init__(spark, folder, wall_clock=True)
        self.documents = documents
        self.cache = cache

    def store_arrivals(self, arrivals: DataFrame, label: str) -> None:
        documents = arrivals.select(
            concat_ws(":", *POSITION_COLUMNS).alias("_id"),
            *ARRIVAL_COLUMNS,
            map_from_entries("extra").alias("extra"),
            "stored_at",
        )
        self.documents.upsert(documents, label)

    def store(self, batch_df: DataFrame, label: str) -> None:
        super().store(batch_df, label)
        cache_key = concat_ws(":", "counter_name", null_if_empty(col("department")))
        counters = metrics_to_counters(self.metrics.read())
        self.cache.upsert(
            counters.select(cache_key.alias("key"), col("amount").alias("value")), label
        )
