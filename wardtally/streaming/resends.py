"""Deduplication of messages republished to the topic by sender retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    unix_micros,
    xxhash64,
)

from wardtally.functions.times import (
    MINUTE,
    to_utc_date,
    timestamp_literal,
    to_micros,
    interval_index,
    utc_date,
)
from wardtally.operators.messages import decode_arrivals
from wardtally.schemas import POSITION_COLUMNS
from wardtally.streaming.job import StreamJob, get_time_range

_ORDER_COLUMNS = ("received_at", "message_id", *POSITION_COLUMNS)
_DEDUPLICATED_SCHEMA = """
    message_id bigint, log_partition bigint, log_offset bigint, received_at timestamp,
    resends bigint, payload string, last_at timestamp, last_day date
"""


class ResendDeduplicator(StreamJob):
    """Keeps the first message in each session of identical payloads and counts the rest as resends.

    A session continues as long as the payload recurs within ``gap``. The deduplicated table also
    serves as the job's state: a late message can merge two sessions or become the first message
    of one, in which case the superseded message is deleted from the table.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = 10 * MINUTE):
        super().__init__(spark, folder)
        self.gap = gap
        self.kept = self.table(
            "kept", _DEDUPLICATED_SCHEMA, keys=POSITION_COLUMNS, day="last_day"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_arrivals(messages, {}).select(
            "message_id", *POSITION_COLUMNS, "received_at", "payload"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        min_ts, max_ts = get_time_range(batch_df, "received_at")
        is_within_gap = (col("last_at") >= timestamp_literal(min_ts - self.gap)) & (
            col("received_at") <= timestamp_literal(max_ts + self.gap)
        )
        existing = self.kept.read(
            first_day=to_utc_date(min_ts - self.gap), where=is_within_gap
        )
        merged = self._merge(
            self._bursts(batch_df).unionByName(existing, allowMissingColumns=True)
        )
        # Only stored sessions have last_day set here. Delete any that merged into an earlier one.
        changes = merged.filter(
            col("has_news") & (col("opens") | col("last_day").isNotNull())
        )
        self.kept.upsert(
            changes.withColumn("last_day", utc_date("last_at")), label, col("opens")
        )

    def result(self) -> DataFrame:
        return self.kept.read().select(
            "message_id", "received_at", "resends", "payload"
        )

    def _bursts(self, arrivals: DataFrame) -> DataFrame:
        """Pre-aggregate by payload and ``gap``-sized bucket, as duplicates in one share a session.

        This limits each payload to a few rows per hour, however often it is sent.
        """
        return (
            arrivals.groupBy(
                xxhash64("payload"), "payload", interval_index("received_at", self.gap)
            )
            .agg(
                F.min(struct(*_ORDER_COLUMNS)).alias("first"),
                F.max("received_at").alias("last_at"),
                (count("*") - 1).alias("resends"),
            )
            .select("payload", "first.*", "last_at", "resends")
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Sessionize rows, adding each session's end and resend count. ``opens`` flags its first row."""
        # Payloads share a common prefix, so sorting by their hash first is much cheaper.
        payload_window = Window.partitionBy("hash", "payload").orderBy(*_ORDER_COLUMNS)
        previous_end = F.max("last_at").over(
            payload_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = unix_micros("received_at") - unix_micros(
            previous_end
        ) <= to_micros(self.gap)
        session_window = Window.partitionBy("hash", "payload", "chain")
        return (
            partial_sessions.withColumn("hash", xxhash64("payload"))
            .withColumn("opens", ~is_same_session.eqNullSafe(True))
            .withColumn("chain", count_if("opens").over(payload_window))
            .withColumns(
                {
                    "last_at": F.max("last_at").over(session_window),
                    "resends": F.sum(col("resends") + 1).over(session_window) - 1,
                    "has_news": bool_or(col("last_day").isNull()).over(session_window),
                }
            )
        )
