"""Archive repairs: trim field names, deduplicate replayed records and backfill missing ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    pmod,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.functions.entries import (
    are_valid_names,
    zip_entries,
    get_last_by_name,
    deduplicate_by_name,
)
from wardtally.functions.text import fingerprint, may_be_padded, strip
from wardtally.operators.joins import broadcast_if_small, lookup
from wardtally.schemas import ARRIVAL_COLUMNS, ARRIVAL_FIELDS
from wardtally.session import materialize

# Exports and topics assign row ids independently, so an id alone is not a unique key.
ROW_KEY = ["archive_id", "origin"]

_ROWS_PER_FILE = 500_000


def repair_field_names(archive: DataFrame) -> DataFrame:
    """Trim the field names in ``extra`` and promote any arrival fields to their own columns.

    For duplicate names the last value wins, even if null, and ``extra`` overrides the columns.
    ``renamed`` counts the names changed by trimming.
    """
    raw_names = col("sent")
    names = col("names")
    values = col("extra.field_text")
    # Few rows need a repair, so trimmed ``names`` are computed only for those.
    needs_repair = may_be_padded(raw_names) | ~are_valid_names(
        raw_names, ARRIVAL_FIELDS
    )
    renamed_count = size(F.filter(names, lambda name, index: name != raw_names[index]))
    remaining = deduplicate_by_name(zip_entries(names, values), names, ARRIVAL_FIELDS)

    def repair_column(name: str, column: str) -> Column:
        extra_value = get_last_by_name(values, names, name)
        return when(array_contains(names, name), extra_value).otherwise(col(column))

    columns = {
        **{
            column: repair_column(name, column)
            for name, column in ARRIVAL_FIELDS.items()
        },
        "extra": when(names.isNull(), coalesce("extra", array())).otherwise(remaining),
        "renamed": when(names.isNull(), 0).otherwise(renamed_count),
    }
    return (
        archive.withColumn("sent", col("extra.field_name"))
        .withColumn("names", when(needs_repair, transform(raw_names, strip)))
        .withColumns(columns)
        .drop("sent", "names")
    )


def find_duplicate_rows(archive: DataFrame) -> DataFrame:
    """Return duplicate rows with the ``kept_id`` and ``kept_origin`` of their first occurrence.

    Duplicates match exactly on the six arrival fields and ``extra``. A row without a sender date
    is never a duplicate, as it may be a real second visit. Rows are compared by digest to avoid
    shuffling their notes.
    """
    payload = to_json(struct(array(*ARRIVAL_COLUMNS), "extra"))
    digests = materialize(
        archive.filter(col("patient_admin_date") != "").select(
            *ROW_KEY, "stored_at", fingerprint(payload).alias("digest")
        )
    )
    sort_key = struct("stored_at", *ROW_KEY)
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min(sort_key).alias("kept"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        lookup(
            digests,
            duplicate_groups,
            ["digest"],
            matches="copies",
            spread_by="archive_id",
        )
        .filter(sort_key != col("kept"))
        .withColumns(
            {"kept_id": col("kept.archive_id"), "kept_origin": col("kept.origin")}
        )
        .select(*ROW_KEY, "stored_at", "kept_id", "kept_origin")
    )


def remove_rows(archive: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Drop ``rows_to_remove`` and repartition the archive by date and output file.

    Tombstones are repartitioned together with the data, so full rows are shuffled only once.
    """
    num_files = ceil(count("*") / _ROWS_PER_FILE).alias("files")
    files_per_day = archive.groupBy("stored_date").agg(num_files)
    # An id from a topic may be a hash, so the timestamp must match too.
    match_keys = [*ROW_KEY, "stored_at"]
    tombstones = rows_to_remove.select(
        *match_keys,
        arrival.stored_date().alias("stored_date"),
        lit(True).alias("removes"),
    )
    is_removed = F.max("removes").over(
        Window.partitionBy("stored_date", "file", *match_keys)
    )
    return (
        archive.unionByName(tombstones, allowMissingColumns=True)
        .join(broadcast_if_small(materialize(files_per_day)), "stored_date")
        .withColumn("file", pmod(xxhash64(*ROW_KEY), col("files")))
        .repartition("stored_date", "file")
        .withColumn("removes", is_removed)
        .filter(col("removes").isNull())
        .select(*archive.columns)
    )


def count_duplicates(deduplicated: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each retained row with its occurrence count and the time of its last occurrence."""
    duplicate_stats = (
        duplicates.groupBy("kept_id", "kept_origin")
        .agg(count("*"), F.max("stored_at"))
        .toDF(*ROW_KEY, "removed", "last_removed")
    )
    return deduplicated.join(duplicate_stats, ROW_KEY, "left").select(
        "archive_id",
        "patient_id",
        "stored_at",
        (zeroifnull("removed") + 1).alias("copies"),
        coalesce("last_removed", "stored_at").alias("last_stored_at"),
    )


def find_missing_arrivals(arrivals: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the earliest decoded message for each six-field dedup key missing from the archive."""
    earliest = min_by(
        struct("message_id", "stored_at", "extra"), struct("stored_at", "message_id")
    )
    # A leading hash makes the dedup keys much cheaper to sort. They are still compared in full.
    keys = [
        xxhash64(*ARRIVAL_COLUMNS).alias("hash"),
        arrival.dedup_key().alias("identity"),
    ]
    incoming = arrivals.groupBy(*keys).agg(earliest.alias("earliest"))
    existing = archive.select(*keys).distinct()
    return incoming.join(existing, existing.columns, "left_anti").select(
        "identity.*", "earliest.*"
    )


def build_daily_manifest(archive: DataFrame) -> DataFrame:
    """Summarize an archive table per ``stored_date``, to verify that a load is complete."""
    return archive.groupBy("stored_date").agg(
        count("*").alias("arrivals"),
        count_distinct(arrival.patient_id()).alias("patients"),
        F.sum(zeroifnull(array_size("extra.field_name"))).alias("extra_entries"),
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
    )
