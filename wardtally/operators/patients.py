"""Patient-level analyses across arrivals.

Patient ids are matched exactly, and null or empty ids are excluded. Placeholder ids can heavily
skew the archive; they are treated like any other id and never collected in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
)

from wardtally.functions import arrival
from wardtally.functions.times import HOUR, to_micros
from wardtally.operators.ordered import asof_self_join
from wardtally.operators.series import series_window

# An arrival this soon after a discharge belongs to the same visit.
SAME_VISIT_THRESHOLD = HOUR
RETURN_PERIOD = 72 * HOUR

# 2**15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def return_visits(
    archive: DataFrame,
    after: timedelta = SAME_VISIT_THRESHOLD,
    within: timedelta = RETURN_PERIOD,
) -> DataFrame:
    """Return every discharge with the patient's first arrival in (``after``, ``within``], if any."""
    stored_micros = unix_micros("stored_at")
    visits = archive.filter(arrival.has_patient()).select(
        "archive_id",
        "patient_id",
        "stored_at",
        arrival.is_admitted().alias("admitted"),
        arrival.is_discharged().alias("asks"),
        # Reverse the time and id order so that the backward as-of join finds the earliest return.
        (-stored_micros).alias("at"),
        bitwise_not("archive_id").alias("id"),
    )
    visit = struct("archive_id", "stored_at", "admitted")
    matched = asof_self_join(visits, "patient_id", to_micros(after) + 1, visit, "next")
    elapsed = unix_micros("next.stored_at") - stored_micros
    return matched.withColumn(
        "next", when(elapsed <= to_micros(within), col("next"))
    ).select(
        "archive_id",
        "patient_id",
        "stored_at",
        col("next.archive_id").alias("return_id"),
        (elapsed / to_micros(HOUR)).alias("hours_to_return"),
        col("next.admitted").alias("return_admitted"),
    )


def match_recent_discharges(
    visits: DataFrame,
    after: timedelta = SAME_VISIT_THRESHOLD,
    within: timedelta = RETURN_PERIOD,
) -> DataFrame:
    """Find return-visit messages and add the patient's latest qualifying ``discharged_at``.

    ``visits`` must have ``message_id``, ``patient_id``, ``received_at`` and ``discharged``. All
    rows serve as history, but only those flagged by ``asks`` are checked.
    """
    received_micros = unix_micros("received_at")
    events = visits.withColumns({"id": col("message_id"), "at": received_micros})
    discharge_time = when(col("discharged"), col("received_at"))
    return (
        asof_self_join(
            events, "patient_id", to_micros(after) + 1, discharge_time, "discharged_at"
        )
        .filter(received_micros - unix_micros("discharged_at") <= to_micros(within))
        .select(*visits.drop("discharged", "asks").columns, "discharged_at")
    )


def find_frequent_patients(archive: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` patients by visit days, then arrivals, with their most common department."""
    visits = archive.filter(arrival.has_patient())
    rank_order = [desc("visit_days"), desc("arrivals"), "patient_id"]
    top_patients = (
        visits.groupBy("patient_id")
        .agg(
            count_distinct(arrival.stored_date()).alias("visit_days"),
            count("*").alias("arrivals"),
            F.max("stored_at").alias("last_seen"),
        )
        .orderBy(*rank_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*rank_order)).alias("patient_rank"), "*"
        )
    )
    most_common_department = min_by("department", struct(-col("count"), "department"))
    return (
        visits.join(broadcast(top_patients), "patient_id")
        .groupBy(*top_patients.columns, arrival.department().alias("department"))
        .count()
        .groupBy(*top_patients.columns)
        .agg(most_common_department.alias("usual_department"))
    )


def approx_distinct_patients(archive: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct patient counts.

    One HyperLogLog sketch is built per day, and the sketches are merged for the longer periods.
    """
    daily_sketches = archive.groupBy(arrival.stored_date().alias("stored_date")).agg(
        count("*").alias("arrivals"),
        hll_sketch_agg(arrival.patient_id(), _SKETCH_BITS).alias("sketch"),
    )
    merged = hll_union_agg("sketch")
    return daily_sketches.withColumn("step", unix_date("stored_date")).select(
        "stored_date",
        "arrivals",
        hll_sketch_estimate("sketch").alias("patients_day"),
        hll_sketch_estimate(merged.over(series_window().rangeBetween(-6, 0))).alias(
            "patients_7d"
        ),
        hll_sketch_estimate(merged.over(series_window())).alias("patients_to_date"),
    )


def find_heavy_hitter_ids(archive: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the patient ids found in at least ``1 / inverse_support`` of the rows with an id.

    A fixed-size frequent-items summary finds candidates with no false negatives. Only the
    candidates are then counted, so the long tail of rare ids is never shuffled.
    """
    ids = archive.filter(arrival.has_patient()).select("patient_id")
    # A single task merges one summary per partition, so cap the partition count by cluster size.
    num_partitions = 4 * archive.sparkSession.sparkContext.defaultParallelism
    frequent = ids.coalesce(max(num_partitions, 1024)).freqItems(
        ["patient_id"], 1 / (2 * inverse_support)
    )
    candidates = frequent.select(explode("patient_id_freqItems").alias("candidate"))
    arrival_count = count("*")
    return (
        ids.join(broadcast(candidates), col("patient_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("patient_id"))
        .agg(arrival_count.alias("estimated_arrivals"))
        .withColumn(
            "total_arrivals", F.sum("estimated_arrivals").over(Window.partitionBy())
        )
        .filter(col("patient_id").isNotNull())
        .filter(col("estimated_arrivals") * inverse_support >= col("total_arrivals"))
    )
