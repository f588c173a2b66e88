"""Transformations that build the dashboard tables.

The inputs are rows of *totals*: ``total_arrivals``, ``admitted``, ``discharged``, ``total_age``
and ``total_wait``. The key columns in ``by`` identify each row and are preserved in the output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wardtally.functions.entries import get_last_by_name
from wardtally.functions.numbers import two_decimals, whole_number
from wardtally.operators.kpis import means_from_sums
from wardtally.operators.readings import get_latest_readings, parse_readings
from wardtally.operators.running import metric_totals
from wardtally.schemas import TARGET_DEPARTMENTS

# Label-to-column mappings for the fixed panels, in display order.
TILES = {
    "Total Arrivals": "total_arrivals",
    "Not Admitted / Discharged": "discharged",
    "Average Wait Time": "rounded_wait",
    "Average Age": "rounded_age",
}
STATUS = {"Admitted": "admitted", "Not Admitted / Discharged": "discharged"}
SUMMARY = {
    "Total Arrivals": "total_arrivals",
    "Admitted": "admitted",
    "Not Admitted / Discharged": "discharged",
    "Average Wait Time (min)": "rounded_wait",
    "Average Age": "rounded_age",
}
_TILE_TEXT_COLUMNS = ("total_arrivals", "discharged", "wait_text", "age_text")


def add_running_means(totals: DataFrame) -> DataFrame:
    """Add ``avg_wait`` and ``avg_age`` over all arrivals, including those with invalid measures."""
    return totals.select("*", *means_from_sums())


def format_kpis(
    kpis: DataFrame, wait_unit: str = "min", age_unit: str = "yrs"
) -> DataFrame:
    """Add the means rounded to two decimal places.

    ``wait_text`` and ``age_text`` include units; ``rounded_wait`` and ``rounded_age`` are numeric.
    """
    for measure, unit in (("wait", wait_unit), ("age", age_unit)):
        formatted = two_decimals(col(f"avg_{measure}"))
        kpis = kpis.withColumns(
            {
                f"{measure}_text": concat(formatted, lit(f" {unit}")),
                f"rounded_{measure}": formatted.cast("double"),
            }
        )
    return kpis


def status_breakdown(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return admitted and discharged ``patients`` counts, each with its ``share`` of their sum."""
    status_total = col("admitted").cast("double") + col("discharged")
    status_rows = [
        struct(lit(label), col(name).alias("count")) for label, name in STATUS.items()
    ]
    return totals.select(
        "*", inline(array(*status_rows)).alias("status", "patients")
    ).select(
        *by, "status", "patients", try_divide("patients", status_total).alias("share")
    )


def summary_table(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows of ``position``, ``metric`` and ``amount``, with means to two decimals."""
    return _unpivot_kpis(
        format_kpis(add_running_means(totals)), by, _labelled_columns(SUMMARY)
    )


def metrics_summary(
    metrics: DataFrame, targets: Sequence[str] = TARGET_DEPARTMENTS
) -> DataFrame:
    """Return the summary table of the consumer's metrics, plus one row per target department."""
    kpis = format_kpis(add_running_means(totals_from_metrics(metrics, targets)))
    return _unpivot_kpis(
        kpis, [], _labelled_columns(SUMMARY) + _referral_columns(targets)
    )


def totals_from_metrics(metrics: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Aggregate the consumer's metrics into one totals row, with ``referrals`` in target order."""
    counts = [
        F.sum(when(col("department") == name, col("patients"))) for name in targets
    ]
    return metric_totals(metrics, array(*counts).alias("referrals"))


def get_latest_store_totals(readings: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the latest totals for each store, with ``referrals`` in target order."""
    counts = col("department_counts")
    raw_counts = [
        get_last_by_name(counts["patients"], counts["department"], name)
        for name in targets
    ]
    referrals = transform(array(*raw_counts), whole_number)
    return parse_readings(get_latest_readings(readings)).withColumn(
        "referrals", referrals
    )


def build_dashboard_panels(
    totals: DataFrame, targets: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build the rows for the ``tiles``, ``departments``, ``status`` and ``summary`` panels.

    The display text in ``shown`` is populated only for tiles.
    """
    panels = concat(
        _build_panel("tiles", _labelled_columns(TILES), _TILE_TEXT_COLUMNS),
        _build_panel("departments", _referral_columns(targets)),
        _build_panel("status", _labelled_columns(STATUS)),
        _build_panel("summary", _labelled_columns(SUMMARY)),
    )
    return format_kpis(add_running_means(totals)).select(*by, inline(panels))


def _labelled_columns(columns: Mapping[str, str]) -> list[tuple[str, Column]]:
    return [(label, col(name)) for label, name in columns.items()]


def _referral_columns(targets: Sequence[str]) -> list[tuple[str, Column]]:
    return [
        (name, zeroifnull(col("referrals")[index]))
        for index, name in enumerate(targets)
    ]


def _build_panel(
    name: str, metrics: Sequence[tuple[str, Column]], text_cols: Sequence[str] = ()
) -> Column:
    rows = [
        struct(
            lit(name).alias("panel"),
            lit(index + 1).alias("position"),
            lit(label).alias("label"),
            value.cast("double").alias("amount"),
            (col(text_cols[index]) if text_cols else lit(None))
            .cast("string")
            .alias("shown"),
        )
        for index, (label, value) in enumerate(metrics)
    ]
    return array(*rows)


def _unpivot_kpis(
    kpis: DataFrame, by: Sequence[str], metrics: Sequence[tuple[str, Column]]
) -> DataFrame:
    rows = kpis.select(*by, inline(_build_panel("summary", metrics)))
    return rows.select(*by, "position", col("label").alias("metric"), "amount")
