"""Jobs that write the trailing-window text report and the report and KPI history tables."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardtally.functions.times import HOUR, MINUTE, to_utc_date, to_utc
from wardtally.operators import kpis, running
from wardtally.schemas import TARGET_DEPARTMENTS
from wardtally.session import materialize
from wardtally.sources import storage
from wardtally.sources.archive import scan_archive
from wardtally.sources.tables import publish


def write_window_report(
    spark: SparkSession,
    archive_path: str,
    output_folder: str,
    as_of: datetime,
    window_duration: timedelta = HOUR,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Write the trailing-window report to a new text file, and return its row, if any."""
    archive = scan_archive(
        spark, archive_path, first_day=to_utc_date(as_of - window_duration)
    )
    return save_window_report(archive, output_folder, as_of, window_duration, targets)


def save_window_report(
    archive: DataFrame,
    output_folder: str,
    as_of: datetime,
    window_duration: timedelta = HOUR,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Write the same report as ``write_window_report`` from an existing archive DataFrame."""
    report = materialize(kpis.window_report(archive, as_of, window_duration, targets))
    filename = f"report-{to_utc(as_of):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}.txt"
    text = format_report(report, as_of - window_duration, targets)
    storage.create_file(archive.sparkSession, f"{output_folder}/{filename}", text)
    return report


def format_report(report: DataFrame, since: datetime, targets: Sequence[str]) -> str:
    """Format a report as human-readable text. An empty window gives a notice instead of zeros."""
    title = f"Emergency department arrivals since {to_utc(since):%Y-%m-%d %H:%M:%S} UTC"
    row = report.first()
    if row is None:
        return f"{title}\nThere are no records in this window.\n"
    metrics = [
        ("Arrivals", row["total_arrivals"]),
        ("Admitted", row["admitted"]),
        ("Discharged", row["discharged"]),
        ("Mean wait", f"{row['avg_wait']:.2f} minutes"),
        ("Mean age", f"{row['avg_age']:.2f} years"),
    ]
    for target, column in zip(targets, kpis.target_columns(targets)):
        metrics.append((f"Referred to {target}", row[column]))
    width = max(len(label) for label, _ in metrics)
    return "".join(
        [f"{title}\n", *(f"{label:<{width}}  {value}\n" for label, value in metrics)]
    )


def write_sliding_report(
    archive: DataFrame,
    path: str,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = MINUTE,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Overwrite the table at ``path`` with sliding-window reports over the archive's history."""
    return publish(
        kpis.sliding_report(archive, window_duration, slide_duration, targets), path
    )


def write_kpi_rollup(archive: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the KPI history and its subtotals."""
    return publish(running.kpi_rollup(archive), path)
