"""CLI command handlers that open the given locations, run a job and print its result."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from wardtally import schemas
from wardtally.functions.times import timestamp_literal
from wardtally.jobs import dashboard as dashboard_jobs
from wardtally.jobs import loader, maintenance, reports
from wardtally.plans import catalog
from wardtally.sources.archive import archive_table, scan_archive
from wardtally.sources.csv_files import CsvFolder
from wardtally.sources.metrics import scan_metrics
from wardtally.sources.tables import list_expired_paths, get_published_dir
from wardtally.sources.topics import Topic
from wardtally.streaming import alerts, intake, patients, resends, totals, windows
from wardtally.streaming.consumer import Archiver, Consumer
from wardtally.streaming.live import (
    ConnectorStore,
    KeyValueStore,
    LiveService,
    cache_table,
    document_table,
)

# Maps each job name of the ``stream`` command to its class and required options.
STREAM_JOBS = {
    "archive": (Archiver, []),
    "metrics": (totals.MetricsPublisher, []),
    "running-totals": (totals.RunningTotals, ["archive", "cutover"]),
    "hourly-kpis": (totals.HourlyKpis, ["archive", "cutover"]),
    "sliding-report": (windows.SlidingReport, []),
    "hourly-arrivals": (windows.HourlyArrivals, []),
    "send-time-hours": (windows.HourlyArrivalsBySendTime, []),
    "drop-resends": (resends.ResendDeduplicator, []),
    "patients": (patients.PatientUpsert, []),
    "return-alerts": (patients.ReturnAlerts, ["archive"]),
    "surge-alerts": (alerts.SurgeAlerts, ["archive", "cutover"]),
    "wait-alerts": (alerts.WaitAlerts, []),
}


def load(
    spark: SparkSession,
    csv_folder: str,
    pattern: str,
    topic: Topic,
    at: datetime | None,
) -> None:
    """Publish one cleaned JSON message for each record of each CSV file."""
    loader.load_csv_folder(
        spark, csv_folder, topic, timestamp_literal(at) if at else None, pattern=pattern
    )


def consume(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    archive: str | None,
    metrics: str | None,
    wall_clock: bool,
    every: timedelta | None,
) -> None:
    """Archive every arrival from a topic and maintain the cumulative counters."""
    consumer = Consumer(spark, folder, archive, metrics, wall_clock)
    consumer.start(topic.stream(spark), every).awaitTermination()
    _preview(consumer.result())


def live(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    documents: str,
    cache: str,
    every: timedelta | None,
) -> None:
    """Stream a topic to a document store and a key-value cache, using processing time."""
    stores = _create_store(spark, documents, document_table), _create_store(
        spark, cache, cache_table
    )
    LiveService(spark, folder, *stores).start(
        topic.stream(spark), every
    ).awaitTermination()


def stream(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    job: str,
    archive: str | None,
    cutover: datetime | None,
    every: timedelta | None,
) -> None:
    """Run a streaming job that updates a metrics or alerts table from a topic."""
    job_cls, required_options = STREAM_JOBS[job]
    options = {"archive": archive and scan_archive(spark, archive), "cutover": cutover}
    missing = [f"--{name}" for name in required_options if options[name] is None]
    if missing:
        raise ValueError(f"{job} needs {' and '.join(missing)}")
    stream_job = job_cls(spark, folder, *(options[name] for name in required_options))
    stream_job.start(topic.stream(spark), every).awaitTermination()
    _preview(stream_job.result())


def files_to_report(
    spark: SparkSession,
    csv_folder: str,
    pattern: str,
    folder: str,
    as_of: datetime,
    length: timedelta,
    targets: Sequence[str],
) -> None:
    """Load and archive new CSV files, then report on the trailing window."""
    exports_df = CsvFolder(spark, csv_folder, pattern=pattern).watch()
    report_df = intake.exports_to_report(exports_df, folder, as_of, length, targets)
    print(reports.format_report(report_df, as_of - length, targets), end="")


def files_to_dashboard(
    spark: SparkSession,
    csv_folder: str,
    pattern: str,
    folder: str,
    targets: Sequence[str],
    every: timedelta | None,
) -> None:
    """Load, archive and aggregate new CSV files, then show the summary.

    With --every, keep watching for new files and refresh the dashboard in FOLDER/panels.
    """
    csv_source = CsvFolder(spark, csv_folder, pattern=pattern)
    if every:
        intake.watch_drop_folder(csv_source, folder, every, targets).awaitTermination()
    else:
        _preview(intake.exports_to_dashboard(csv_source.watch(), folder, targets))


def report(
    spark: SparkSession,
    archive: str,
    output: str,
    as_of: datetime,
    length: timedelta,
    targets: Sequence[str],
) -> None:
    """Write and print the trailing-window report for the archive."""
    report_df = reports.write_window_report(
        spark, archive, output, as_of, length, targets
    )
    print(reports.format_report(report_df, as_of - length, targets), end="")


def sliding_report(
    spark: SparkSession,
    archive: str,
    output: str,
    length: timedelta,
    period: timedelta,
    targets: Sequence[str],
) -> None:
    """Write a sliding-window report over the full archive history."""
    reports.write_sliding_report(
        scan_archive(spark, archive), output, length, period, targets
    )


def dashboard(
    spark: SparkSession,
    output: str,
    metrics: str | None,
    readings: str | None,
    targets: Sequence[str],
) -> None:
    """Refresh the dashboard panels from the latest counters."""
    if metrics:
        counters_df = scan_metrics(spark, metrics)
        _preview(
            dashboard_jobs.refresh_consumer_dashboard(counters_df, output, targets)
        )
    else:
        readings_df = spark.read.schema(schemas.READINGS_SCHEMA).parquet(readings)
        _preview(dashboard_jobs.refresh_dashboards(readings_df, output, targets))


def show(spark: SparkSession, table: str) -> None:
    """Show a published report or dashboard and the Parquet directory of its latest version."""
    published_dir = get_published_dir(spark, table)
    print(published_dir)
    _preview(spark.read.parquet(published_dir))


def query(
    spark: SparkSession,
    name: str,
    dataset: str,
    output: str | None,
    settings: list[tuple],
) -> None:
    """Run a predefined query over a dataset directory.

    Pass query parameters with --set, for example --set as_of=2024-01-31T00:00.
    """
    query_fn = catalog()[name]
    unknown_params = (
        dict(settings).keys() - inspect.signature(query_fn).parameters.keys()
    )
    if unknown_params:
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown_params))}")
    result_df = query_fn(spark, dataset, **dict(settings))
    if output:
        result_df.write.parquet(output)
    else:
        _preview(result_df)


def partition_archive(spark: SparkSession, archive: str, table: str) -> None:
    """Load a Parquet export into an archive table, overwriting the matching date partitions."""
    _preview(maintenance.partition_archive(spark.read.parquet(archive), table))


def repair_headers(spark: SparkSession, archive: str, output: str) -> None:
    """Rewrite the archive, moving values under padded field names into the correct columns."""
    maintenance.repair_headers(scan_archive(spark, archive), output)


def remove_replays(spark: SparkSession, archive: str, output: str) -> None:
    """Write the deduplicated archive to OUTPUT/archive and list the replays in OUTPUT/removed."""
    archive_df = scan_archive(spark, archive)
    maintenance.deduplicate_archive(
        archive_df, f"{output}/archive", f"{output}/removed"
    )


def merge_topic(
    spark: SparkSession, messages: str, table: str, quarantine: str
) -> None:
    """Backfill an archive table with the retained messages it is missing."""
    messages_df = spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(messages)
    maintenance.merge_topic(messages_df, table, quarantine)


def rebuild_counters(
    spark: SparkSession, archive: str, output: str, metrics: str | None
) -> None:
    """Restore lost counters from the archive."""
    if metrics:
        table = archive_table(spark, archive)
        _preview(dashboard_jobs.restore_consumer_counters(table, output, metrics))
    else:
        _preview(dashboard_jobs.rebuild_counters(scan_archive(spark, archive), output))


def republish(spark: SparkSession, archive: str, topic: Topic) -> None:
    """Replay the archive to a topic."""
    loader.republish_archive(scan_archive(spark, archive), topic)


def compact_archive(
    spark: SparkSession, table: str, first_day: date, last_day: date
) -> None:
    """Compact the small files in an archive table's date partitions into larger files."""
    archive_table(spark, table).compact_days(first_day, last_day)


def expired(spark: SparkSession, table: str) -> None:
    """List the paths that a table no longer needs. Nothing is deleted."""
    for path in list_expired_paths(spark, table):
        print(path)


def _create_store(spark: SparkSession, location: str, table: Callable) -> KeyValueStore:
    if not location.startswith("connector:"):
        return table(spark, location)
    connector, _, options = location.removeprefix("connector:").partition("?")
    return ConnectorStore(connector, dict(parse_qsl(options)))


def _preview(df: DataFrame) -> None:
    df.show(50, truncate=60)
