"""Jobs that refresh the dashboard's panels and counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardtally.operators.dashboard import (
    build_dashboard_panels,
    totals_from_metrics,
    get_latest_store_totals,
)
from wardtally.operators.running import metrics_to_counters, running_metrics
from wardtally.schemas import TARGET_DEPARTMENTS
from wardtally.session import materialize
from wardtally.sources.metrics import metrics_table
from wardtally.sources.tables import BATCH_LABEL_PREFIX, StoredTable, publish


def refresh_dashboards(
    readings: DataFrame, path: str, targets: Sequence[str] = TARGET_DEPARTMENTS
) -> DataFrame:
    """Overwrite the panels at ``path`` using each store's latest counter reading."""
    totals = get_latest_store_totals(readings, targets)
    return publish(build_dashboard_panels(totals, targets, by=["store_id"]), path)


def refresh_consumer_dashboard(
    metrics: DataFrame, path: str, targets: Sequence[str] = TARGET_DEPARTMENTS
) -> DataFrame:
    """Overwrite the panels at ``path`` using the consumer's own metrics."""
    return publish(
        build_dashboard_panels(totals_from_metrics(metrics, targets), targets), path
    )


def rebuild_counters(archive: DataFrame, path: str) -> DataFrame:
    """Recompute the full archive's metrics and publish them to ``path`` as dashboard counters."""
    return publish(metrics_to_counters(materialize(running_metrics(archive))), path)


def restore_consumer_counters(
    archive: StoredTable, path: str, metrics_path: str
) -> DataFrame:
    """Rebuild the counters and overwrite a stopped consumer's metrics so that it can resume.

    The consumer may have archived its last batch without counting it. The rebuilt metrics include
    that batch, so they are committed with its label to prevent double counting.
    """
    if not archive.exists():
        raise ValueError(
            f"a consumer's counters need its archive table, and not {archive.path}"
        )
    metrics = metrics_table(archive.spark, metrics_path)
    labels = [
        label for label in archive.labels() if label.startswith(BATCH_LABEL_PREFIX)
    ]
    uncounted_label = (
        labels[-1] if labels and labels[-1] not in metrics.labels() else None
    )
    metrics.replace(running_metrics(archive.read()), uncounted_label)
    return publish(metrics_to_counters(metrics.read()), path)
