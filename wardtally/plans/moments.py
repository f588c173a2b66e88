"""Default query timestamps, chosen for an archive that ends in January 2024."""

from datetime import datetime, timezone

# End of the last-hour report window.
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
# Start of the topic's retention window.
TOPIC_START = datetime(2024, 1, 29, tzinfo=timezone.utc)
# Combined totals read from the archive before this timestamp and from the topic at or after it.
CUTOVER = datetime(2024, 1, 30, 12, 30, tzinfo=timezone.utc)
# Models train on rows before this timestamp and score the rest.
TRAINING_END = datetime(2024, 1, 17, tzinfo=timezone.utc)
FORECAST_START = datetime(2024, 1, 24, tzinfo=timezone.utc)
