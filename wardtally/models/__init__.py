"""Models trained on the archive: prediction, forecasting, site clustering and anomaly detection."""
