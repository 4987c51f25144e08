"""Models trained on the logs: prediction, forecasting, segmentation, topic discovery and anomaly detection."""
