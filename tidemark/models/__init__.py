"""Models trained on the history tables: forecasts, clusters, failure risks and anomaly scores."""
