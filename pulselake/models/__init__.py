"""Statistical models for events: latency structure, forecasts, predictions and anomalies."""
