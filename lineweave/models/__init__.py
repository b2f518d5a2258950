"""Models trained on metadata: forecasting, recommendations, clustering and anomaly detection."""
