"""Machine learning models for classification, forecasting, clustering and anomaly scoring."""
