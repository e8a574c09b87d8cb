"""Models for injury classification, damage imputation, crash forecasting, clustering and anomaly detection."""
