"""Models for imputation, user segmentation, load forecasting and anomaly detection."""
