"""Models trained on the captured data: segmentation, forecasting, risk scoring and anomaly detection."""
