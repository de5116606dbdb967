"""Models trained on the bank tables: risk scoring, classification, segmentation, forecasting and anomaly detection."""
