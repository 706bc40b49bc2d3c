"""Models trained on historical payments: failure risk, churn, segmentation, latency and volume."""
