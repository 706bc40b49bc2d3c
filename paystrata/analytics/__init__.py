"""KPI drill-down analyses: payment friction, latency, trends, customers and retries."""
