"""Serving layer over the Gold KPI tables, for dashboards, reports and ad hoc analysis."""
