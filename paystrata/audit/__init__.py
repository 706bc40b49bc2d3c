"""Feed audits: data quality issues, records dropped during cleaning, and amount reconciliation."""
