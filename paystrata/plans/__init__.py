"""Medallion layer jobs: ingest Bronze, clean and validate Silver, and publish or update Gold."""
