"""Payment analytics on Spark: ETL from raw feeds to Bronze, Silver and Gold, and downstream jobs."""

__version__ = "0.1.0"
