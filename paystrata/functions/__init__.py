"""Native column expressions (no UDFs) for text, dates, money, formatting and seeded randomness."""
