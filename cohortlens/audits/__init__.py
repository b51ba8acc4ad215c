"""Data quality checks for the source tables, policy rules and stored marts."""
