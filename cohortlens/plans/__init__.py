"""Batch jobs that ingest the sources, build the marts and publish the dashboard data."""
