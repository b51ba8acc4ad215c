"""Readers for source tables and feeds, and storage for results."""
