"""Analytical reports that supplement the marts. Their metrics are not rounded."""
