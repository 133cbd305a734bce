"""Hourly electric load per grid zone."""
