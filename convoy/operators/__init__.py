"""Reusable DataFrame operators: quality checks, lookups, intervals and geofencing."""
