"""Maintenance jobs for stored reports, bars and instrument master data."""
