"""Readers and writers: landed screenings, lookups, daily CSV files."""
