"""Incremental maintenance of the report's tables as deliveries land."""
