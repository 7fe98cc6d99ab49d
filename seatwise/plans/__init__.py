"""Composed report plans and the runnable jobs."""
