"""seatwise: score how well cinemas allocate seats to films, on Spark.

The library reads landed daily screening exports, keeps the latest delivery
of each file, cleans sessions (business-day window, open status, normalized
titles), drops unrepresentative sessions, compares each film's share of seats
with its share of admissions and revenue, and ranks cinemas by the mismatch.

Every step is a ``DataFrame -> DataFrame`` transformation built from Spark
SQL expressions, so Catalyst plans the whole report as one job.
"""

__all__ = ["schema", "session"]
